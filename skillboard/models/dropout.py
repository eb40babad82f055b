"""Churn prediction: estimate which of a month's players will not return the next month."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import weighted_sum
from skillboard.functions.dates import month_index
from skillboard.functions.literals import map_lookup
from skillboard.plans.activity import player_months
from skillboard.plans.snapshots import filter_month_range
from skillboard.rules import shift_month
from skillboard.sources.scratch import checkpoint

_REG_PARAM = 0.001
_TOLERANCE = 1e-3
# Round to mask floating-point differences caused by distributed summation order.
_DECIMALS = 6


def dropout_probabilities(snapshots: DataFrame, month: int) -> DataFrame:
    """Estimate the probability that each player in `month` has no rows in the following month.

    A logistic regression is trained on earlier months, whose labels were known by the end of
    `month`. Later rows are used only for `dropped_out`, which is included for evaluation.
    """
    players = checkpoint(
        _with_dropout_label(filter_month_range(snapshots, last=shift_month(month, 1)))
    )
    month_stats = (
        players.groupBy("periodo")
        .agg(
            F.max("last_date").alias("last_batch"),
            F.count("*").alias("players"),
            F.count_if("dropped_out").alias("dropouts"),
        )
        .collect()
    )
    last_batches = {row.periodo: row.last_batch for row in month_stats}
    features = _build_features(
        last_batch=map_lookup(last_batches, F.col("periodo"), "long")
    )
    player_features = players.withColumns(features)

    # Skip months followed by an empty month, which indicates missing data rather than 100% churn.
    train_months = [
        m
        for m in month_stats
        if m.periodo < month and shift_month(m.periodo, 1) in last_batches
    ]
    example_count = sum(m.players for m in train_months)
    dropout_count = sum(m.dropouts for m in train_months)
    if 0 < dropout_count < example_count:
        training = player_features.filter(
            F.col("periodo").isin([m.periodo for m in train_months])
        )
        probability = 1 / (1 + F.exp(-_fit_log_odds(training, list(features))))
    else:
        probability = F.lit((dropout_count + 1) / (example_count + 2))
    return player_features.filter(F.col("periodo") == month).select(
        "nickname",
        "active_days",
        "dropped_out",
        probability.alias("dropout_probability"),
    )


def _with_dropout_label(snapshots: DataFrame) -> DataFrame:
    index = month_index(F.col("periodo"))
    next_index = F.lead(index).over(Window.partitionBy("nickname").orderBy("periodo"))
    return player_months(snapshots).withColumn(
        "dropped_out", ~next_index.eqNullSafe(index + 1)
    )


def _build_features(last_batch: Column) -> dict[str, Column]:
    # Count idle days up to the month's last batch, since outages truncate some months.
    idle_days = last_batch - F.col("last_date")
    active_days = F.col("active_days")
    span_days = F.col("last_date") - F.col("first_date") + 1
    return {
        "idleness": F.log1p(idle_days),
        "activity": F.ln(active_days),
        "stay": F.ln(span_days),
        # Expected active days during the idle period, given the player's own activity rate.
        "missed_days": F.sqrt(idle_days * (active_days - 1) / span_days),
        "play_time": F.log1p(F.greatest("hours", F.lit(0))),
    }


def _fit_log_odds(training: DataFrame, features: list[str]) -> Column:
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("dropped_out").cast("double").alias("label"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
    )
    model = regression.fit(examples)
    weights = dict(
        zip(features, model.coefficients.toArray().round(_DECIMALS), strict=True)
    )
    return weighted_sum(weights) + round(model.intercept, _DECIMALS)

"""Skill score models: fit score weights to win rates and forecast next month's scores."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import clamp
from skillboard.functions.dates import month_index
from skillboard.operators.regression import fit_least_squares
from skillboard.plans.monthly import filter_scored_players, get_scored_players_for_month
from skillboard.plans.snapshots import (
    get_latest_monthly_snapshots,
    filter_month_range,
    with_scores,
)
from skillboard.rules import SCORE_TERMS, STANDARD_WEIGHTS, shift_month
from skillboard.sources.scratch import checkpoint

_FITTED_WEIGHTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "fitted_weight": pa.float64(),
        "current_weight": pa.float64(),
        "r_squared": pa.float64(),
        "training_rows": pa.int64(),
    }
)

_FORECAST_FEATURES = ("level", "noisy_level", "noise", "pull")
_IRLS_ITERATIONS = 3
# Residuals above this (about 5% of a score) incur a linear rather than quadratic loss.
_HUBER_DELTA = 0.05
# Shrinks the predicted change towards zero, more strongly when there is little history.
_RIDGE_PENALTY = 1.0
# Bounds `level` so that both it and the corresponding score stay finite.
_MAX_LEVEL = 50.0
# Round to mask floating-point differences caused by distributed summation order.
_DECIMALS = 6


def fitted_score_weights(players: DataFrame) -> DataFrame:
    """Regress wins per hour on the six score terms and return the fitted and current weights."""
    fit = fit_least_squares(players, SCORE_TERMS, "wins_per_hour")
    coefficients = {"intercept": fit.intercept, **fit.weights} if fit else {}
    rows = [
        {
            "term": term,
            "fitted_weight": weight,
            "current_weight": STANDARD_WEIGHTS._asdict().get(term),
            "r_squared": fit.r_squared,
            "training_rows": fit.row_count,
        }
        for term, weight in coefficients.items()
    ]
    return players.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _FITTED_WEIGHTS_SCHEMA)
    )


def score_forecast(snapshots: DataFrame, month: int) -> DataFrame:
    """Forecast next month's score for each player scored in `month`, without using later data.

    A robust linear model is fitted on all earlier month-over-month changes. Scores regress towards
    the player's historical mean and the population mean, more strongly when play time is low. With
    no training data, the forecast is the last score. `actual_score` is included for evaluation.
    """
    history = checkpoint(_score_history(filter_month_range(snapshots, last=month)))
    change = F.lit(0.0)
    for _ in range(_IRLS_ITERATIONS):
        huber_weight = 1 / F.greatest(
            F.abs(F.col("next_change") - change), F.lit(_HUBER_DELTA)
        )
        fit = fit_least_squares(
            history, _FORECAST_FEATURES, "next_change", huber_weight, _RIDGE_PENALTY
        )
        if fit is None:
            break
        change = fit.prediction()

    next_level = clamp(F.col("level") + change, -_MAX_LEVEL, _MAX_LEVEL)
    forecasts = history.filter(F.col("periodo") == month).select(
        "nickname",
        F.col("score").alias("last_score"),
        F.round(F.sinh(next_level), _DECIMALS).alias("predicted_score"),
    )
    actuals = get_scored_players_for_month(snapshots, shift_month(month, 1)).select(
        "nickname", F.col("score").alias("actual_score")
    )
    return forecasts.join(actuals, "nickname", "left")


def _score_history(snapshots: DataFrame) -> DataFrame:
    """Return the features and next-month change for each ranked player and month.

    `level` is the asinh-transformed score, which limits the influence of outliers from bad data.
    """
    player_window = Window.partitionBy("nickname").orderBy("periodo")
    level = F.col("level")
    index = month_index(F.col("periodo"))
    hours = F.greatest("play_minutes", F.lit(1)) / 60
    noise = 1 / F.sqrt(1 + hours)
    mean_level = F.sum(level * hours).over(player_window) / F.sum(hours).over(
        player_window
    )
    is_ranked_next = (
        F.lead(F.when(F.col("qualified"), index)).over(player_window) == index + 1
    )
    return (
        filter_scored_players(with_scores(get_latest_monthly_snapshots(snapshots)))
        .withColumn("level", clamp(F.asinh("score"), -_MAX_LEVEL, _MAX_LEVEL))
        .select(
            "nickname",
            "periodo",
            "qualified",
            "score",
            "level",
            noise.alias("noise"),
            (level * noise).alias("noisy_level"),
            (mean_level - level).alias("pull"),
            F.when(is_ranked_next, F.lead(level).over(player_window) - level).alias(
                "next_change"
            ),
        )
        .filter("qualified")
    )

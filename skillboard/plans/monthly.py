"""Monthly leaderboards with one row per player, and related ranking statistics.

The `players` input holds each month's qualified players with their month-end metrics, as returned
by `get_monthly_qualified_players`. Each function computes only the rankings it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import integer_divide
from skillboard.functions.dates import month_at, month_index
from skillboard.functions.metrics import RATES
from skillboard.operators.ranking import Ranking, rank_columns
from skillboard.plans.snapshots import (
    get_latest_monthly_snapshots,
    filter_month_range,
    with_scores,
)
from skillboard.rules import MIN_HOURS, STANDARD_WEIGHTS, ScoreWeights, shift_month
from skillboard.schemas import CURATED, HISTORY_MONTHS
from skillboard.sources.scratch import checkpoint

SKILL_METRICS = ("kda", "shot_acc_ratio", "headshot_acc_ratio", *RATES, "score")
FORM_METRICS = ("kda", "dps", "shot_acc_ratio", "headshot_acc_ratio")
# Percentile column -> source metric.
PERCENTILES = {
    "score_pct": "score",
    "kda_pct": "kda",
    "dps_pct": "dps",
    "accuracy_pct": "shot_acc_ratio",
    "headshot_pct": "headshot_acc_ratio",
    "pace_pct": "kills_per_minute",
}

_PLAYER_MONTH_KEY = ("periodo", "nickname")
_PLAYER_METRICS = ("points", "play_minutes", *SKILL_METRICS)
# Ratio of the median absolute deviation (MAD) to the standard deviation for normal data.
_MAD_TO_Z = 0.6745


def get_month_end_snapshots(
    snapshots: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return each player's latest snapshot per month, numbered from their most recent month."""
    recency_window = Window.partitionBy("nickname").orderBy(F.desc("periodo"))
    return get_latest_monthly_snapshots(snapshots, min_hours).select(
        "periodo",
        *CURATED.names,
        F.row_number().over(recency_window).alias("recency"),
        "qualified"
    )


def get_monthly_qualified_players(
    snapshots: DataFrame,
    min_hours: int = MIN_HOURS,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return each month's qualified players with their month-end metrics, unranked."""
    qualified = get_latest_monthly_snapshots(snapshots, min_hours).filter("qualified")
    return with_scores(qualified, weights).select(*_PLAYER_MONTH_KEY, *_PLAYER_METRICS)


def filter_scored_players(players: DataFrame) -> DataFrame:
    """Keep players with a non-null score."""
    return players.filter(F.isnotnull("score"))


def get_scored_players_for_month(snapshots: DataFrame, month: int) -> DataFrame:
    """Return the qualified players with a non-null score for `month`."""
    return filter_scored_players(
        get_monthly_qualified_players(filter_month_range(snapshots, month, month))
    )


def monthly_leaderboards(players: DataFrame) -> DataFrame:
    """Add each player's monthly score rank as `position`; null scores tie for last."""
    ranked = Ranking(players, "score", ["periodo"]).positions()
    return ranked.select(*_PLAYER_MONTH_KEY, "position", *_PLAYER_METRICS)


def compute_rank_changes(players: DataFrame) -> DataFrame:
    """Compute rank changes from the previous calendar month, including entries and exits."""
    ranking = Ranking(players.select(*_PLAYER_MONTH_KEY, "score"), "score", ["periodo"])
    # One row per month, so this is small enough to broadcast.
    ranked_months = ranking.rows.select("periodo").distinct()
    source_month = F.col("ranked_in")
    position = F.col("position")
    is_source_month = F.col("periodo") == source_month
    rank_gain = F.col("previous_position") - position
    movement = (
        F.when(F.isnull("previous_position"), "entered")
        .when(position.isNull(), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return (
        ranking.positions()
        .withColumnRenamed("periodo", "ranked_in")
        # Emit each position twice: for its own month, and as the next month's previous position.
        .withColumn(
            "periodo",
            F.explode(F.array(source_month, month_at(month_index(source_month) + 1))),
        )
        .join(F.broadcast(ranked_months), "periodo", "left_semi")
        .groupBy(*_PLAYER_MONTH_KEY)
        .agg(
            F.max(F.when(is_source_month, position)).alias("position"),
            F.max(F.when(~is_source_month, position)).alias("previous_position"),
        )
        .withColumns({"places_gained": rank_gain, "movement": movement})
    )


def find_metric_leaders(players: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` players per month and skill metric. Ties share a rank and are all kept."""
    metric_values = _unpivot_metrics(
        checkpoint(players.select(*_PLAYER_MONTH_KEY, *SKILL_METRICS)), SKILL_METRICS
    )
    join_key = ["periodo", "metric", "metric_value"]
    rank_window = Window.partitionBy("metric", "periodo").orderBy(
        F.desc("metric_value")
    )
    # Spark applies this limit in each task before the shuffle, and it bounds the broadcast size.
    # The number of ties is unbounded, so tied rows are restored by the join.
    top_values = (
        metric_values.withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= top_n)
        .groupBy(*join_key)
        .agg(F.min("row_no").cast("long").alias("place"))
    )
    return metric_values.join(F.broadcast(top_values), join_key).select(
        "periodo", "metric", "nickname", "place", "metric_value"
    )


def player_percentiles(
    players: DataFrame, percentile_cols: Sequence[str] = tuple(PERCENTILES)
) -> DataFrame:
    """Compute the exact fraction of the month's scored players at or below each player."""
    metrics = (F.col(PERCENTILES[name]).alias(name) for name in percentile_cols)
    percentile_rank = (F.col("field_size") - F.col("rows_ahead")) / F.col("field_size")
    scored_players = filter_scored_players(players).select(*_PLAYER_MONTH_KEY, *metrics)
    return rank_columns(scored_players, percentile_cols, ["periodo"], percentile_rank)


def summarize_skill_tiers(players: DataFrame, num_tiers: int = 10) -> DataFrame:
    """Bucket each month's scored players into equal-sized tiers (1 is best) and summarize each."""
    scored_players = filter_scored_players(players).select(
        "periodo", "score", "kda", "shot_acc_ratio", "play_minutes"
    )
    tier = (
        integer_divide(F.col("rows_ahead") * num_tiers, F.col("field_size")).cast("int")
        + 1
    )
    return (
        Ranking(scored_players, "score", ["periodo"])
        .standings()
        .groupBy("periodo", tier.alias("tier"))
        .agg(
            F.count("*").alias("players"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("kda").alias("mean_kda"),
            F.avg("shot_acc_ratio").alias("mean_accuracy"),
            F.avg(F.col("play_minutes") / 60).alias("mean_hours"),
        )
    )


def compare_form_to_history(snapshots: DataFrame, month: int) -> DataFrame:
    """Compare each ranked player's metrics with their own average over the preceding months."""
    recent_snapshots = filter_month_range(
        snapshots, shift_month(month, -HISTORY_MONTHS), month
    )
    is_current = F.col("periodo") == month
    comparisons = []
    for metric in FORM_METRICS:
        historical_value = F.when(~is_current, F.col(metric))
        comparison = F.struct(
            F.max(F.when(is_current, F.col(metric))).alias("current_value"),
            F.avg(historical_value).alias("baseline"),
            F.count(historical_value).cast("int").alias("months_used"),
        )
        comparisons.append(comparison.alias(metric))
    return (
        with_scores(get_latest_monthly_snapshots(recent_snapshots))
        .groupBy("nickname")
        .agg(F.bool_or(is_current & F.col("qualified")).alias("ranked"), *comparisons)
        .filter("ranked")
        .unpivot("nickname", FORM_METRICS, "metric", "form")
        .select("nickname", "metric", "form.*")
        .withColumn("form_ratio", F.try_divide("current_value", "baseline"))
    )


def find_metric_outliers(players: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find high outliers per month and metric by robust z-score, using the exact median and MAD."""
    # The broadcast medians have only one row per month and metric.
    group_cols = ["periodo", "metric"]
    value_ranking = Ranking(
        _unpivot_metrics(players, FORM_METRICS), "metric_value", group_cols
    )
    values_with_median = value_ranking.rows.join(
        F.broadcast(value_ranking.medians("month_median")), group_cols
    )
    deviation = F.col("metric_value") - F.col("month_median")
    deviation_ranking = Ranking(values_with_median, F.abs(deviation), group_cols)
    return (
        deviation_ranking.rows.join(
            F.broadcast(deviation_ranking.medians("month_mad")), group_cols
        )
        .withColumn("robust_z", F.try_divide(_MAD_TO_Z * deviation, "month_mad"))
        .filter(F.col("robust_z") > threshold)
    )


def _unpivot_metrics(players: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    metric_values = players.unpivot(
        _PLAYER_MONTH_KEY, metrics, "metric", "metric_value"
    )
    return metric_values.filter(F.isnotnull("metric_value"))

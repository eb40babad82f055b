"""Approximate aggregations using mergeable sketches, so only small summaries are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.dates import date_key_to_date
from skillboard.functions.literals import typed_literal
from skillboard.operators.search import with_count_below
from skillboard.plans.monthly import filter_scored_players, get_scored_players_for_month
from skillboard.plans.snapshots import (
    daily_snapshots,
    filter_month_range,
    filter_named_players,
    with_period,
    with_scores,
)

SCORE_PERCENTILES = (10, 25, 50, 75, 90, 99)
TRAILING_DAYS = (1, 7, 30)

# The quantile sketch's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Estimating a rank from this many evenly spaced quantiles has an error of 0.25%.
_RANK_QUANTILE_STEPS = 200
# The frequent-items sketch's count error is at most this factor * rows / tracked items.
_COUNT_ERROR = 3.5


def estimate_score_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = SCORE_PERCENTILES
) -> DataFrame:
    """Estimate score percentiles across all snapshots in each month."""
    estimates = _approx_quantiles(
        F.col("score"), [percentile / 100 for percentile in percentiles]
    )
    percentile_pairs = F.inline(
        F.arrays_zip(typed_literal(percentiles, "array<int>"), "estimates")
    )
    return (
        with_scores(with_period(snapshots))
        .groupBy("periodo")
        .agg(F.count("score").alias("scored_rows"), estimates.alias("estimates"))
        .select("*", percentile_pairs.alias("percentile", "score_estimate"))
        .select("periodo", "percentile", "scored_rows", "score_estimate")
    )


def estimate_active_players(
    snapshots: DataFrame, windows: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct players over trailing windows by merging daily HyperLogLog sketches."""
    # Hash nicknames first: the sketch ignores empty strings, which are valid nicknames.
    nickname_hash = F.when(F.isnotnull("nickname"), F.xxhash64("nickname"))
    age = F.col("age")

    def value_in_window(days: int, column: str) -> Column:
        return F.when(age < days, F.col(column))

    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(value_in_window(days, "sketch"))).alias(
            f"players_{days}d"
        )
        for days in windows
    )
    return (
        snapshots.groupBy("fecha_proceso")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(nickname_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))))
        .groupBy(
            F.date_add(date_key_to_date(F.col("fecha_proceso")), age).alias(
                "window_end"
            )
        )
        .agg(
            F.max(value_in_window(1, "fecha_proceso")).alias("fecha_proceso"),
            F.max(value_in_window(1, "rows")).alias("row_count"),
            *estimates,
        )
        .filter(F.isnotnull("row_count"))
        .drop("window_end")
    )


def estimate_positions(snapshots: DataFrame, month: int) -> DataFrame:
    """Estimate each daily score's rank among the month's qualified players without a full sort."""
    # Negate the score so that ascending quantiles run from best to worst.
    negated_score = -F.col("score")
    midpoints = [
        (step + 0.5) / _RANK_QUANTILE_STEPS for step in range(_RANK_QUANTILE_STEPS)
    ]
    player_count, quantiles = (
        get_scored_players_for_month(snapshots, month)
        .agg(F.count("*"), _approx_quantiles(negated_score, midpoints))
        .first()
    )
    boundaries = typed_literal(quantiles or [], "array<double>")
    daily_scores = filter_scored_players(
        with_scores(daily_snapshots(filter_month_range(snapshots, month, month)))
    )
    players_ahead = F.rint(
        F.col("steps_ahead") * (player_count / _RANK_QUANTILE_STEPS)
    ).cast("long")
    return with_count_below(
        daily_scores, "steps_ahead", negated_score, boundaries, _RANK_QUANTILE_STEPS
    ).select(
        "nickname",
        "fecha_proceso",
        "score",
        F.lit(player_count).cast("long").alias("field_size"),
        (players_ahead + 1).alias("estimated_position"),
    )


def find_frequent_nicknames(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all nicknames with at least `min_share` of a month's rows, and none below half that."""
    # Limit the count error to 20% of `min_share`, which makes a cutoff at 75% safe.
    max_items_tracked = round(5 * _COUNT_ERROR / min_share)
    top_nicknames = F.expr(
        f"approx_top_k(nickname, {round(2 / min_share)}, {max_items_tracked})"
    )
    return (
        filter_named_players(snapshots)
        .groupBy("periodo")
        .agg(F.count("*").alias("month_rows"), top_nicknames.alias("leaders"))
        .select("*", F.inline("leaders").alias("nickname", "estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("month_rows"))
        .select("periodo", "nickname", "month_rows", "estimated_rows")
    )


def _approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    return F.percentile_approx(
        value, typed_literal(probabilities, "array<double>"), _PERCENTILE_ACCURACY
    )

"""Filtering, scoring and deduplication of curated snapshots, shared by most analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.dates import date_key_to_month
from skillboard.functions.metrics import play_minutes, rates, skill_score, whole_hours
from skillboard.operators.grouping import max_row_per_key
from skillboard.rules import (
    MIN_HOURS,
    STANDARD_WEIGHTS,
    ScoreWeights,
    to_date_key,
    to_month_key,
)
from skillboard.schemas import STATISTICS


def with_period(snapshots: DataFrame) -> DataFrame:
    """Add the month column, `periodo`, if it is missing."""
    if "periodo" in snapshots.columns:
        return snapshots
    return snapshots.withColumn("periodo", date_key_to_month(F.col("fecha_proceso")))


def filter_named_players(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null nickname and add `periodo`. An empty string is a valid nickname."""
    return with_period(snapshots).filter(F.isnotnull("nickname"))


def filter_month_range(
    snapshots: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Keep months `first` through `last`, using predicates that prune partitions and row groups."""
    df = with_period(snapshots)
    month_key = F.col("periodo")
    date_key = F.col("fecha_proceso")
    if first is not None:
        df = df.filter((month_key >= first) & (date_key >= first * 100))
    if last is not None:
        df = df.filter((month_key <= last) & (date_key < (last + 1) * 100))
    return df


def filter_before_date(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Keep rows dated strictly before `run_date`, i.e. those available to a run on that date."""
    pruned_snapshots = filter_month_range(snapshots, last=to_month_key(run_date))
    return pruned_snapshots.filter(F.col("fecha_proceso") < to_date_key(run_date))


def with_scores(
    snapshots: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add `play_minutes`, the four rate metrics and the skill `score`, all unrounded."""
    snapshots_with_rates = snapshots.withColumns(
        {"play_minutes": play_minutes(), **rates()}
    )
    return snapshots_with_rates.withColumn("score", skill_score(weights))


def get_latest_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    through: str = STATISTICS[-1]
) -> DataFrame:
    """Keep the latest row per key; break ties by lowest `list_position`, then highest statistics.

    Statistics after the `through` column cannot affect the earlier ones, so they are neither
    read nor returned. `aggregates` are evaluated over all rows for the key.
    """
    date_order = [] if "fecha_proceso" in keys else ["fecha_proceso"]
    stat_columns = STATISTICS[: STATISTICS.index(through) + 1]
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    inverted_position = F.bitwise_not("list_position")
    order_by = [*date_order, inverted_position.alias("list_position"), *stat_columns]
    return max_row_per_key(snapshots, keys, order_by, *aggregates).withColumn(
        "list_position", inverted_position
    )


def daily_snapshots(snapshots: DataFrame, through: str = STATISTICS[-1]) -> DataFrame:
    """Deduplicate snapshots to one row per player and date.

    This bounds the rows per nickname by the number of dates, even if thousands of accounts share
    the name, so windows partitioned by nickname are safe from skew.
    """
    keys = ["nickname", "fecha_proceso"]
    return with_period(
        get_latest_snapshots(filter_named_players(snapshots), keys, through=through)
    )


def get_latest_monthly_snapshots(
    snapshots: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Keep the latest row per player and month; `qualified` uses all their rows in that month."""
    qualified = (F.max(whole_hours()) >= min_hours).alias("qualified")
    return get_latest_snapshots(
        filter_named_players(snapshots), ["nickname", "periodo"], qualified
    )

"""Data quality checks for the curated table: duplicate snapshots and decreasing counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import any_of
from skillboard.operators.joins import skew_join
from skillboard.plans.snapshots import daily_snapshots, filter_named_players
from skillboard.schemas import STATISTICS

# Cumulative counters that should never decrease within a month. Excludes points, which can be lost.
COUNTERS = (
    "games_won",
    "kills",
    "assists",
    "deaths",
    "headshots",
    "hits",
    "shots",
    "dmg_done",
)


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Classify duplicate (nickname, date) keys as 'copy', 'page_border' or 'shared_name'."""
    key_cols = ["nickname", "fecha_proceso"]
    named_snapshots = filter_named_players(snapshots)
    # Count by key first so that only rows with duplicate keys need a full comparison.
    duplicate_keys = (
        named_snapshots.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    cause = (
        F.when(F.col("distinct_rows") == 1, "copy")
        .when(F.col("distinct_stats") == 1, "page_border")
        .otherwise("shared_name")
    )
    return (
        skew_join(named_snapshots, duplicate_keys, key_cols)
        .groupBy(*key_cols, "row_count", *STATISTICS)
        .agg(F.count_distinct("list_position").alias("positions"))
        .groupBy(*key_cols, "row_count")
        .agg(
            F.sum("positions").alias("distinct_rows"),
            F.count("*").alias("distinct_stats"),
        )
        .withColumn("cause", cause)
    )


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Find counters lower than the player's previous non-null value in the same month."""
    preceding_window = (
        Window.partitionBy("nickname", "periodo")
        .orderBy("fecha_proceso")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_cols, comparisons = {}, []
    for name in COUNTERS:
        observed_date = F.when(F.isnotnull(name), F.col("fecha_proceso"))
        previous_cols[f"{name}_date"] = F.max(observed_date).over(preceding_window)
        previous_cols[f"{name}_before"] = F.last(name, ignorenulls=True).over(
            preceding_window
        )
        comparisons.append(
            F.struct(
                F.lit(name).alias("counter_name"),
                F.col(f"{name}_date").alias("previous_date"),
                F.col(f"{name}_before").alias("previous_value"),
                F.col(name).alias("current_value"),
            )
        )
    return (
        daily_snapshots(snapshots, through=COUNTERS[-1])
        .withColumns(previous_cols)
        .filter(any_of(F.col(name) < F.col(f"{name}_before") for name in COUNTERS))
        .select("nickname", "fecha_proceso", F.inline(F.array(*comparisons)))
        .filter(F.col("current_value") < F.col("previous_value"))
    )

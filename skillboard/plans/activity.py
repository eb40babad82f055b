"""Player activity analytics: streaks, cohort retention, inactivity and dashboard rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.dates import (
    month_index,
    month_range,
    date_key_to_month,
    date_key_to_date,
)
from skillboard.functions.metrics import active_day_bitmask, whole_hours
from skillboard.operators.grouping import arg_max
from skillboard.operators.ranking import Ranking
from skillboard.plans.snapshots import (
    get_latest_monthly_snapshots,
    filter_named_players,
    with_scores,
)
from skillboard.rules import MIN_HOURS, RankingRun

HOUR_THRESHOLDS = (0, 1, 2, 5, 10, 20, 50)


def player_months(snapshots: DataFrame) -> DataFrame:
    """Aggregate activity per player and month. `day_bits` is a bitmask of the active days."""
    return (
        filter_named_players(snapshots)
        .groupBy("nickname", "periodo")
        .agg(
            F.max(whole_hours()).alias("hours"),
            F.min("fecha_proceso").alias("first_date"),
            F.max("fecha_proceso").alias("last_date"),
            active_day_bitmask().alias("day_bits"),
        )
        .withColumn("active_days", F.bit_count("day_bits").cast("long"))
    )


def activity_streaks(snapshots: DataFrame) -> DataFrame:
    """Compute each player's longest streak of active days and longest gap between them."""
    by_day = Window.partitionBy("nickname").orderBy("day")
    is_streak_start = ~F.col("days_off").eqNullSafe(0)
    return (
        player_months(snapshots)
        # Repartition the monthly rows before exploding them into days to reduce shuffle volume.
        .repartition("nickname")
        .withColumn("day_of_month", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(F.getbit("day_bits", "day_of_month") == 1)
        .withColumn(
            "day", date_key_to_date(F.col("periodo") * 100 + F.col("day_of_month"))
        )
        .withColumn("days_off", F.datediff("day", F.lag("day").over(by_day)) - 1)
        .withColumn(
            "started", F.max(F.when(is_streak_start, F.col("day"))).over(by_day)
        )
        .withColumn("length", F.datediff("day", "started") + 1)
        .groupBy("nickname")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if(is_streak_start).alias("streak_count"),
            F.max("length").cast("long").alias("longest_streak"),
            arg_max("started", "length").alias("streak_start"),
            F.zeroifnull(F.max("days_off")).cast("long").alias("longest_break"),
        )
    )


def cohort_retention(snapshots: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute monthly retention for player cohorts, defined by the month of first appearance."""
    cohort = F.col("cohort_month")
    month = F.col("periodo")
    player_counts = F.struct(
        F.count("*").alias("active"),
        F.count_if(F.col("hours") >= min_hours).alias("qualified"),
    )
    # Collect counts into a map keyed by calendar month, so missing months can be zero-filled.
    cohorts = (
        player_months(snapshots)
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("nickname")))
        .groupBy(cohort, month)
        .agg(player_counts.alias("players"))
        .groupBy(cohort)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "players"))).alias(
                "by_month"
            )
        )
    )
    initial = F.try_element_at("by_month", cohort)
    current = F.try_element_at("by_month", month)
    return (
        cohorts.withColumn(
            "last_month",
            snapshots.agg(date_key_to_month(F.max("fecha_proceso"))).scalar(),
        )
        .withColumn("periodo", F.explode(month_range(cohort, F.col("last_month"))))
        .select(
            cohort,
            month,
            (month_index(month) - month_index(cohort)).alias("months_since"),
            initial["active"].alias("cohort_size"),
            F.zeroifnull(current["active"]).alias("active_players"),
            F.zeroifnull(current["qualified"]).alias("qualified_count"),
        )
        .withColumn("retention", F.col("active_players") / F.col("cohort_size"))
    )


def inactive_players(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Return known players missing from the run's leaderboard, with their last ranked month."""
    month = F.col("periodo")
    is_qualified = F.col("qualified")
    scores = with_scores(
        get_latest_monthly_snapshots(snapshots, run.min_hours), run.weights
    ).select(month, "nickname", "fecha_proceso", is_qualified, "score")
    ranked_month = F.when(is_qualified, month)
    return (
        # Unqualified players get a null key and rank last, which avoids joining them back.
        Ranking(scores, F.when(is_qualified, F.col("score")), ["periodo"])
        .positions()
        .groupBy("nickname")
        .agg(
            F.bool_or(F.when(month == run.month, is_qualified)).alias("qualified_now"),
            F.max("fecha_proceso").alias("last_seen"),
            F.max(ranked_month).alias("last_ranked_month"),
            F.max_by("position", ranked_month).alias("last_position"),
        )
        .filter(~F.col("qualified_now").eqNullSafe(True))
        .select(
            "nickname",
            F.when(F.isnull("qualified_now"), "absent")
            .otherwise("under_hours")
            .alias("reason"),
            "last_seen",
            F.datediff(F.lit(run.as_of), date_key_to_date(F.col("last_seen"))).alias(
                "days_since"
            ),
            "last_ranked_month",
            "last_position",
        )
    )


def min_hours_sensitivity(
    snapshots: DataFrame, thresholds: Sequence[int] = HOUR_THRESHOLDS
) -> DataFrame:
    """Count the players per month who would qualify at each threshold of whole hours played."""
    return (
        player_months(snapshots)
        .withColumn("min_hours", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("periodo", "min_hours")
        .agg(
            F.count("*").alias("listed_players"),
            F.count_if(F.col("hours") >= F.col("min_hours")).alias("qualified_count"),
        )
        .withColumn(
            "qualified_share", F.col("qualified_count") / F.col("listed_players")
        )
    )


def activity_rollup(gains: DataFrame) -> DataFrame:
    """Aggregate `compute_daily_gains` output by month and weekday, with all subtotals.

    Negative gains are clamped to zero.
    """
    day, zero = F.col("fecha_proceso"), F.lit(0)
    dims = {
        "month_label": date_key_to_month(day),
        "weekday_label": F.weekday(date_key_to_date(day)) + 1,
    }
    subtotals = [F.sum(name).alias(name) for name in ("days", "minutes", "kills")]

    # The input is partitioned by nickname, which explode preserves and cube would not. Per-player
    # aggregation therefore needs no shuffle, and only the few final groups are shuffled.
    totals = (
        gains.withColumns(dims)
        .groupBy("nickname", *dims)
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest("minutes_gain", zero)).alias("minutes"),
            F.sum(F.greatest("kills_gain", zero).cast("decimal(20)")).alias("kills"),
        )
    )
    for name in dims:
        totals = totals.withColumn(
            name, F.explode(F.array(F.col(name).cast("string"), F.lit("all")))
        )
    return (
        totals.groupBy("nickname", *dims)
        .agg(*subtotals)
        .groupBy(*dims)
        .agg(
            F.sum("days").alias("player_days"),
            F.count("*").alias("players"),
            F.sum("minutes").alias("minutes_total"),
            F.sum("kills").try_cast("long").alias("kills_total"),
        )
    )

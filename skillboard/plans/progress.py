"""Player totals over time: versions, daily boards, daily gains, rolling form and career totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.dates import date_key_to_date
from skillboard.functions.metrics import play_minutes
from skillboard.operators.grouping import arg_max
from skillboard.operators.ranking import Ranking
from skillboard.plans.snapshots import (
    get_latest_monthly_snapshots,
    daily_snapshots,
    with_scores,
)

# Maps each gain column to the cumulative column it is derived from.
GAIN_COLUMNS = {
    "points_gain": "points",
    "kills_gain": "kills",
    "assists_gain": "assists",
    "deaths_gain": "deaths",
    "damage_gain": "dmg_done",
    "minutes_gain": "play_minutes",
}

_VERSIONED_COLUMNS = ("points", "kills", "assists", "deaths")
_CAREER_TOTAL_COLUMNS = (
    "points",
    "games_won",
    "kills",
    "assists",
    "deaths",
    "play_minutes",
)


def build_player_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 player versions. Totals reset monthly, so ranges are capped at month end."""
    player_window = Window.partitionBy("nickname").orderBy("valid_from")
    return (
        daily_snapshots(snapshots, through=_VERSIONED_COLUMNS[-1])
        .withColumn("valid_from", date_key_to_date(F.col("fecha_proceso")))
        .withColumn("next_from", F.lead("valid_from").over(player_window))
        .select(
            "nickname",
            "valid_from",
            F.least(F.date_sub("next_from", 1), F.last_day("valid_from")).alias(
                "valid_to"
            ),
            F.row_number().over(player_window).alias("version_no"),
            F.isnull("next_from").alias("is_latest"),
            *_VERSIONED_COLUMNS,
        )
    )


def build_daily_points_boards(snapshots: DataFrame) -> DataFrame:
    """Rebuild the points board for every calendar day by forward-filling each player's totals."""
    max_date = snapshots.agg(date_key_to_date(F.max("fecha_proceso"))).scalar()
    daily_totals = (
        build_player_versions(snapshots)
        .withColumn("valid_to", F.least("valid_to", max_date))
        .select(
            F.explode(F.sequence("valid_from", "valid_to")).alias("snapshot_date"),
            "nickname",
            F.col("valid_from").alias("source_date"),
            *_VERSIONED_COLUMNS,
        )
    )
    return Ranking(daily_totals, "points", ["snapshot_date"]).positions(
        "points_position"
    )


def compute_daily_gains(snapshots: DataFrame, **extra_gains: str) -> DataFrame:
    """Convert month-to-date totals into deltas from each player's previous snapshot.

    For a month's first snapshot, the delta is the full total. `extra_gains` extends `GAIN_COLUMNS`.
    """
    # A single window across months keeps rows partitioned by player, which later steps reuse.
    player_window = Window.partitionBy("nickname").orderBy("fecha_proceso")
    is_same_month = F.lag("periodo").over(player_window) == F.col("periodo")

    def compute_delta(total: Column | str) -> Column:
        return F.try_subtract(
            total, F.when(is_same_month, F.lag(total).over(player_window)).otherwise(0)
        )

    return (
        daily_snapshots(snapshots)
        .withColumn("play_minutes", play_minutes())
        .select(
            "nickname",
            "fecha_proceso",
            compute_delta(F.col("fecha_proceso") % 100)
            .cast("int")
            .alias("days_covered"),
            *(
                compute_delta(total).alias(name)
                for name, total in (GAIN_COLUMNS | extra_gains).items()
            ),
        )
    )


def compute_rolling_form(gains: DataFrame) -> DataFrame:
    """Sum each player's daily gains over a trailing seven-day window, across month boundaries."""
    epoch_day = F.unix_date(date_key_to_date(F.col("fecha_proceso")))
    window_7d = (
        Window.partitionBy("nickname")
        .orderBy(epoch_day)
        .rangeBetween(-6, Window.currentRow)
    )
    rolling_sums = (
        F.try_sum(F.zeroifnull(f"{name}_gain")).over(window_7d).alias(f"{name}_7d")
        for name in ("kills", "assists", "deaths", "minutes")
    )
    kills = F.col("kills_7d").cast("double")
    deaths = F.col("deaths_7d")
    minutes = F.col("minutes_7d")
    return gains.select(
        "nickname",
        "fecha_proceso",
        F.count("*").over(window_7d).alias("snapshots_7d"),
        *rolling_sums,
    ).select(
        "*",
        F.when(deaths > 0, (kills + F.col("assists_7d")) / deaths).alias("kda_7d"),
        F.when(minutes > 0, kills / minutes).alias("kills_per_minute_7d"),
    )


def compute_career_totals(snapshots: DataFrame) -> DataFrame:
    """Sum each player's month-end totals and find their highest-scoring qualified month."""
    totals = {name: F.try_sum(F.zeroifnull(name)) for name in _CAREER_TOTAL_COLUMNS}
    kda = F.try_divide(
        totals["kills"].cast("double") + totals["assists"], totals["deaths"]
    )
    return (
        with_scores(get_latest_monthly_snapshots(snapshots))
        .withColumn("ranked_score", F.when(F.col("qualified"), F.col("score")))
        .groupBy("nickname")
        .agg(
            F.count("*").alias("months_played"),
            F.min("periodo").alias("first_month"),
            F.max("periodo").alias("last_month"),
            *(total.alias(name) for name, total in totals.items()),
            kda.alias("career_kda"),
            F.max("ranked_score").alias("best_score"),
            arg_max("periodo", "ranked_score").alias("best_month"),
        )
    )

"""Approximate queries with known error bounds, for when an exact result is not worth the shuffle."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.plans import estimates
from skillboard.queries.defaults import CURRENT_MONTH
from skillboard.sources.inputs import CUR_PLAYERS


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's skill score quantiles, to set tier thresholds without ranking.

    Includes all snapshots. The rank error is at most 0.05%.
    """
    return estimates.estimate_score_quantiles(CUR_PLAYERS.read(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active players per day and over trailing 7-day and 30-day windows.

    The standard error is below 1%.
    """
    return estimates.estimate_active_players(CUR_PLAYERS.read(spark, data_dir))


def approx_positions(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Estimate the position of each of the month's snapshots on that month's leaderboard.

    The error is well under 1% of the leaderboard size, and a higher score never ranks worse.
    """
    return estimates.estimate_positions(CUR_PLAYERS.read(spark, data_dir), month)


def frequent_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: nicknames that account for a disproportionate share of a month's rows.

    These are mostly default names shared by many accounts. A name with at least 1% of the rows is
    always found.
    """
    return estimates.find_frequent_nicknames(CUR_PLAYERS.read(spark, data_dir))

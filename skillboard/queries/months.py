"""Monthly rankings and comparisons within and across months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skillboard.plans import activity, monthly, scoring
from skillboard.queries.defaults import CURRENT_MONTH
from skillboard.rules import ScoreWeights
from skillboard.sources.inputs import CUR_PLAYERS


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each player and month.

    Totals reset monthly, so this row covers the whole month. `recency` is 1 for the player's
    latest month.
    """
    return monthly.get_month_end_snapshots(CUR_PLAYERS.read(spark, data_dir))


def monthly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank qualified players by skill score, with one row per player and month.

    Unlike the published leaderboard, a shared nickname is deduplicated to its highest-listed row
    and values are not rounded. The other reports in this module build on these rows.
    """
    return monthly.monthly_leaderboards(
        _load_monthly_qualified_players(spark, data_dir)
    )


def points_vs_skill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points ranking with the skill ranking to show who benefits from play time.

    `places_gained` is positive for a player who ranks higher by skill than by points.
    """
    return scoring.compare_points_and_skill_ranks(
        _load_monthly_qualified_players(spark, data_dir)
    )


def playtime_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each month's points and skill rankings correlate with play time.

    Returns rank correlations from -1 to 1. A fair score correlates with play time far less than
    points do.
    """
    return scoring.compute_playtime_bias(
        _load_monthly_qualified_players(spark, data_dir)
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month rank changes, including players who entered or left the ranking.

    Returns one row per month and player ranked in that month or the previous calendar month.
    """
    return monthly.compute_rank_changes(
        _load_monthly_qualified_players(spark, data_dir)
    )


def metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per month and skill metric, including ties.

    A player with a null in one metric can still lead in the others.
    """
    return monthly.find_metric_leaders(_load_monthly_qualified_players(spark, data_dir))


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked player's percentile for each metric.

    Each value is the fraction of the month's scored players at or below the player; the best has 1.
    """
    return monthly.player_percentiles(_load_monthly_qualified_players(spark, data_dir))


def skill_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each month's ranked players into ten tiers for seeding, and summarize each tier.

    Tier 1 is the top decile. Tied scores share a tier, so tier sizes can differ.
    """
    return monthly.summarize_skill_tiers(
        _load_monthly_qualified_players(spark, data_dir)
    )


def score_breakdown(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Break each player's score down into its six terms and compare each with its median.

    A player's six contributions sum to their score and show where they could improve.
    """
    return scoring.compute_score_breakdown(
        monthly.get_scored_players_for_month(CUR_PLAYERS.read(spark, data_dir), month)
    )


def weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    month: int = CURRENT_MONTH,
    weight_sets: Mapping[str, ScoreWeights] = scoring.WEIGHT_SETS,
) -> DataFrame:
    """Rank the month's players under alternative score weights and report each rank change.

    Small changes mean that the ranking is not sensitive to the manually chosen weights.
    """
    scored_players = monthly.get_scored_players_for_month(
        CUR_PLAYERS.read(spark, data_dir), month
    )
    return scoring.compute_weight_sensitivity(scored_players, weight_sets)


def min_hours_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who would qualify each month under alternative play time thresholds.

    Returns one row per month and threshold, to help trade off leaderboard size against score noise.
    """
    return activity.min_hours_sensitivity(CUR_PLAYERS.read(spark, data_dir))


def form_vs_history(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Compare each ranked player's metrics with their own average over the previous three months.

    A `form_ratio` above 1 means better than usual. Missing months are excluded from the average,
    not counted as zero.
    """
    return monthly.compare_form_to_history(CUR_PLAYERS.read(spark, data_dir), month)


def accuracy_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high outliers in accuracy, KDA or damage, which suggest cheating or data errors.

    Uses the median and median absolute deviation (MAD), which are robust to outliers.
    Low values are never flagged.
    """
    return monthly.find_metric_outliers(
        _load_monthly_qualified_players(spark, data_dir)
    )


def _load_monthly_qualified_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.get_monthly_qualified_players(CUR_PLAYERS.read(spark, data_dir))

"""Player history queries: totals, activity and nicknames over time."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.plans import activity, identity, progress
from skillboard.queries.defaults import CURRENT_RUN
from skillboard.rules import RankingRun
from skillboard.sources.inputs import CUR_PLAYERS


def player_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change log into SCD Type 2 versions for point-in-time lookups.

    A version is valid until the day before the player's next version or the end of its month,
    whichever comes first. Both bounds are inclusive.
    """
    return progress.build_player_versions(CUR_PLAYERS.read(spark, data_dir))


def daily_snapshot_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full points board for every calendar day from the change log.

    The log only has rows for days with changes, so each player's totals are forward-filled up to
    the end of the month or the last curated date, whichever comes first.
    """
    return progress.build_daily_points_boards(CUR_PLAYERS.read(spark, data_dir))


def daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert month-to-date totals into deltas from each player's previous snapshot.

    For a month's first snapshot, the delta is the full total. Negative deltas are preserved, and a
    null in either snapshot produces a null delta.
    """
    return progress.compute_daily_gains(CUR_PLAYERS.read(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's metrics over a trailing seven-day window, across month boundaries.

    Rolling sums of daily gains reveal recent performance changes that monthly totals hide.
    """
    return progress.compute_rolling_form(daily_gains(spark, data_dir))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's monthly totals into all-time totals and find their best month.

    All months count towards the totals, but only qualified months are eligible as the best month.
    """
    return progress.compute_career_totals(CUR_PLAYERS.read(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest streak of active days and longest inactivity gap.

    A day is active if the player has a snapshot on it, so a day without a batch ends all streaks.
    """
    return activity.activity_streaks(CUR_PLAYERS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each month's new players are active, and qualify, in later months.

    Every month up to the latest has a row, even if no one in the cohort was active in it.
    """
    return activity.cohort_retention(CUR_PLAYERS.read(spark, data_dir))


def inactive_players(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """List known players missing from the leaderboard, with the reason and when they last ranked.

    The reason is 'under_hours' for players below the minimum play time this month, else 'absent'.
    """
    return activity.inactive_players(CUR_PLAYERS.read(spark, data_dir), run)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts, play time and kills by month and weekday, with all subtotals.

    Weekday 1 is Monday, and 'all' marks a subtotal. Player counts are exact distinct counts, so
    they are not additive across groups.
    """
    return activity.activity_rollup(daily_gains(spark, data_dir))


def nickname_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nicknames that differ only in case, whitespace or Unicode normalization form.

    These variants fragment a player's history. The spelling seen on the most days is canonical.
    """
    return identity.find_nickname_variants(CUR_PLAYERS.read(spark, data_dir))


def rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nicknames into player identities by following renames transitively.

    Two names are linked if they have identical totals in the same month. Only linked names are
    returned, each with its identity's most recently used name.
    """
    return identity.resolve_player_identities(CUR_PLAYERS.read(spark, data_dir))

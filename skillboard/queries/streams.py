"""Streaming jobs, each run in a fresh warehouse until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.jobs.warehouse import Warehouse
from skillboard.queries.defaults import CURRENT_RUN
from skillboard.rules import RankingRun
from skillboard.streaming import landing, snapshots


def stream_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from incoming pages, keeping the latest valid fetch of each page.

    Processes every page, including a board's last one. Rows are numbered within each page.
    """
    return landing.PageExtractStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming pages by board and hour for failed, broken and late fetches.

    A fetch counts as failed if it lacks HTTP status 200, broken if it has status 200 but no
    complete ranking table, and late if it arrived after its run date.
    """
    return landing.FetchHealthStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_backup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming backup file once and summarize its contents in a ledger.

    Valid lines go to the raw table and invalid lines to quarantine. Returns the ledger.
    """
    return landing.BackupIngestStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate incoming raw rows and return the inserted snapshots.

    A late-arriving row supersedes duplicates with later dates, so the result matches a backfill.
    """
    return snapshots.CurateStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's qualification date per month from incoming raw rows.

    A late-arriving row can move that date earlier. Later counter decreases don't revoke it.
    """
    return snapshots.QualificationStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_interval_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's monthly average of hours between snapshots.

    Covers all months and players, qualified or not, and handles out-of-order snapshots.
    """
    return snapshots.IntervalHoursStream(Warehouse.fresh(spark)).catch_up(data_dir)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """Update the skill leaderboard as curated snapshots arrive.

    After each micro-batch, the stored leaderboard matches the batch result for all rows so far.
    """
    return snapshots.LeaderboardStream(Warehouse.fresh(spark), run).catch_up(data_dir)

"""ETL jobs that load pages and backups into the raw, curated and final tables.

Each job writes to a fresh warehouse in the shared directory; the input directory is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillboard.jobs import curate, ingest
from skillboard.jobs.daily import DailyRun, Stage, recover
from skillboard.jobs.parallel import run_concurrently
from skillboard.jobs.warehouse import Warehouse
from skillboard.operators.grouping import collect_distinct_dates
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.plans import pages
from skillboard.plans.coverage import raw_batch_sizes
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.raw_quality import summarize_play_time_parsing
from skillboard.queries.defaults import LATEST_PAGES_RUN, PREVIOUS_PAGES_RUN
from skillboard.rules import RankingRun
from skillboard.schemas import CURATED
from skillboard.sources.backup import read_backup, write_backup
from skillboard.sources.inputs import (
    BACKUP_FILES,
    BOARD_PAGES,
    CUR_PLAYERS,
    RAW_PLAYERS,
)
from skillboard.sources.scratch import checkpoint


def daily_run(
    spark: SparkSession, data_dir: str, run: RankingRun = LATEST_PAGES_RUN
) -> DataFrame:
    """Run the pipeline on one day's landed pages and return the final table.

    The day's batch is backed up, appended to the raw table and curated; older raw batches are left
    unchanged. Use `jobs.daily.DailyRun` to run against a specific warehouse.
    """
    warehouse = Warehouse.fresh(spark)
    DailyRun(warehouse, data_dir, run).execute()
    return warehouse.final.read()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    first: RankingRun = PREVIOUS_PAGES_RUN,
    second: RankingRun = LATEST_PAGES_RUN,
) -> DataFrame:
    """Interrupt and resume two daily runs, rerun the second, and count rows by store and date.

    This simulates failures to check idempotency: counts must match those of two uninterrupted runs.
    """
    warehouse = Warehouse.fresh(spark)
    for run, last_stage in ((first, Stage.RAW), (second, Stage.CURATED)):
        DailyRun(warehouse, data_dir, run).execute(stop_after=last_stage)
        DailyRun(warehouse, data_dir, run).execute()
    DailyRun(warehouse, data_dir, second).execute()
    return warehouse.inventory()


def outage_recovery(
    spark: SparkSession, data_dir: str, run: RankingRun = LATEST_PAGES_RUN
) -> DataFrame:
    """Backfill missed days from backups and landed pages, and return the rebuilt final table.

    For each date, source precedence is the raw table, then backup files, then pages. All raw dates
    are then curated.
    """
    warehouse = Warehouse.fresh(spark)
    recover(warehouse, data_dir, run)
    return warehouse.final.read()


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages each run requires and flag those that are missing or unusable.

    Returns one row per board, run date and required page. The page count comes from the board's
    first page, and the last page is not required. Failed first pages are also logged.
    """
    statuses = checkpoint(
        pages.get_page_statuses(
            repartition_small_scan(BOARD_PAGES.read(spark, data_dir))
        )
    )
    return ingest.check_pages(Warehouse.fresh(spark), statuses).drop("last_status")


def extract_board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed pages into raw string rows with a sequential position and the snapshot date.

    Rows come from each required page's latest usable fetch: one with HTTP status 200 and a ranking
    table that is not truncated. Positions start at 1 for each board and run.
    """
    return ingest.extract_pages(
        Warehouse.fresh(spark), BOARD_PAGES.read(spark, data_dir)
    )


def decode_protected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nicknames that the site obfuscates in links, and report those that fail to decode.

    Returns one row per nickname cell with a link, across all usable fetches. The name is null if
    the link has no valid hex encoding.
    """
    return pages.extract_protected_names(
        repartition_small_scan(BOARD_PAGES.read(spark, data_dir))
    )


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every run's batch to the raw table and return its row counts per date.

    The table has no primary key, so duplicates are kept. Comparing total and distinct row counts
    reveals a batch that was loaded twice.
    """
    warehouse = Warehouse.fresh(spark)
    run_concurrently(
        spark,
        lambda: warehouse.seed_raw(data_dir),
        lambda: ingest.append_runs(warehouse, BOARD_PAGES.read(spark, data_dir)),
    )
    return raw_batch_sizes(warehouse.raw.read())


def csv_backup_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all raw batches, rewrite the latest to simulate a rerun, and read the backup.

    Each raw row is returned with its year and month partition. Values round-trip unchanged, except
    that empty strings become null.
    """
    raw = RAW_PLAYERS.read(spark, data_dir)
    backup_dir = Warehouse.fresh(spark).backup_folder
    write_backup(raw, backup_dir)
    rerun_dates = collect_distinct_dates(raw, "fecha_proceso")[-1:]
    write_backup(raw.filter(F.col("fecha_proceso").isin(rerun_dates)), backup_dir)
    return read_backup(spark, backup_dir)


def csv_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw table's missing dates from backup files, quarantining malformed lines.

    Returns the restored rows with their source file. A line is malformed if it has an unclosed
    quote, does not have 14 fields, or has a date that differs from the file's.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.seed_raw(data_dir)
    return ingest.restore_backups(warehouse, BACKUP_FILES.read(spark, data_dir))


def parse_stat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw counts and percentages as numbers, and derive the three ratios.

    Returns one row per raw row. Parsing is lenient so that no value can fail a load: the valid
    numeric prefix is used, unparseable text becomes 0 and nulls are preserved.
    """
    typed_rows = cast_raw_rows(RAW_PLAYERS.read(spark, data_dir))
    return typed_rows.drop("days_played", "hours_played", "minutes_played")


def parse_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct Spanish duration string into days, hours and minutes.

    Row counts show how common each string is. Units that are not found default to 0.
    """
    return summarize_play_time_parsing(RAW_PLAYERS.read(spark, data_dir))


def curate_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest raw batch and return the new or changed rows that were appended.

    Most listed players have not played since the previous day. A row is kept only if its change key
    (nickname, points, kills, assists and deaths) is not already in the curated table.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.seed(data_dir)
    curate.curate_latest_batch(warehouse)
    return warehouse.added_snapshots().select(*CURATED.names)


def curate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all raw batches as if loaded in date order, and return the appended rows.

    Among duplicate snapshots, only those with the earliest date are added, regardless of arrival
    order.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.seed(data_dir)
    curate.curate_backlog(warehouse)
    return warehouse.added_snapshots().select(*CURATED.names)


def curated_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the curated table to remove duplicates caused by reruns and pagination overlap.

    Duplicates inflate leaderboard row counts and historical sums. `copies` is the number of
    original rows that each deduplicated row represents.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.seed_curated(data_dir)
    return curate.rewrite_without_copies(warehouse)


def player_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table of each player's latest snapshot and upsert all raw batches into it.

    The table has one row per nickname, so lookups do not need to scan the change log.
    """
    warehouse = Warehouse.fresh(spark)
    curate.merge_player_state(warehouse, CUR_PLAYERS.read(spark, data_dir))
    curate.merge_player_state(
        warehouse, cast_raw_rows(RAW_PLAYERS.read(spark, data_dir))
    )
    return warehouse.player_state.read()

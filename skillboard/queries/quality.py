"""Data quality checks for every pipeline stage, from backup files to the curated table."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.jobs.ingest import validate_raw
from skillboard.jobs.warehouse import Warehouse
from skillboard.operators.grouping import collect_distinct_dates
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.plans import coverage, curated_quality, curation, raw_quality, scoring
from skillboard.sources.backup import parse_backup_lines, extract_valid_rows
from skillboard.sources.inputs import (
    BACKUP_FILES,
    BOARD_PAGES,
    CUR_PLAYERS,
    RAW_PLAYERS,
)


def raw_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of every raw cell, quarantine invalid rows and report each error.

    Casting never fails, so this is where malformed data surfaces. Returns one row per invalid cell.
    """
    return validate_raw(Warehouse.fresh(spark), RAW_PLAYERS.read(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every raw batch to detect format drift on the source site.

    Returns exact null, empty and distinct counts, the maximum length and the most frequent value.
    """
    return raw_quality.profile_columns(RAW_PLAYERS.read(spark, data_dir))


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and correct the win counts and play times that the standard cast misparses.

    Typical cases are 1,000 or more wins, 100 or more days, weeks, uppercase and missing accents.
    """
    return raw_quality.find_misparsed_values(RAW_PLAYERS.read(spark, data_dir))


def misreading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each player's rank would change if misparsed values were corrected.

    Each month of the raw table is ranked with both the standard and the corrected values, to show
    whether reprocessing the history is worthwhile.
    """
    return scoring.compute_parse_error_impact(RAW_PLAYERS.read(spark, data_dir))


def batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the players added, changed or removed between consecutive raw batches.

    Compares only points, kills, assists and deaths. A spike in 'gone' rows suggests missing pages.
    """
    typed_df = curation.cast_raw_rows(RAW_PLAYERS.read(spark, data_dir))
    return raw_quality.diff_batches(
        typed_df, collect_distinct_dates(typed_df, "fecha_proceso")
    )


def skipped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that change detection would drop even though they contain new data.

    These rows match an earlier month on the tracked columns, or differ only in untracked
    statistics.
    """
    typed_df = curation.cast_raw_rows(RAW_PLAYERS.read(spark, data_dir))
    return curation.find_skipped_changes(typed_df, CUR_PLAYERS.read(spark, data_dir))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nicknames with multiple curated rows on the same date and classify the cause.

    The cause is a rerun ('copy'), a listing that shifted across a page boundary ('page_border'), or
    multiple accounts with the same name ('shared_name').
    """
    return curated_quality.duplicate_snapshots(CUR_PLAYERS.read(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative counters that decrease within a month.

    Causes are account resets, malformed text and shared names. Returns one row per decrease, with
    the counter's most recent prior value and its date.
    """
    return curated_quality.counter_regressions(CUR_PLAYERS.read(spark, data_dir))


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pipeline stage that each calendar day's batch reached.

    The stage shows whether a gap needs curation, a restore or an extraction, or is unrecoverable.
    """
    sources = (CUR_PLAYERS, RAW_PLAYERS, BACKUP_FILES, BOARD_PAGES)
    return coverage.batch_calendar(
        *(source.read(spark, data_dir) for source in sources)
    )


def backup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the backup files against the raw table by date.

    Identical rows are matched one to one; unmatched rows are counted for each side.
    """
    backup_df = extract_valid_rows(
        parse_backup_lines(repartition_small_scan(BACKUP_FILES.read(spark, data_dir)))
    )
    return coverage.reconcile_backup(backup_df, RAW_PLAYERS.read(spark, data_dir))

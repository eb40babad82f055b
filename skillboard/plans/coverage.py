"""Date coverage per storage layer, reconciliation between layers, and month ranges per run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.functions import dates
from skillboard.plans.snapshots import with_period
from skillboard.schemas import HISTORY_MONTHS, RAW
from skillboard.sources.backup import extract_file_date
from skillboard.sources.scratch import checkpoint


def batch_calendar(
    curated: DataFrame, raw: DataFrame, backup_files: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Classify each day's batch as 'curated', 'raw', 'backup', 'fetched' or 'lost'."""
    date_key = F.col("fecha_proceso")
    sources = {
        "cur_rows": (curated, dates.date_key_to_date(date_key)),
        "raw_rows": (raw, dates.date_key_to_date(date_key.cast("long"))),
        "backup_count": (backup_files, dates.try_parse_date(extract_file_date())),
        "fetch_count": (fetches, F.date_sub("run_date", 1)),
    }
    source_dates = (
        df.select(date_col.alias("snapshot_date"), F.lit(name).alias("source"))
        for name, (df, date_col) in sources.items()
    )
    counts = checkpoint(
        reduce(DataFrame.union, source_dates)
        .groupBy("snapshot_date")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )
    all_days = F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    stage = (
        F.when(F.col("cur_rows") > 0, "curated")
        .when(F.col("raw_rows") > 0, "raw")
        .when(F.col("backup_count") > 0, "backup")
        .when(F.col("fetch_count") > 0, "fetched")
        .otherwise("lost")
    )
    return (
        counts.select(F.explode(all_days).alias("snapshot_date"))
        .join(counts, "snapshot_date", "left")
        .fillna(0)
        .withColumn("stage", stage)
    )


def raw_batch_sizes(raw: DataFrame) -> DataFrame:
    """Count the total rows, distinct rows and distinct nicknames in each raw batch."""
    return (
        raw.groupBy(*RAW.names)
        .count()
        .groupBy("fecha_proceso")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("cs_nick").alias("nicknames"),
        )
    )


def reconcile_backup(backup: DataFrame, raw: DataFrame) -> DataFrame:
    """Count one-to-one backup/raw row matches per date, treating nulls as empty strings."""
    is_backup = F.col("is_backup")
    matched_rows = F.col("matched_rows")
    return (
        backup.select(*RAW.names, F.lit(True).alias("is_backup"))
        .union(raw.select(*RAW.names, F.lit(False)))
        .fillna("")
        .groupBy(*RAW.names)
        .agg(
            F.count_if(is_backup).alias("in_backup"),
            F.count_if(~is_backup).alias("in_raw"),
        )
        .groupBy("fecha_proceso")
        .agg(
            F.sum("in_backup").alias("backup_rows"),
            F.sum("in_raw").alias("raw_rows"),
            F.sum(F.least("in_backup", "in_raw")).alias("matched_rows"),
        )
        .withColumn("only_backup", F.col("backup_rows") - matched_rows)
        .withColumn("only_raw", F.col("raw_rows") - matched_rows)
    )


def run_month_bounds(curated: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the month bounds for the run after each snapshot date, consistent with `RankingRun`."""
    date_key = F.col("fecha_proceso")
    as_of = F.col("as_of")
    bounds = {
        "qualifying_month": F.date_sub(as_of, 1),
        "history_from": dates.subtract_months(as_of, HISTORY_MONTHS),
        "history_to": dates.subtract_months(as_of, 1),
        "clamped_from": F.add_months(as_of, -HISTORY_MONTHS),
        "clamped_to": F.add_months(as_of, -1),
    }
    history_months = dates.month_range(F.col("history_from"), F.col("history_to"))
    monthly_counts = with_period(curated).groupBy("periodo").count()
    return (
        curated.select(date_key)
        .union(raw.select(date_key.cast("long")))
        .distinct()
        .select(F.date_add(dates.date_key_to_date(date_key), 1).alias("as_of"))
        .withColumns(
            {name: dates.date_to_month(date_col) for name, date_col in bounds.items()}
        )
        .withColumn("periodo", F.explode(history_months))
        .join(monthly_counts, "periodo", "left")
        .groupBy(as_of, *bounds)
        .agg(F.zeroifnull(F.sum("count")).alias("history_rows"))
    )

"""Write pipe-delimited backups of raw batches, and read both well-formed and corrupt ones."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from skillboard.functions.text import find_all, find_first, full_match, remove
from skillboard.schemas import RAW, RAW_CELLS, TEXT, schema

_HEADER = ("POSITION", *(name.upper() for name in RAW_CELLS), "fecha_proceso")
# Partition column -> (start, length) of its substring of the snapshot date.
_PARTITION_SUBSTRINGS = {
    "backup_year": (1, 4),
    "backup_month": (5, 2),
    "backup_date": (1, 8),
}
_CSV_OPTIONS = {
    "sep": "|",
    "escape": '"',
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^|]*+'


def write_backup(raw_df: DataFrame, path: str) -> None:
    """Write raw rows partitioned by year, month and date, overwriting only the dates present."""
    _build_partitioned_writer(raw_df.select(*RAW.names).toDF(*_HEADER)).options(
        **_CSV_OPTIONS
    ).csv(path)


def replace_backup(raw_df: DataFrame, path: str, dates: Collection[str]) -> None:
    """Like `write_backup`, but overwrite any `dates` missing from `raw_df` with a header-only file.

    `raw_df` may be sourced from `path`: it is read once, before any files are replaced.
    """
    observation = Observation()
    write_backup(
        raw_df.observe(observation, F.collect_set("fecha_proceso").alias("dates")), path
    )
    if empty_dates := sorted(set(dates).difference(observation.get["dates"])):
        empty_dates_df = raw_df.sparkSession.tvf.explode(F.lit(empty_dates)).toDF(
            "fecha_proceso"
        )
        _build_partitioned_writer(
            empty_dates_df, F.lit("|".join(_HEADER)).alias("line")
        ).text(path)


def read_backup(
    spark: SparkSession, path: str, skip_dates: Collection[str] = ()
) -> DataFrame:
    """Read the output of `write_backup`: the raw columns, `backup_year` and `backup_month`.

    Values round-trip exactly, except that empty strings are read as null.
    """
    backup_schema = schema(RAW, **dict.fromkeys(_PARTITION_SUBSTRINGS, TEXT))
    reader = spark.read.schema(backup_schema).options(
        multiLine="true", mode="FAILFAST", **_CSV_OPTIONS
    )
    return (
        reader.csv(path)
        .filter(~F.col("backup_date").isin(*skip_dates))
        .drop("backup_date")
    )


def extract_file_date() -> Column:
    """Extract the date from a `file_path` ending in `players_<YYYYMMDD>.csv`; null if no match."""
    return find_first(F.col("file_path"), r"players_(\d{8})\.csv\z")


def parse_backup_lines(files_df: DataFrame) -> DataFrame:
    """Split possibly corrupt backup files into lines and validate each line.

    Only files with a `file_date` are parsed. Empty lines and headers are skipped anywhere in the
    file. Returns `file_path`, `file_date`, `line`, its `fields`, and a `fault` that is null for
    a valid line and otherwise 'quotes', 'field_count' or 'date'.
    """
    lines = F.split(remove(F.col("csv_text"), r"\A\x{FEFF}"), r"[\r\n]+")
    line, fields = F.col("line"), F.col("fields")
    error_type = (
        F.when(fields.isNull(), "quotes")
        .when(F.size(fields) != len(RAW), "field_count")
        .when(F.element_at(fields, -1) != F.col("file_date"), "date")
    )
    return (
        files_df.withColumn("file_date", extract_file_date())
        .filter(F.isnotnull("file_date"))
        .select("file_path", "file_date", F.explode(lines).alias("line"))
        .filter((line != "") & ~line.startswith(f"{_HEADER[0]}|"))
        # The generator blocks predicate pushdown, so later filters don't re-evaluate the split.
        .withColumn("fields", F.explode(F.array(_split_fields(line))))
        .withColumn("fault", error_type)
    )


def extract_valid_rows(lines_df: DataFrame) -> DataFrame:
    """Return `file_path` and the raw columns of valid parsed lines; empty fields become null."""
    raw_columns = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(RAW.names)
    )
    return lines_df.filter(F.isnull("fault")).select("file_path", *raw_columns)


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return `file_path`, `line` and `fault` for the invalid lines from `parse_backup_lines`."""
    return lines_df.filter(F.isnotnull("fault")).select("file_path", "line", "fault")


def _build_partitioned_writer(
    df: DataFrame, projection: Column | str = "*"
) -> DataFrameWriter:
    partition_columns = (
        F.substring("fecha_proceso", *span).alias(name)
        for name, span in _PARTITION_SUBSTRINGS.items()
    )
    writer = df.select(projection, *partition_columns).write.partitionBy(
        *_PARTITION_SUBSTRINGS
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")


def _split_fields(line: Column) -> Column:
    """Split a line into fields; null on malformed quoting, which Spark's CSV reader would hide."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    has_valid_quotes = full_match(
        line, rf"(?:{_CSV_FIELD_PATTERN})(?:\|(?:{_CSV_FIELD_PATTERN}))*+"
    )
    unquoted_fields = F.transform(
        find_all(F.concat(line, F.lit("|")), rf"\G({_CSV_FIELD_PATTERN})\|"), unquote
    )
    return F.when(~line.contains('"'), F.split(line, r"\|")).when(
        has_valid_quotes, unquoted_fields
    )

"""Raw table quality checks: format validation, column profiling, parse errors and batch diffs."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import all_of
from skillboard.functions.durations import play_time_parts, total_minutes
from skillboard.functions.literals import map_lookup
from skillboard.functions.metrics import play_minutes
from skillboard.functions.numbers import grouped_integer, leading_integer
from skillboard.functions.text import full_match
from skillboard.operators.grouping import arg_max
from skillboard.plans.curation import CHANGE_KEY
from skillboard.schemas import RAW_COUNTS

_ROW_ID_COLUMNS = ("fecha_proceso", "list_position", "cs_nick")

_COUNT_PATTERN = r"\d+|\d{1,3}(?:\.\d{3})++"
_DURATION_UNIT_PATTERNS = (r"\d+ días?", r"\d+ horas?", r"\d+ minutos?")
_DURATION_PATTERNS = (
    *_DURATION_UNIT_PATTERNS,
    *(" y ".join(pair) for pair in combinations(_DURATION_UNIT_PATTERNS, 2)),
    "{}, {} y {}".format(*_DURATION_UNIT_PATTERNS),
)
CELL_FORMATS = {
    "cs_nick": r"(?s).+",
    **dict.fromkeys((*RAW_COUNTS, "damage"), _COUNT_PATTERN),
    "points": rf"-?(?:{_COUNT_PATTERN})",
    "accuaracy": r"0*(?:\d{1,2},\d{2}|100,00)%",
    "time_played": "|".join(_DURATION_PATTERNS),
}


def is_valid_row() -> Column:
    """Return whether every cell of a raw row matches its expected format; never null."""
    return all_of(map(_matches_format, CELL_FORMATS))


def find_invalid_cells(raw: DataFrame) -> DataFrame:
    """Return one row per invalid cell, with `fault` set to 'null', 'empty' or 'format'."""
    cell_checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("bad_value"),
            _matches_format(name).alias("fits"),
        )
        for name in CELL_FORMATS
    )
    value = F.col("bad_value")
    error_type = (
        F.when(value.isNull(), "null").when(value == "", "empty").otherwise("format")
    )
    return (
        raw.select(*_ROW_ID_COLUMNS, F.inline(F.array(*cell_checks)))
        .filter(~F.col("fits"))
        .select(*_ROW_ID_COLUMNS, "column_name", value, error_type.alias("fault"))
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute exact column statistics per batch from a single value-count aggregation."""
    value, frequency = F.col("value"), F.col("uses")

    def frequency_if(condition: Column) -> Column:
        return F.when(condition, frequency).otherwise(0)

    return (
        raw.unpivot("fecha_proceso", None, "column_name", "value")
        .groupBy("fecha_proceso", "column_name", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy("fecha_proceso", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(frequency_if(value.isNull())).alias("null_count"),
            F.sum(frequency_if(value == "")).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            arg_max("value", "uses").alias("top_value"),
            F.max(frequency_if(value.isNotNull())).alias("top_count"),
        )
    )


def summarize_play_time_parsing(raw: DataFrame) -> DataFrame:
    """Return the parsed components and row count of each distinct play time string."""
    parts = play_time_parts(F.col("time_played"))
    value_counts = raw.groupBy("time_played").agg(F.count("*").alias("row_count"))
    return value_counts.withColumns(parts).select("time_played", *parts, "row_count")


def find_misparsed_values(raw: DataFrame) -> DataFrame:
    """Return win counts and play times that standard parsing gets wrong, with corrected values."""

    def build_comparison(
        name: str, text: Column, standard: Column, corrected: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            text.alias("raw_text"),
            standard.alias("standard_value"),
            corrected.alias("corrected_value"),
        )

    wins = F.col("games_won")
    time_played = F.col("time_played")
    comparisons = F.array(
        build_comparison(
            "games_won", wins, leading_integer(wins), grouped_integer(wins)
        ),
        build_comparison(
            "play_minutes", time_played, play_minutes(), total_minutes(time_played)
        ),
    )
    return (
        raw.withColumns(play_time_parts(time_played))
        .select(*_ROW_ID_COLUMNS, F.inline(comparisons))
        .filter(F.col("standard_value") != F.col("corrected_value"))
    )


def diff_batches(typed_rows: DataFrame, batch_dates: Sequence[int]) -> DataFrame:
    """Find players who are 'new', 'changed' or 'gone' between consecutive `batch_dates`.

    A player's state in a batch is the set of their distinct change keys. The sets are compared
    key by key and never collected, since a shared nickname can have an unbounded number of keys.
    """
    next_dates = dict(pairwise(sorted(batch_dates)))
    previous_dates = {later: earlier for earlier, later in next_dates.items()}
    batch_date = F.col("listed_on")
    comparison_date = F.col("fecha_proceso")
    change_kind = (
        F.when(F.bool_and("added"), "new")
        .when(F.bool_and("removed"), "gone")
        .otherwise("changed")
    )
    # Each row is used in two comparisons: one for its own batch date and one for the next.
    comparison_dates = F.array(batch_date, map_lookup(next_dates, batch_date, "long"))
    return (
        typed_rows.filter(F.isnotnull("nickname"))
        .withColumnRenamed("fecha_proceso", "listed_on")
        .withColumn("fecha_proceso", F.explode(comparison_dates))
        .filter(comparison_date.isin(*previous_dates))
        .groupBy(comparison_date, *CHANGE_KEY)
        .agg(
            F.bool_and(batch_date == comparison_date).alias("added"),
            F.bool_and(batch_date < comparison_date).alias("removed"),
        )
        .groupBy(comparison_date, "nickname")
        .agg(
            map_lookup(previous_dates, comparison_date, "long").alias("previous_date"),
            change_kind.alias("change_kind"),
            F.count_if("added").alias("states_added"),
            F.count_if("removed").alias("states_removed"),
        )
        .filter(F.col("states_added") + F.col("states_removed") > 0)
    )


def _matches_format(name: str) -> Column:
    return full_match(F.col(name), CELL_FORMATS[name]).eqNullSafe(True)

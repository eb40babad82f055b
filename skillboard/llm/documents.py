"""Text column expressions and helpers for annotating documents with arbitrary extra columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import all_of, let
from skillboard.operators.joins import sparse_left_join

WORD = r"[^\x20\x09-\x0D]+"
# Documents are keyed by ID and text, so rows with the same ID but different text stay separate.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, a non-null `text`, and `columns`."""
    return docs.select(*_key(), text_or_empty().alias("text"), *columns)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once per row."""
    temp_col = _temp_column_name()
    # Use a generator, since Catalyst inlines a plain expression into every filter that uses it.
    df = docs.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    to_struct: Callable[[Column], Column],
    few: bool = False,
) -> DataFrame:
    """Left-join `annotations` and add the fields of `to_struct(annotation)` as columns.

    `annotations` has at most one row per `DOCUMENT_KEY`. `to_struct` receives that row as a struct,
    or null if there is no match. Set `few` when matches are sparse to avoid shuffling unmatched
    documents, at the cost of a second scan.
    """
    key = _temp_column_name()
    annotation_col = _temp_column_name()
    keyed_docs = docs.withColumn(key, F.struct(*_key()))
    lookup = annotations.select(
        F.struct(*DOCUMENT_KEY).alias(key), F.struct("*").alias(annotation_col)
    )
    if few:
        joined = sparse_left_join(keyed_docs, lookup, [key], lookup.count())
    else:
        conditions = (
            keyed_docs[key][name].eqNullSafe(lookup[key][name]) for name in DOCUMENT_KEY
        )
        joined = keyed_docs.join(lookup, all_of(conditions), "left")
    return with_struct_fields(joined, to_struct(F.col(annotation_col))).drop(
        key, annotation_col
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(WORD)


def explode_lines(docs: DataFrame) -> DataFrame:
    """Replace `text` with one row per non-blank `line` and its zero-based `line_no`."""
    exploded = docs.select(
        "*", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    )
    return exploded.drop("text").filter(has_word(F.col("line")))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. Null text stays null."""

    def join_remaining(all_lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: F.get(all_lines, line_no)), "\n"
        )

    has_removals = text.isNotNull() & (F.size(line_numbers) > 0)
    return F.when(has_removals, let(split_lines(text), join_remaining)).otherwise(text)


def _key() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"

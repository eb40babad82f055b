"""Aggregations that combine rows map-side, before the shuffle."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return the maximum of `columns` per key, compared left to right with nulls lowest.

    Partial aggregation shuffles one row per key per task, however many rows the key has.
    `aggregates` are evaluated over all rows of the key. Tasks sort by the keys, so put the
    highest-cardinality key first for best performance.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_winner"), *aggregates
    )
    return max_rows.select("*", "_winner.*").drop("_winner")


def arg_max(value_col: str, order_col: str) -> Column:
    """Aggregate to the `value_col` of the row with the highest `order_col`.

    Ties resolve to the smallest value. Rows with a null in either column are ignored.
    """
    both_non_null = F.isnotnull(value_col) & F.isnotnull(order_col)
    return F.min(F.when(both_non_null, F.struct(F.negative(order_col), value_col)))[
        value_col
    ]


def collect_distinct_dates(df: DataFrame, column: str) -> list[Any]:
    """Collect a column's sorted distinct dates or months; low cardinality makes this safe."""
    return sorted(value for (value,) in df.select(column).distinct().collect())

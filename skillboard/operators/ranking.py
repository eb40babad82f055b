"""Exact ranks and medians within groups that are far too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skillboard.operators import joins
from skillboard.operators.search import with_count_below
from skillboard.sources.scratch import checkpoint_with_metrics

# Keep ranges small so each task gets many of them and row counts stay balanced across tasks.
ROWS_PER_RANGE = 25_000
_SAMPLES_PER_BOUNDARY = 20
_DUMMY_GROUP_COLUMN = "_group"


class Ranking:
    """Distributed ranking of `df` by `key` within each group, with null keys last.

    A window partitioned by month would sort a whole month in one task. Instead, sampled boundaries
    split the key space into ranges of similar size. Tasks rank within their ranges, and a small
    table of range sizes provides each range's row offset. Each boundary value gets its own range,
    as does null: these rows all tie and need no sorting, so they stay distributed across tasks.
    A hot key is almost certain to become a boundary. Sampling never affects the result.

    The number of boundaries scales with the row count, and is zero for small inputs. Beyond 625
    million rows, the ranges and the size table both grow with the square root of the row count.

    Args:
        df: The rows to rank. They are computed once and eagerly checkpointed.
        key: The sort key, of an orderable type. Use a struct to sort by multiple values.
        within: Non-null grouping columns. If empty, all rows form a single group.
        descending: Whether to sort in descending order.
        aggregates: Named aggregates to evaluate over all rows while checkpointing.

    Attributes:
        rows: The checkpointed input, for callers to reuse.
        row_count: The number of input rows.
        measured: The values of `aggregates`, by name.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Column | str,
        within: Sequence[str] = (),
        descending: bool = True,
        **aggregates: Column,
    ):
        self._within = list(within) or [_DUMMY_GROUP_COLUMN]
        self._descending = descending
        checkpointed, self.measured = checkpoint_with_metrics(
            df if within else df.withColumn(_DUMMY_GROUP_COLUMN, F.lit(0)),
            row_count=F.count("*"),
            group_count=F.approx_count_distinct(F.xxhash64(*self._within)),
            **aggregates,
        )
        self.rows = checkpointed.drop(_DUMMY_GROUP_COLUMN)
        self.row_count: int = self.measured["row_count"]
        self._keyed = checkpointed.withColumn(
            "_key", F.col(key) if isinstance(key, str) else key
        )

    def standings(self) -> DataFrame:
        """Add `rows_ahead`, `rows_tied` (including the row itself) and group size `field_size`."""
        return self._standings(self._in_ranges())

    def positions(self, name: str = "position", in_order: bool = False) -> DataFrame:
        """Add the 1-based rank. As in SQL RANK, ties share a rank and leave a gap after it.

        With `in_order`, the output is sorted by group and rank. This needs no extra shuffle:
        ranges are assigned to partitions in order, and a hot key still spans multiple tasks.
        """
        bucketed = self._in_ranges()
        if in_order:
            bucketed = bucketed.repartitionByRange(
                *self._within, self._order("_range"), "_tie_piece"
            )
        ranked = self._standings(bucketed).withColumn(name, F.col("rows_ahead") + 1)
        ranked = ranked.drop("rows_ahead", "rows_tied", "field_size")
        group_cols = [
            column for column in self._within if column != _DUMMY_GROUP_COLUMN
        ]
        return ranked.sortWithinPartitions(*group_cols, name) if in_order else ranked

    def medians(self, name: str = "median") -> DataFrame:
        """Return each group's lower median key. Only the range containing it is sorted."""
        median_index = F.floor(
            (F.col("field_size") - (0 if self._descending else 1)) / 2
        )
        offset, size = F.col("_before"), F.col("_size")
        contains_median = (offset <= median_index) & (median_index < offset + size)
        return (
            self._in_ranges()
            .filter(contains_median)
            .groupBy(*self._within, "_key", "_before", "field_size")
            .agg(F.count("*").alias("_size"))
            .withColumn(
                "_before", offset + F.sum(size).over(self._window("_key")) - size
            )
            .filter(contains_median)
            .select(*self._within, F.col("_key").alias(name))
            .drop(_DUMMY_GROUP_COLUMN)
        )

    def _standings(self, bucketed: DataFrame) -> DataFrame:
        range_window = self._window("_key", "_range", "_tie_piece")
        ties = F.count("*").over(
            range_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return bucketed.select(
            *self.rows.columns,
            (F.col("_before") + F.rank().over(range_window) - 1).alias("rows_ahead"),
            F.nvl2("_tie_piece", "_size", ties).alias("rows_tied"),
            "field_size",
        )

    def _in_ranges(self) -> DataFrame:
        """Add each row's `_range`, that range's `_size` and offset `_before`, and `field_size`.

        `_tie_piece` salts the ranges in which all rows tie, and is null for other ranges.
        """
        boundaries, boundary_count = _sample_range_boundaries(
            self._keyed, self.row_count
        )
        null_range_id = -1 if self._descending else 2 * boundary_count + 1
        bucketed = _with_range_id(
            self._keyed, boundaries, boundary_count, null_range_id
        )
        range_sizes = self._range_sizes(bucketed)
        join_keys = [*self._within, "_range"]
        if (
            self.measured["group_count"] * (2 * boundary_count + 2)
            <= joins.MAX_BROADCAST_ROWS
        ):
            return bucketed.join(F.broadcast(range_sizes), join_keys)
        return joins.skew_join(bucketed, range_sizes, join_keys)

    def _range_sizes(self, bucketed: DataFrame) -> DataFrame:
        cumulative = self._window("_range")
        whole_group = cumulative.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sizes = bucketed.groupBy(*self._within, "_range").agg(
            F.count("*").alias("_size")
        )
        return sizes.select(
            "*",
            (F.sum("_size").over(cumulative) - F.col("_size")).alias("_before"),
            F.sum("_size").over(whole_group).alias("field_size"),
        )

    def _window(self, order_col: str, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols, *self._within).orderBy(
            self._order(order_col)
        )

    def _order(self, column: str) -> Column:
        return (
            F.desc_nulls_last(column) if self._descending else F.asc_nulls_last(column)
        )


def rank_columns(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str],
    rank_expr: Column | None = None,
) -> DataFrame:
    """Replace each of the numeric `columns` with its descending rank, using a single ranking.

    The remaining columns must uniquely identify a row. `rank_expr` is an expression to return
    instead of the rank, defined over the columns that `Ranking.standings` adds.
    """
    if rank_expr is None:
        rank_expr = F.col("rows_ahead") + 1
    id_cols = [name for name in df.columns if name not in columns]
    if len({df.schema[name].dataType for name in columns}) > 1:
        df = df.withColumns({name: _exact_numeric_key(F.col(name)) for name in columns})
    unpivoted = df.unpivot(id_cols, list(columns), "_column", "_value")
    ranked = Ranking(unpivoted, "_value", [*within, "_column"]).standings()
    return ranked.groupBy(*id_cols).agg(
        *(
            F.max(F.when(F.col("_column") == name, rank_expr)).alias(name)
            for name in columns
        )
    )


def _exact_numeric_key(value: Column) -> Column:
    """Build a common sort key for doubles and integers; doubles lose precision beyond 53 bits."""
    sort_key = F.struct(
        value.cast("double").alias("near"), value.try_cast("long").alias("whole")
    )
    return F.when(value.isNotNull(), sort_key)


def _sample_range_boundaries(df: DataFrame, row_count: int) -> tuple[Column, int]:
    """Return evenly spaced keys from a small sample as a constant array, along with its length."""
    array_type = ArrayType(df.schema["_key"].dataType)
    target_count = min(row_count // ROWS_PER_RANGE, math.isqrt(row_count))
    if not target_count:
        return F.array().cast(array_type), 0
    sample_size = min(row_count, target_count * _SAMPLES_PER_BOUNDARY)
    stride = max(1, sample_size // target_count)
    sorted_keys = F.sort_array(F.collect_list("_key"))
    boundaries = F.array_distinct(
        F.filter(sorted_keys, lambda _, index: index % stride == 0)
    )
    # Serialize to JSON so keys of any type round-trip through the driver as a single value.
    sample = df.sample(fraction=sample_size / row_count, seed=0)
    boundaries_json, boundary_count = sample.agg(
        F.to_json(boundaries), F.size(boundaries)
    ).first()
    return F.from_json(F.lit(boundaries_json), array_type), boundary_count


def _with_range_id(
    df: DataFrame, boundaries: Column, boundary_count: int, null_range_id: int
) -> DataFrame:
    """Assign ascending range IDs: even for keys between boundaries, odd for keys on a boundary."""
    key, count_below = F.col("_key"), F.col("_below")
    on_boundary = F.get(boundaries, count_below).eqNullSafe(key).cast("int")
    return (
        with_count_below(df, "_below", key, boundaries, boundary_count)
        .withColumn(
            "_range",
            F.when(key.isNull(), null_range_id).otherwise(
                2 * count_below + on_boundary
            ),
        )
        .withColumn(
            "_tie_piece", F.when(F.col("_range") % 2 != 0, F.spark_partition_id())
        )
    )

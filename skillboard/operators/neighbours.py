"""Exact k-nearest neighbours for low-dimensional points in the unit cube."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import sum_columns, clamp, sum_of_squares
from skillboard.functions.literals import typed_literal
from skillboard.operators.joins import skew_join
from skillboard.operators.ranking import Ranking
from skillboard.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

# Points on each side in Z-order used to bound the search radius. More give tighter bounds.
_Z_ORDER_WINDOW = 24
_Z_ORDER_BLOCK_SIZE = 512
# The finest grid has 2 ** _FINEST_LEVEL cells per axis.
_FINEST_LEVEL = 30
# Prevents rounding errors from excluding a point that lies exactly on the radius.
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return `id_col`, `neighbour_no`, `neighbour` and `distance` for each point's `k` nearest.

    Distances are Euclidean over `axes`, whose values must be in [0, 1]; ties resolve to the
    smaller ID. Points are first deduplicated by coordinates. Each point's neighbours on a Z-order
    curve give a radius guaranteed to contain enough other points. The search then probes the few
    cells within that radius on a grid of matching resolution, so the cost per point is about the
    same in dense and sparse regions.
    """
    points, point_count = checkpoint_with_count(points.select(id_col, *axes))
    # Keep k + 1 IDs because each point is its own nearest neighbour.
    unique_points = _with_radius(
        _deduplicate_points(points, id_col, axes, k + 1), axes, k
    )
    by_distance = Window.partitionBy(*axes).orderBy("distance", "neighbour")
    nearest = (
        _pairs_within_radius(unique_points, axes)
        .select(*axes, "distance", F.explode("labels").alias("neighbour"))
        .withColumn("closeness", F.row_number().over(by_distance))
        .filter(F.col("closeness") <= k + 1)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "near"
            )
        )
    )
    excluding_self = F.filter("near", lambda item: item["neighbour"] != F.col(id_col))
    return (
        skew_join(points, nearest, axes, row_count=point_count)
        .select(
            id_col, F.posexplode(F.slice(excluding_self, 1, k)).alias("index", "item")
        )
        .withColumn("neighbour_no", F.col("index") + 1)
        .select(id_col, "neighbour_no", "item.neighbour", "item.distance")
    )


def _deduplicate_points(
    points: DataFrame, id_col: str, axes: Sequence[str], max_ids: int
) -> DataFrame:
    """Deduplicate by coordinates, keeping the `max_ids` smallest IDs since ties resolve to them."""
    by_id = Window.partitionBy(*axes).orderBy(id_col)
    return (
        points.withColumn("label_no", F.row_number().over(by_id))
        .filter(F.col("label_no") <= max_ids)
        .groupBy(*axes)
        .agg(F.collect_list(id_col).alias("labels"))
    )


def _with_radius(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a `radius` containing `k` other points, and the finest `grid` with cells that wide."""
    ranking = Ranking(
        points.withColumn("_z_order", _z_order(axes)), F.struct("_z_order", *axes)
    )
    half_width = max(_Z_ORDER_WINDOW, k)
    block_size = max(_Z_ORDER_BLOCK_SIZE, k + 1)
    # Merge the trailing partial block into the previous one so every block has enough points.
    last_block = F.lit(ranking.row_count // block_size - 1)
    block = F.least(F.floor(F.col("rows_ahead") / block_size), last_block)
    window = (
        Window.partitionBy(block)
        .orderBy("rows_ahead")
        .rowsBetween(-half_width, half_width)
    )

    distances = F.sort_array(F.transform("along", lambda other: _distance(axes, other)))
    radius = F.coalesce(F.get(distances, k), F.lit(math.sqrt(len(axes)))) + _EPSILON
    level = clamp(F.floor(-F.log2("radius")), 0, _FINEST_LEVEL)
    return (
        ranking.standings()
        .withColumn("along", F.collect_list(F.struct(*axes)).over(window))
        .select(*axes, "labels", radius.alias("radius"))
        .withColumn("grid", F.pow(2.0, level).cast("int"))
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order (Morton) code by interleaving coordinate bits, most significant first."""
    bits = min(_FINEST_LEVEL, 62 // len(axes))
    scaled = [(F.col(axis) * (2**bits - 1)).cast("int") for axis in axes]

    def append_digit(acc: Column, bit: Column) -> Column:
        digit = sum_columns(
            F.getbit(value, bit) * 2**index for index, value in enumerate(scaled)
        )
        return acc * 2 ** len(axes) + digit

    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("long"), append_digit
    )


def _pairs_within_radius(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """For each point, return the `labels` and `distance` of every point within its radius."""
    points, metrics = checkpoint_with_metrics(
        points, sites=F.count("*"), grids=F.collect_set("grid")
    )
    cells = {f"cell_{axis}": _cell(F.col(axis)) for axis in axes}
    grid_index = (
        points.withColumn(
            "grid", F.explode(typed_literal(metrics["grids"], "array<int>"))
        )
        .withColumns(cells)
        .select("grid", *cells, F.struct(*axes).alias("other"), "labels")
    )
    index_size = metrics["sites"] * len(metrics["grids"])
    return (
        skew_join(
            grid_index,
            _explode_probe_cells(points, axes),
            ["grid", *cells],
            row_count=index_size,
        )
        .withColumn("distance", _distance(axes, F.col("other")))
        .filter(F.col("distance") <= F.col("radius"))
    )


def _explode_probe_cells(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode each point into one row per grid cell within its radius, up to three per axis."""
    radius, grid = F.col("radius"), F.col("grid")
    probes, axis_distances = points.drop("labels"), []
    for axis in axes:
        coordinate = F.col(axis)
        cell_range = F.sequence(_cell(coordinate - radius), _cell(coordinate + radius))
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_range))
        centre_offset = F.abs(coordinate * grid - F.col(f"cell_{axis}") - 0.5)
        axis_distances.append(F.greatest(centre_offset - 0.5, F.lit(0.0)))
    return probes.filter(F.sqrt(sum_of_squares(axis_distances)) <= radius * grid)


def _cell(coordinate: Column) -> Column:
    grid = F.col("grid")
    return F.least((F.greatest(coordinate, F.lit(0.0)) * grid).cast("int"), grid - 1)


def _distance(axes: Sequence[str], other: Column) -> Column:
    return F.sqrt(sum_of_squares(F.col(axis) - other[axis] for axis in axes))

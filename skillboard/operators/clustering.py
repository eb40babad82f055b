"""Deterministic k-means for low-dimensional points in the unit cube.

MLlib's k-means initializes from a sample of each partition, so its clusters depend on row order.
This implementation initializes from a coarse grid over the data, which is order-independent and
places the centroids close enough to convergence that few full iterations are needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import sum_columns, sum_of_squares
from skillboard.functions.literals import typed_literal
from skillboard.sources.scratch import checkpoint_with_count

_GRID_CELLS = 256
_NUM_RESTARTS = 8
_GRID_ITERATIONS = 30
# Rounding masks the floating-point differences caused by distributed summation order.
_DECIMALS = 12


class _ClusterStats(NamedTuple):
    """Means and sizes of the non-empty clusters, and the number of reassigned points."""

    means: np.ndarray
    sizes: np.ndarray
    moved: int


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tol: float = 0.01
) -> DataFrame:
    """Add `cluster_no` (1-based, largest cluster first) and `centre_distance` to the centroid.

    Produces `k` clusters, or one per distinct point if there are fewer. Iteration stops when the
    fraction of points that are closer to another cluster's centroid is at most `tol`.
    """
    points, point_count = checkpoint_with_count(points)
    if point_count == 0:
        return points.withColumns(
            {"cluster_no": F.lit(1), "centre_distance": F.lit(0.0)}
        )

    cluster = _nearest_centroid(features, _initial_centroids(points, features, k))
    stats = _group(points, features, cluster)
    while True:
        centroids = stats.means
        if len(centroids) < k:
            centroids = _add_farthest_point(points, features, centroids)
        next_cluster = _nearest_centroid(features, centroids)
        next_stats = _group(points, features, next_cluster, before=cluster)
        if len(centroids) == len(stats.means) and next_stats.moved <= tol * point_count:
            break
        cluster, stats = next_cluster, next_stats

    size_ranks = 1 + np.argsort(np.argsort(-stats.sizes, kind="stable"))
    return points.withColumn("_cluster", cluster).select(
        *points.columns,
        F.get(typed_literal(size_ranks.tolist(), "array<int>"), "_cluster").alias(
            "cluster_no"
        ),
        F.get(_centroid_distances(features, stats.means), "_cluster").alias(
            "centre_distance"
        ),
    )


def _initial_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Run k-means with restarts on the non-empty cells of a fixed grid, weighted by point count."""
    bins = max(1, round(_GRID_CELLS ** (1 / len(features))))
    cell_id = sum_columns(
        F.least(F.floor(F.col(feature) * bins), F.lit(bins - 1)) * bins**index
        for index, feature in enumerate(features)
    )
    cell_means, weights, _ = _group(points, features, cell_id)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit_centroids(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(
            cell_means,
            min(k, len(cell_means)),
            replace=False,
            p=weights / weights.sum(),
        )
        for _ in range(_GRID_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            centroids = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (fit_centroids(seed) for seed in range(_NUM_RESTARTS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _group(
    points: DataFrame,
    features: Sequence[str],
    cluster: Column,
    before: Column | None = None,
) -> _ClusterStats:
    """Collect statistics per `cluster`, which must have a small, bounded cardinality."""
    is_reassigned = F.lit(True) if before is None else F.col("_group") != before
    summaries = (
        points.withColumn("_group", cluster)
        .groupBy("_group")
        .agg(F.array(*map(F.avg, features)), F.count("*"), F.count_if(is_reassigned))
        .collect()
    )
    _, means, sizes, reassigned_counts = zip(*sorted(summaries), strict=True)
    return _ClusterStats(
        np.round(means, _DECIMALS), np.array(sizes), sum(reassigned_counts)
    )


def _add_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Append the point farthest from its nearest centroid, unless every point is a centroid."""
    farthest = F.max(
        F.struct(F.array_min(_centroid_distances(features, centroids)), *features)
    )
    distance, *point = points.agg(farthest).first()[0]
    return (
        np.vstack([centroids, point]) if distance > 10 ** (1 - _DECIMALS) else centroids
    )


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _centroid_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroid_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def distance_to(centroid: Column) -> Column:
        return F.sqrt(
            sum_of_squares(F.col(name) - centroid[i] for i, name in enumerate(features))
        )

    return F.transform(
        typed_literal(centroids.tolist(), "array<array<double>>"), distance_to
    )

"""Exact connected components of similar nodes from candidate buckets, without materializing pairs.

Two nodes are linked if they share a bucket and satisfy a similarity predicate. Each task processes
bounded-size tiles, compares only nodes that are not yet connected, and emits one edge per node.

Oversized buckets are salted across several tiles. A few pivot nodes (the `guide` column) are
replicated to all of them, so a large cluster of near duplicates is connected in linear time. A
second pass compares the unmatched nodes, those outside the bucket's largest component, with the
whole bucket, so no link is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.llm.batches import map_partitions
from skillboard.operators.components import connected_components
from skillboard.operators.joins import skew_join
from skillboard.sources.scratch import save

TILE_SIZE = 512
GUIDES_PER_BUCKET = 8

# Takes a tile's payloads and returns a similarity predicate over two indices into that list.
Comparison = Callable[[list], Callable[[int, int], bool]]


def linked_components(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return each linked `node` with its `root`, the smallest node in its connected component.

    Args:
        members: Integer (`bucket`, `node`) pairs. Materialize this first; it is read repeatedly.
        payloads: The `payload` of each `node`, passed to `compare`.
        compare: Builds the similarity predicate, which must be symmetric and true for equal
            payloads.
    """
    sized_members = skew_join(members, _distinct_buckets(members), ["bucket"])
    edges = save(
        _connect_tiles(_initial_tiles(sized_members), payloads, compare), "links"
    )
    oversized = edges.filter(F.col("size") > TILE_SIZE)
    if not oversized.isEmpty():
        edges = edges.union(
            save(
                _connect_tiles(_unmatched_tiles(oversized), payloads, compare), "links"
            )
        )
    return connected_components(edges.select("node", "root"))


def _distinct_buckets(members: DataFrame) -> DataFrame:
    """Return the `size` of each multi-node bucket, deduplicating buckets with the same members."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest")
    )
    multi_node = bucket_stats.filter(F.col("size") > 1)
    return (
        multi_node.groupBy("size", "digest")
        .agg(F.min("bucket").alias("bucket"))
        .drop("digest")
    )


def _initial_tiles(members: DataFrame) -> DataFrame:
    num_tiles = _tile_count("size")
    is_pivot = _hash_salt("guide", F.col("size")) < GUIDES_PER_BUCKET
    tiles = F.when(is_pivot, _below(num_tiles)).otherwise(
        F.array(_hash_salt("tile", num_tiles))
    )
    return members.select(
        "bucket",
        "size",
        "node",
        is_pivot.alias("guide"),
        F.explode(tiles).alias("tile"),
    )


def _unmatched_tiles(edges: DataFrame) -> DataFrame:
    """Build a tile grid that partitions unmatched nodes by row and the whole bucket by column."""
    component_sizes = edges.groupBy("bucket", "root").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    members = skew_join(edges, largest.filter(F.col("strays") > 0), ["bucket"])
    height = _tile_count("strays")
    width = _tile_count("size")
    col_tiles = F.transform(
        _below(height), lambda row: row * width + _hash_salt("column", width)
    )
    row_tiles = F.transform(
        _below(width), lambda col: _hash_salt("row", height) * width + col
    )
    is_unmatched = F.col("root") != F.col("main_root")
    tiles = F.when(is_unmatched, F.array_union(col_tiles, row_tiles)).otherwise(
        col_tiles
    )
    return members.select(
        "bucket",
        "size",
        "node",
        F.lit(False).alias("guide"),
        F.explode(tiles).alias("tile"),
    )


def _connect_tiles(
    tiles: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Assign each node its `root` within each tile, preferring pivot nodes as roots."""

    def connect_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (bucket, _, size), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            nodes, tile_payloads = zip(*map(itemgetter(3, 4), tile_rows), strict=True)
            for index, root in _local_components(
                len(nodes), compare(list(tile_payloads))
            ):
                yield bucket, size, nodes[index], nodes[root]

    sorted_tiles = (
        tiles.join(payloads, "node")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", F.desc("guide"), "node")
        .select("bucket", "tile", "size", "node", "payload")
    )
    return map_partitions(
        sorted_tiles,
        connect_partition,
        "bucket long, size long, node long, root long",
        4096,
    )


def _local_components(
    count: int, is_linked: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    """Yield each index in `range(count)` with the smallest index in its component, using BFS."""
    unvisited = list(range(count))
    while unvisited:
        root = unvisited.pop(0)
        component = [root]
        for index in component:
            yield index, root
            candidates, unvisited = unvisited, []
            for candidate in candidates:
                (component if is_linked(index, candidate) else unvisited).append(
                    candidate
                )


def _tile_count(size_col: str) -> Column:
    return F.ceil(F.col(size_col) / TILE_SIZE)


def _below(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _hash_salt(namespace: str, num_salts: Column) -> Column:
    """Return a salt in [0, `num_salts`) for each member, deterministic across task retries."""
    return F.pmod(F.xxhash64(F.lit(namespace), "bucket", "node"), num_salts)

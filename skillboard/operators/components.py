"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never increases, and a chain of n nodes converges in about log n iterations.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.operators.joins import skew_join
from skillboard.sources.scratch import checkpoint_with_count, checkpoint_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `root`, the smallest node in its component.

    `raw_edges` has two columns, the endpoints of undirected edges. Self-loops and edges with a
    null endpoint are ignored.
    """
    edges, edge_count = checkpoint_with_count(
        raw_edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    steps = cycle((_small_star, _large_star))
    # Converged once neither step changes an edge: every component is then a star around its root.
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges, metrics = checkpoint_with_metrics(
            next(steps)(edges, edge_count), moves=F.count_if("moved")
        )
        edges = updated_edges.drop("moved")
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    nodes = F.explode(F.array("high", "low"))
    return edges.select(nodes.alias("node"), F.col("low").alias("root")).distinct()


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if it is smaller."""
    parents = _parents(edges).withColumnRenamed("high", "low")
    return skew_join(edges, parents, ["low"], "left", edge_count).select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    is_moved = F.col("low") != F.col("parent")
    new_high = F.when(is_moved, F.col("low")).otherwise(F.col("high"))
    return (
        skew_join(edges, _parents(edges), ["high"], row_count=edge_count)
        .groupBy(new_high.alias("high"), F.col("parent").alias("low"))
        .agg(F.bool_or(is_moved).alias("moved"))
    )


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))

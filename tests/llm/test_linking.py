"""Tests for bucketed connected components against an all-pairs comparison within each bucket."""

from random import Random

from skillboard.llm.linking import linked_components
from tests.llm.corpus import reference_connected_components
from tests.support.spark import make_df


def compute_component_roots(
    spark, buckets: dict[int, list[int]], node_values: dict[int, int], make_comparator
) -> dict:
    memberships = [
        (bucket, node) for bucket, nodes in buckets.items() for node in nodes
    ]
    components_df = linked_components(
        make_df(spark, memberships, "bucket long, node long"),
        make_df(spark, node_values.items(), "node long, payload long"),
        make_comparator,
    )
    return {node: node for node in node_values} | dict(components_df.collect())


def test_splitting_buckets_preserves_components(spark, small_tiles):
    rng = Random(0)
    node_values = {node: rng.randrange(150) for node in range(90)}
    buckets = {
        0: list(range(60)),
        1: list(range(50, 90)),
        2: [3, 89],
        3: [3, 89],
        4: [7],
    }

    def has_edge(left, right):
        in_same_bucket = any(
            left in nodes and right in nodes for nodes in buckets.values()
        )
        return in_same_bucket and abs(node_values[left] - node_values[right]) <= 1

    def make_comparator(payloads):
        return lambda left, right: abs(payloads[left] - payloads[right]) <= 1

    assert compute_component_roots(
        spark, buckets, node_values, make_comparator
    ) == reference_connected_components(node_values, has_edge)


def test_large_component_has_linear_comparison_count_and_bounded_tiles(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    node_values = dict.fromkeys(range(1, 20_000), 1) | {0: 5, 20_000: 5}

    def make_comparator(payloads):
        assert len(payloads) < 1_000

        def is_equal(left, right):
            comparison_count.add(1)
            return payloads[left] == payloads[right]

        return is_equal

    roots = compute_component_roots(
        spark, {0: list(node_values)}, node_values, make_comparator
    )
    assert roots == {
        node: 0 if value == 5 else 1 for node, value in node_values.items()
    }
    assert comparison_count.value < 10 * len(node_values)

"""Tests for connected components against a set-based Python reference implementation."""

from itertools import pairwise
from random import Random

import pytest

from skillboard.operators.components import connected_components
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df

_random = Random(0)
GRAPHS = {
    "shuffled chain": list(pairwise(_random.sample(range(200), 200))),
    "star around its greatest node": [(999, leaf) for leaf in range(100)],
    "sparse": [(_random.randrange(150), _random.randrange(150)) for _ in range(100)],
    "cycle, repeats, loop and null": [
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (1, 2),
        (7, 7),
        (8, None),
    ],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_labels_each_node_with_min_id_in_its_component(spark, as_if_large, links):
    component_by_node = {}
    for src, dst in links:
        if src != dst and None not in (src, dst):
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    expected = [(node, min(members)) for node, members in component_by_node.items()]
    assert_same_rows(
        connected_components(make_df(spark, links, "a int, b int")), expected
    )

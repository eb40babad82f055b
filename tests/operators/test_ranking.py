"""Tests for distributed ranks and medians against Python reference implementations."""

import math
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from skillboard.operators import ranking
from skillboard.operators.ranking import Ranking, rank_columns
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_largest_task_share, get_physical_plan

EDGE_CASE_SCORES = (None, 0.0, -0.0, 5.0, math.inf, -math.inf, 5e-324, 0.1 + 0.2, 0.3)


@pytest.fixture(params=["one range", "broadcast ranges", "joined ranges"])
def any_size(request, monkeypatch):
    if request.param == "broadcast ranges":
        monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 3)
    elif request.param == "joined ranges":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def scores() -> list[tuple]:
    rng = Random(0)
    rows = [
        (
            row_id,
            rng.choice("aab"),
            rng.choice((rng.random(), rng.choice(EDGE_CASE_SCORES))),
        )
        for row_id in range(600)
    ]
    return [*rows, (600, "single", 1.0), (601, "pair", 1.0), (602, "pair", 2.0)]


@pytest.mark.parametrize("descending", [True, False])
def test_standings_count_preceding_and_tied_rows(spark, scores, any_size, descending):
    def sort_key(score):
        return (1, 0) if score is None else (0, -score if descending else score)

    expected = []
    for row_id, group, score in scores:
        sort_keys = [
            sort_key(other_score)
            for _, other_group, other_score in scores
            if other_group == group
        ]
        preceding_count = sum(other_key < sort_key(score) for other_key in sort_keys)
        expected.append(
            (row_id, preceding_count, sort_keys.count(sort_key(score)), len(sort_keys))
        )

    df = make_df(spark, scores, "number int, league string, score double")
    standings_df = Ranking(df, "score", ["league"], descending).standings()
    assert_same_rows(standings_df.drop("league", "score"), expected)


@pytest.mark.parametrize("descending", [True, False])
def test_median_is_lower_middle_value(spark, scores, any_size, descending):
    scored_rows = [row for row in scores if row[2] is not None]
    expected = {
        group: statistics.median_low(
            score for _, row_group, score in scored_rows if row_group == group
        )
        for group in ("a", "b", "single", "pair")
    }
    df = make_df(spark, scored_rows, "number int, league string, score double")
    assert_same_rows(
        Ranking(df, "score", ["league"], descending).medians(), expected.items()
    )


@pytest.mark.parametrize(("within", "descending"), [([], True), (["league"], False)])
def test_in_order_sorts_positions_without_extra_shuffle(
    spark, scores, any_size, within, descending
):
    df = make_df(spark, scores, "number int, league string, score double")
    score_ranking = Ranking(df, "score", within, descending)
    ordered_df = score_ranking.positions(in_order=True)
    assert "Exchange" not in get_physical_plan(ordered_df).partition("Window")[0]
    ordered_rows = ordered_df.collect()
    sort_keys = [
        [row[column] for column in (*within, "position")] for row in ordered_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(score_ranking.positions(), ordered_rows)


def test_struct_key_orders_strings_by_code_point(spark, any_size):
    names = [
        "",
        '"',
        "B",
        "\\",
        "a",
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "\N{DIRECT HIT}",
    ]
    ordered_rows = [(tier, name) for tier in range(3) for name in names]
    df = make_df(spark, reversed(ordered_rows), "tier int, name string")
    positions_df = Ranking(df, F.struct("tier", "name"), descending=False).positions()
    assert_same_rows(
        positions_df,
        [(*row, position) for position, row in enumerate(ordered_rows, start=1)],
    )


def test_all_null_keys_tie_for_first_position(spark, any_size):
    df = make_df(spark, [(None,)] * 30, "score double")
    assert_same_rows(Ranking(df, "score").positions(), [(None, 1)] * 30)


def test_skewed_scores_are_distributed_across_tasks(spark, as_if_large):
    row_id = F.col("id")
    score = F.when(row_id % 3 == 0, 1.0).when(row_id % 3 == 1, row_id / 7)
    df = spark.range(0, 6_000, numPartitions=24).withColumn("score", score)
    score_ranking = Ranking(df, "score")
    assert get_largest_task_share(score_ranking.standings()) < 1 / 3
    assert get_largest_task_share(score_ranking.positions(in_order=True)) < 1 / 3


def test_mixed_type_columns_are_ranked_without_precision_loss(spark):
    rows = [
        ("a", 2**60, 0.5),
        ("b", 2**60 + 1, 0.25),
        ("c", None, 1e300),
        ("d", 2**60, None),
    ]
    players_df = make_df(spark, rows, "name string, points long, score double")
    ranked_df = rank_columns(players_df, ["points", "score"], within=[])
    assert_same_rows(ranked_df, [("a", 2, 2), ("b", 1, 3), ("c", 4, 1), ("d", 2, 4)])

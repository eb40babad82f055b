"""Tests that estimates stay within their error bounds."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from skillboard.plans import estimates
from skillboard.queries import sketches
from skillboard.queries.catalog import load_reference_sql
from tests.support.compare import assert_same_rows
from tests.support.database import Database
from tests.support.spark import make_df


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    scores_by_month = dict(
        Database(folder).rows(
            f"""SELECT periodo, list(score) FROM ({load_reference_sql("curated_metrics")})
                WHERE score IS NOT NULL GROUP BY periodo"""
        )
    )
    rows = sketches.approx_score_quantiles(spark, folder).collect()
    assert len(rows) == len(scores_by_month) * len(estimates.SCORE_PERCENTILES)
    for month, percentile, count, estimate in rows:
        month_scores = np.array(scores_by_month[month])
        assert count == len(month_scores)
        assert np.sum(month_scores < estimate) <= (percentile / 100 + 0.005) * count + 1
        assert (
            np.sum(month_scores <= estimate) >= (percentile / 100 - 0.005) * count - 1
        )


def test_active_player_estimates_are_within_five_percent(spark, folder):
    query = (
        "SELECT fecha_proceso, list(nickname) FROM cur_players GROUP BY fecha_proceso"
    )
    names_by_day = dict(Database(folder).rows(query))
    rows = sketches.approx_active_players(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        day: len(names) for day, names in names_by_day.items()
    }
    for end, _, *estimated_counts in rows:
        for days, estimate in zip(
            estimates.TRAILING_DAYS, estimated_counts, strict=True
        ):
            start = int(
                f"{datetime.strptime(str(end), '%Y%m%d') - timedelta(days=days):%Y%m%d}"
            )
            exact = len(
                set().union(
                    *(names_by_day[day] for day in names_by_day if start < day <= end)
                )
                - {None}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_players_include_empty_nickname_and_exclude_null(spark):
    df = make_df(
        spark, [(None, 20241231), ("", 20250101)], "nickname string, fecha_proceso long"
    )
    expected = [(20241231, 1, 0, 0, 0), (20250101, 1, 1, 1, 1)]
    assert_same_rows(estimates.estimate_active_players(df), expected)


def test_position_error_is_within_one_percent_of_leaderboard_size(spark, folder):
    database = Database(folder)
    predicate = "periodo = 202503 AND score IS NOT NULL"
    month_scores = np.array(
        database.rows(
            f"SELECT score FROM ({load_reference_sql('monthly_leaderboards')}) WHERE {predicate}"
        )
    )
    rows = sketches.approx_positions(spark, folder).orderBy("score").collect()
    snapshots_query = f"SELECT nickname, fecha_proceso, score FROM ({load_reference_sql('daily_snapshots')})"
    assert_same_rows(
        [row[:3] for row in rows], database.rows(f"{snapshots_query} WHERE {predicate}")
    )

    estimated_positions = [row.estimated_position for row in rows]
    assert estimated_positions == sorted(estimated_positions, reverse=True)
    assert (
        1 <= estimated_positions[-1] <= estimated_positions[0] <= len(month_scores) + 1
    )
    for row in rows:
        assert row.field_size == len(month_scores)
        assert (
            abs(row.estimated_position - 1 - np.sum(month_scores > row.score))
            <= len(month_scores) / 100 + 1
        )


def test_finds_frequent_nicknames_in_long_tailed_data(spark):
    counts = Counter({"Player": 30_000, "": 1_000, "just under": 499, None: 5_000})
    counts.update(f"p{index}" for index in range(105_000 - counts.total()))
    rows = [
        (name, 20250301)
        for name in np.random.default_rng(0).permutation([*counts.elements()])
    ]
    snapshots_df = make_df(spark, rows, "nickname string, fecha_proceso long")

    heavy_hitters = {
        row.nickname: row
        for row in estimates.find_frequent_nicknames(snapshots_df).collect()
    }
    assert set(heavy_hitters) == {"Player", ""}
    for name, row in heavy_hitters.items():
        assert row.month_rows == 100_000
        assert abs(row.estimated_rows - counts[name]) <= math.ceil(
            0.005 * row.month_rows
        )

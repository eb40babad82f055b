"""Tests for the snake draft and team balancing."""

from collections import defaultdict
from random import Random

import pytest

from skillboard.models.teams import balanced_teams, snake_draft
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df

_random = Random(0)
SCORE_DISTRIBUTIONS = {
    "several blocks": [_random.lognormvariate(1, 0.4) for _ in range(3_003)],
    "faulty extremes": [
        *(_random.gauss(4, 1) for _ in range(200)),
        7e6,
        3e4,
        90.0,
        -50.0,
    ],
    "a third tied": [
        _random.choice((4.0, _random.random(), _random.random())) for _ in range(150)
    ],
    "three teams": [float(2**power) for power in range(15)],
    "one team": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    "no team": [1.0, 2.0],
}


def players(spark, scores, step=1):
    rows = [(f"p{index}", score) for index, score in enumerate(scores)]
    return make_df(spark, rows[::step], "nickname string, score double")


def test_snake_draft_alternates_pick_order_and_leaves_reserves_unassigned(spark):
    draft_df = snake_draft(players(spark, [9.0, 5.0, 5.0, 2.0, 1.0]), team_size=2)
    assert_same_rows(
        draft_df,
        [
            ("p0", 9.0, 1, 1, 1, 11.0),
            ("p1", 5.0, 2, 1, 2, 10.0),
            ("p2", 5.0, 3, 2, 2, 10.0),
            ("p3", 2.0, 4, 2, 1, 11.0),
            ("p4", 1.0, 5, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "scores", SCORE_DISTRIBUTIONS.values(), ids=SCORE_DISTRIBUTIONS
)
def test_few_balanced_team_pairs_can_be_improved_by_a_swap(spark, scores):
    drafted = snake_draft(players(spark, scores)).dropna().collect()
    balanced = balanced_teams(players(spark, scores)).collect()
    assert_same_rows([row[:2] for row in balanced], [row[:2] for row in drafted])
    sum_sq_before, sum_sq_after = (
        sum(row.team_score**2 for row in rows) for rows in (drafted, balanced)
    )
    assert sum_sq_after <= sum_sq_before * (1 + 1e-9)

    scores_by_team = defaultdict(list)
    for row in balanced:
        scores_by_team[row.team_score, row.team_no].append(row.score)
    assert sorted(team_no for _, team_no in scores_by_team) == list(
        range(1, len(scores) // 5 + 1)
    )
    for (team_score, _), member_scores in scores_by_team.items():
        assert (len(member_scores), sum(member_scores)) == (
            5,
            pytest.approx(team_score),
        )

    teams = [scores_by_team[key] for key in sorted(scores_by_team)]
    pairs = [(teams[index], teams[-1 - index]) for index in range(len(teams) // 2)]
    assert sum(compute_max_gap_reduction(*pair) > 0.05 for pair in pairs) <= 0.1 * len(
        pairs
    )


def compute_max_gap_reduction(
    weak_team: list[float], strong_team: list[float]
) -> float:
    gap = sum(strong_team) - sum(weak_team)
    return max(
        gap - abs(gap - 2 * (outgoing - incoming))
        for outgoing in strong_team
        for incoming in weak_team
    )


def test_balanced_teams_are_independent_of_row_order(spark):
    scores = SCORE_DISTRIBUTIONS["several blocks"]
    reversed_df = players(spark, scores, step=-1).repartition(3)
    assert_same_rows(
        balanced_teams(players(spark, scores)), balanced_teams(reversed_df)
    )

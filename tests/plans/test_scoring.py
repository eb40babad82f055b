"""Tests for ranking sensitivity to score weights and parsing mode (standard or careful)."""

from collections import defaultdict

from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.monthly import get_scored_players_for_month
from skillboard.plans.scoring import (
    compute_parse_error_impact,
    compute_weight_sensitivity,
)
from skillboard.rules import ScoreWeights
from skillboard.schemas import CURATED, RAW
from skillboard.sources.inputs import RAW_PLAYERS
from tests.support.compare import assert_same_rows
from tests.support.database import Database
from tests.support.rows import make_raw_row, make_snapshot, write_inputs
from tests.support.spark import make_df


def test_custom_weights_are_compared_with_standard_weights(spark):
    rows = [
        make_snapshot("sniper", 20250301, shot_acc_ratio=30.0),
        make_snapshot("tank", 20250301, kda=3.0),
    ]
    players_df = get_scored_players_for_month(make_df(spark, rows, CURATED), 202503)
    sensitivity_df = compute_weight_sensitivity(
        players_df, {"aim only": ScoreWeights(1, 0, 0, 0, 0, 0)}
    )
    assert_same_rows(
        sensitivity_df,
        [("aim only", "sniper", 3.0, 1, 1), ("aim only", "tank", 2.0, 2, -1)],
    )


def test_correcting_play_time_parse_errors_changes_positions(spark):
    rows = [
        make_raw_row("honest", 20250320),
        make_raw_row("inflated", 20250320, time_played="5 semanas y 1 hora"),
        make_raw_row("overlooked", 20250320, time_played="20 HORAS"),
        make_raw_row(
            "endless", 20250320, time_played=f"0 horas, {2**70} semanas", deaths="0"
        ),
        make_raw_row("casual", 20250320, time_played="2 horas"),
    ]
    impact_df = compute_parse_error_impact(make_df(spark, rows * 2, RAW))
    assert_same_rows(
        impact_df.select(
            "nickname", "standard_position", "careful_position", "places_gained"
        ),
        [
            ("honest", 2, 1, 1),
            ("inflated", 1, 3, -2),
            ("overlooked", None, 2, None),
            ("endless", 3, 4, -1),
        ],
    )


def test_each_parsing_mode_matches_reference_leaderboard(spark, data_dir, tmp_path):
    raw_df = RAW_PLAYERS.read(spark, data_dir)
    standings = defaultdict(lambda: {False: (None, None), True: (None, None)})
    for careful in (False, True):
        typed_rows = [
            row.asDict() for row in cast_raw_rows(raw_df, careful=careful).collect()
        ]
        database = Database(
            write_inputs(tmp_path / str(careful), cur_players=typed_rows)
        )
        for month, name, position, *_, score in database.result("monthly_leaderboards"):
            standings[month, name][careful] = (position, score)
    expected = [
        (*key, *by_mode[False], *by_mode[True]) for key, by_mode in standings.items()
    ]
    assert_same_rows(compute_parse_error_impact(raw_df).drop("places_gained"), expected)

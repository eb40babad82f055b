"""Tests for the published leaderboard against hand-computed results."""

from datetime import date

from skillboard.plans import leaderboard
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.snapshots import with_period
from skillboard.rules import RankingRun, ScoreWeights
from skillboard.schemas import CURATED, RAW
from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_row, make_snapshot
from tests.support.spark import make_df, get_physical_plan

RUN = RankingRun(date(2024, 4, 27))
ANA_SNAPSHOTS = [
    make_snapshot("ana", 20240131, 10, kda=1.5, dmg_done=36_000),
    make_snapshot("ana", 20240310, 1, kda=9.0),
    make_snapshot("ana", 20240330, 20, kda=2.0, dmg_done=144_000),
    make_snapshot("ana", 20240410, 4, minutes_played=40, kda=2.2),
    make_snapshot("ana", 20240426, 9, minutes_played=20, kda=2.4),
]


def test_one_raw_row_produces_one_leaderboard_row(spark):
    cells = {
        "points": "12.345",
        "games_won": "17",
        "kills": "1.250",
        "assists": "250",
        "deaths": "600",
        "hs": "400",
        "hits": "5.000",
        "shots": "20.000",
        "accuaracy": "25,00%",
        "damage": "150.000",
        "time_played": "1 día, 6 horas y 40 minutos",
    }
    typed_df = cast_raw_rows(
        make_df(spark, [make_raw_row("ana", 20240426, **cells)], RAW)
    )
    expected = (1, "ana", 0.55, 6.71, 0.68, 2.5, 1.36, 25.0, 2.0, 4.855, 20240426)
    assert_same_rows(leaderboard.build_current_leaderboard(typed_df, RUN), [expected])


def test_any_snapshot_in_month_with_five_whole_hours_qualifies(spark):
    rows = [
        make_snapshot("almost", 20240420, 4, minutes_played=59),
        make_snapshot("last month", 20240331, 20),
        make_snapshot(None, 20240420, 20),
        make_snapshot("", 20240420, 5),
        make_snapshot("wiped", 20240405, 6),
        make_snapshot("wiped", 20240420, 0),
    ]
    qualified_df = leaderboard.qualified_players(make_df(spark, rows, CURATED), RUN)
    assert_same_rows(qualified_df, [("", 20240420, 5, 1), ("wiped", 20240405, 6, 2)])


def test_ranks_by_unrounded_score_with_nulls_last(spark):
    rows = [
        make_snapshot("ahead by a hair", 20240420, dmg_done=72_001),
        make_snapshot("twice", 20240420),
        make_snapshot("twice", 20240420),
        make_snapshot("weak", 20240420, kda=0.5),
        make_snapshot("never died", 20240420, kda=None),
        make_snapshot("no points", 20240420, points=None),
    ]
    leaderboard_df = leaderboard.build_current_leaderboard(
        make_df(spark, rows, CURATED), RUN
    )
    assert_same_rows(
        leaderboard_df.select("position", "calificacion"),
        [(1, 3.45), (2, 3.45), (2, 3.45), (4, 2.45), (5, None), (5, None)],
    )


def test_min_hours_and_weights_are_configurable(spark):
    rows = [
        make_snapshot("sniper", 20240420, 1, shot_acc_ratio=60.0),
        make_snapshot("brawler", 20240420),
    ]
    accuracy_only_run = RankingRun(
        RUN.as_of, min_hours=1, weights=ScoreWeights(1, 0, 0, 0, 0, 0)
    )
    leaderboard_df = leaderboard.build_current_leaderboard(
        make_df(spark, rows, CURATED), accuracy_only_run
    )
    actual_df = leaderboard_df.select("position", "nombre_jugador", "calificacion")
    assert_same_rows(actual_df, [(1, "sniper", 6.0), (2, "brawler", 2.0)])


def test_history_skips_inactive_months_and_pads_with_zeros(spark):
    (row,) = leaderboard.final_rows(
        make_df(spark, ANA_SNAPSHOTS, CURATED), RUN
    ).collect()
    assert (row.kda_mes_1, row.kda_mes_2, row.kda_mes_3) == (2.0, 1.5, 0.0)
    assert (row.dps_mes_1, row.dps_mes_2, row.dps_mes_3) == (2.0, 1.0, 0.0)
    assert row.avg_horas_jugadas_ult_mes == 5.0


def test_history_starts_with_ranked_month_on_first_day_of_month(spark):
    run = RankingRun(date(2024, 5, 1))
    (row,) = leaderboard.build_monthly_history(
        make_df(spark, ANA_SNAPSHOTS, CURATED), run
    ).collect()
    assert (row.kda_mes_1, row.kda_mes_2, row.kda_mes_3) == (2.4, 2.0, 0.0)


def test_history_keeps_latest_three_months_and_sums_duplicate_closing_rows(spark):
    days = (20231215, 20240115, 20240215, 20240315, 20240315)
    rows = [make_snapshot("ana", day, kda=float(day // 100 % 100)) for day in days]
    run = RankingRun(date(2024, 3, 31))
    (row,) = leaderboard.build_monthly_history(
        make_df(spark, rows, CURATED), run
    ).collect()
    assert (row.kda_mes_1, row.kda_mes_2, row.kda_mes_3) == (6.0, 2.0, 1.0)


def test_scan_prunes_partitions_and_columns(spark, warehouse):
    warehouse.curated.append(with_period(make_df(spark, ANA_SNAPSHOTS, CURATED)))
    plan = get_physical_plan(
        leaderboard.qualified_players(warehouse.curated.read(), RUN), "formatted"
    )
    details = dict(line.split(": ", 1) for line in plan.splitlines() if ": " in line)
    assert ">= 202404" in details["PartitionFilters"]
    assert "GreaterThanOrEqual(fecha_proceso,20240400)" in details["PushedFilters"]
    assert details["ReadSchema"].count(":") == 4

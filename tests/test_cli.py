"""Tests for the command-line interface."""

import pytest

from skillboard.cli import main
from skillboard.streaming.landing import FetchHealthStream
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    fetch,
    make_page_html,
    make_snapshot,
    make_row_html,
    write_inputs,
)

RUN_DATE_ARGS = ["--run-date", "2025-03-28"]
ACCURACY_ONLY_ARGS = ["--weights", "1", "0", "0", "0", "0", "0"]


@pytest.fixture
def reads(tmp_path) -> list[str]:
    page_html = make_page_html(
        make_row_html("ana"), make_row_html("bea", time_played="2 horas", hits="s/d")
    )
    inputs = {
        "board_pages": [fetch(1, page_html)],
        "cur_players": [make_snapshot("old", 20250301)] * 2,
    }
    return ["--input", write_inputs(tmp_path / "inputs", **inputs)]


@pytest.fixture
def writes(warehouse) -> list[str]:
    return ["--output", warehouse.folder]


def get_sorted_player_names(warehouse) -> list[str]:
    return sorted(row.nombre_jugador for row in warehouse.final.read().collect())


def test_daily_run_followed_by_maintenance_commands(warehouse, reads, writes):
    main(["daily", *reads, *writes, *RUN_DATE_ARGS])
    assert get_sorted_player_names(warehouse) == ["ana", "old", "old"]

    main(["deduplicate", *writes])
    main(["publish", *writes, *RUN_DATE_ARGS, "--min-hours", "1", *ACCURACY_ONLY_ARGS])
    assert get_sorted_player_names(warehouse) == ["ana", "bea", "old"]
    assert {row.calificacion for row in warehouse.final.read().collect()} == {2.0}

    main(["replay", *writes, "--dates", "2025-03-01"])
    assert_same_rows(
        warehouse.leaderboard_history.read().select("nombre_jugador"), [("old",)]
    )
    main(["validate", *writes])
    assert_same_rows(warehouse.raw_quarantine.read().select("cs_nick"), [("bea",)])
    main(["merge-state", *writes, "--since", "2025-03-27"])
    assert warehouse.player_state.read().count() == 3


def test_recover_command_builds_final_table(warehouse, reads, writes):
    main(["recover", *reads, *writes, *RUN_DATE_ARGS])
    assert get_sorted_player_names(warehouse) == ["ana", "old", "old"]


def test_top_up_followed_by_correct_ban_and_sql_commands(
    warehouse, reads, writes, capsys
):
    main(["daily", *reads, *writes, *RUN_DATE_ARGS, "--top-up"])
    main(["correct", "2025-03-27", *reads, *writes, *RUN_DATE_ARGS])
    main(["ban", "old", *writes, *RUN_DATE_ARGS])
    main(
        [
            "sql",
            "SELECT collect_list(nombre_jugador) FROM final",
            *writes,
            *RUN_DATE_ARGS,
        ]
    )
    assert "[ana]" in capsys.readouterr().out


def test_stream_command_runs_and_requires_run_date_for_leaderboard(
    warehouse, reads, writes
):
    main(["stream", "fetch-health", *reads, *writes])
    assert_same_rows(
        FetchHealthStream(warehouse).result().select("fetches", "failed"), [(1, 0)]
    )
    with pytest.raises(SystemExit, match="--run-date"):
        main(["stream", "leaderboard", *reads, *writes])


def test_query_command_saves_result_as_parquet(spark, reads, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["query", "qualified_players", *reads, "--save", output_dir])
    assert_same_rows(spark.read.parquet(output_dir), [("old", 20250301, 10, 1)])

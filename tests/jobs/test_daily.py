"""Tests for the daily run and recovery, including crashes and restarts."""

import logging
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from skillboard.jobs.daily import DailyRun, Stage, recover
from skillboard.jobs.warehouse import Warehouse, get_run_dates_by_load
from skillboard.rules import RankingRun
from skillboard.schemas import RAW
from skillboard.sources.backup import read_backup, write_backup
from skillboard.sources.inputs import BOARD_PAGES
from tests.support.compare import assert_same_rows
from tests.support.crashes import run_with_crashes
from tests.support.rows import (
    RUN_DATE,
    make_backup_file,
    make_backup_line,
    fetch,
    append_input_file,
    make_page_html,
    make_raw_row,
    make_snapshot,
    make_row_html,
    write_inputs,
)
from tests.support.spark import make_df

YESTERDAY = RankingRun(date(2025, 3, 27))
TODAY = RankingRun(RUN_DATE)
# An undecodable link yields a null nickname, which never matches in change detection.
NULL_NICKNAME_ROW = make_row_html("<a>?</a>")
OPENING_RAW = ("old", "20250325")
OPENING_CURATED = ("ana", 20250318)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        cur_players=[make_snapshot(*OPENING_CURATED)],
        raw_players=[make_raw_row(*OPENING_RAW)],
        board_pages=[
            fetch(
                1,
                make_page_html(make_row_html("bea"), NULL_NICKNAME_ROW),
                run_date=YESTERDAY.as_of,
            ),
            fetch(
                1,
                make_page_html(
                    make_row_html("ana"),
                    make_row_html("bea", kills="700"),
                    NULL_NICKNAME_ROW,
                ),
            ),
            fetch(1, "busy", board="south", http_status=503),
        ],
        backup_files=[
            make_backup_file(
                "a/players_20250325.csv",
                make_backup_line(make_raw_row("ignored", 20250325)),
            ),
            make_backup_file(
                "a/players_20250326.csv",
                make_backup_line(make_raw_row("saved", 20250326)) + "\nx",
            ),
        ],
    )


def assert_warehouse_contents(
    warehouse: Warehouse, raw: list, curated: list, final: list
) -> None:
    assert_same_rows(
        warehouse.raw.read().select("cs_nick", "fecha_proceso"), [OPENING_RAW, *raw]
    )
    curated_df = warehouse.curated.read().select("nickname", "fecha_proceso")
    assert_same_rows(curated_df, [OPENING_CURATED, *curated])
    assert_same_rows(warehouse.final.read().select("position", "nombre_jugador"), final)


def assert_today_ran_once(warehouse: Warehouse) -> None:
    expected_raw = [("ana", "20250327"), ("bea", "20250327"), (None, "20250327")]
    backup_df = read_backup(warehouse.spark, warehouse.backup_folder)
    assert_same_rows(backup_df.select("cs_nick", "fecha_proceso"), expected_raw)
    assert_warehouse_contents(
        warehouse,
        expected_raw,
        [("bea", 20250327), (None, 20250327)],
        [(1, "bea"), (2, "ana")],
    )


def assert_recovered(warehouse: Warehouse) -> None:
    assert_warehouse_contents(
        warehouse,
        raw=[
            ("saved", "20250326"),
            ("ana", "20250327"),
            ("bea", "20250327"),
            (None, "20250327"),
        ],
        curated=[
            ("old", 20250325),
            ("saved", 20250326),
            ("bea", 20250327),
            (None, 20250327),
        ],
        final=[(1, "bea"), (2, "ana"), (2, "old"), (2, "saved")],
    )
    assert_same_rows(warehouse.bad_lines.read().select("line"), [("x",)])
    assert warehouse.page_problems.read().filter("board = 'south'").count() == 1


def test_run_populates_all_stores_and_logs_failed_board(warehouse, inputs, caplog):
    with caplog.at_level(logging.WARNING):
        DailyRun(warehouse, inputs, TODAY).execute()
    assert_today_ran_once(warehouse)
    assert "status 503, https://ranks.example/boards/south/" in caplog.text


def test_run_recovers_from_crash_at_every_write_and_is_idempotent(warehouse, inputs):
    run = DailyRun(warehouse, inputs, TODAY)
    assert run_with_crashes(run.execute) >= 8
    assert_today_ran_once(warehouse)

    files_before = set(Path(warehouse.folder).rglob("*"))
    run.execute()
    assert set(Path(warehouse.folder).rglob("*")) == files_before


def test_run_resumed_after_later_run_curates_only_its_own_batch(warehouse, inputs):
    DailyRun(warehouse, inputs, YESTERDAY).execute(stop_after=Stage.RAW)
    DailyRun(warehouse, inputs, TODAY).execute()
    DailyRun(warehouse, inputs, YESTERDAY).execute()
    expected = [(name, day) for name in ("bea", None) for day in (20250326, 20250327)]
    assert_same_rows(
        warehouse.added_snapshots().select("nickname", "fecha_proceso"), expected
    )
    assert list(get_run_dates_by_load(warehouse.final).values()) == [RUN_DATE]


@pytest.mark.parametrize("job", [lambda *args: DailyRun(*args).execute(), recover])
def test_first_run_requires_only_pages_and_can_read_through_last_page(
    warehouse, tmp_path, job
):
    pages = [
        fetch(1, make_page_html(make_row_html("ana"), page_count=None)),
        fetch(1, make_page_html(page_count=2), board="south"),
        fetch(2, make_page_html(make_row_html("bea"), page_count=2), board="south"),
    ]
    append_input_file(tmp_path, BOARD_PAGES, pages)
    job(warehouse, str(tmp_path), TODAY, True)
    assert_same_rows(
        warehouse.final.read().select("nombre_jugador"), [("ana",), ("bea",)]
    )


def test_top_up_writes_late_board_to_all_stores_exactly_once(warehouse, tmp_path):
    initial_fetches = [
        fetch(1, make_page_html(make_row_html("ana"), NULL_NICKNAME_ROW)),
        fetch(1, "busy", board="south"),
    ]
    append_input_file(tmp_path, BOARD_PAGES, initial_fetches)
    run = DailyRun(warehouse, str(tmp_path), TODAY)
    run.execute()
    assert warehouse.page_problems.read().filter("board = 'south'").count() == 1

    late_html = make_page_html(
        make_row_html("bea", kills="700"), NULL_NICKNAME_ROW, page_count=2
    )
    append_input_file(
        tmp_path, BOARD_PAGES, [fetch(1, late_html, minute=600, board="south")]
    )
    assert run_with_crashes(run.top_up) >= 6
    run.top_up()
    run.execute()
    player_rows = [("ana", 1), (None, 2), ("bea", 1), (None, 2)]
    expected = [
        (store, *row) for store in ("backup", "raw", "curated") for row in player_rows
    ]
    expected += [("final", "bea", 1), ("final", "ana", 2)]
    assert_same_rows(warehouse.entries().drop("snapshot_date"), expected)
    assert warehouse.page_problems.read().filter("board = 'south'").isEmpty()
    assert warehouse.final.version() == 2


@pytest.mark.parametrize(
    "failing_step",
    ["ingest.append_missed_runs", "daily.curate_backlog", "daily.refresh_final"],
)
def test_recovery_loads_each_date_once_from_highest_priority_source(
    warehouse, inputs, failing_step
):
    with patch(f"skillboard.jobs.{failing_step}", side_effect=OSError), pytest.raises(
        OSError
    ):
        recover(warehouse, inputs, TODAY)
    recover(warehouse, inputs, TODAY)
    assert_recovered(warehouse)


def test_daily_run_after_recovery_adds_no_rows(warehouse, inputs):
    recover(warehouse, inputs, TODAY)
    DailyRun(warehouse, inputs, TODAY).execute()
    assert_recovered(warehouse)


def test_recovery_ingests_late_arriving_pages(warehouse, tmp_path):
    append_input_file(tmp_path, BOARD_PAGES, [fetch(1, None, http_status=None)])
    DailyRun(warehouse, str(tmp_path), TODAY).execute()
    assert warehouse.final.read().isEmpty()

    append_input_file(
        tmp_path,
        BOARD_PAGES,
        [fetch(1, make_page_html(make_row_html("ana"), page_count=2), minute=600)],
    )
    recover(warehouse, str(tmp_path), TODAY)
    assert warehouse.page_problems.read().isEmpty()
    assert_same_rows(
        warehouse.final.read().select("position", "nombre_jugador"), [(1, "ana")]
    )


def test_recovery_rebuilds_tables_from_warehouse_backup(spark, warehouse, empty_dir):
    write_backup(
        make_df(spark, [make_raw_row("ana", 20250327)], RAW), warehouse.backup_folder
    )
    for _ in range(2):
        recover(warehouse, empty_dir, TODAY)
    assert_same_rows(warehouse.raw.read(), [make_raw_row("ana", 20250327)])
    assert_same_rows(
        warehouse.final.read().select("position", "nombre_jugador"), [(1, "ana")]
    )

"""Streaming results match batch results regardless of input order, batching and restarts."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from skillboard.jobs.warehouse import Warehouse
from skillboard.rules import RankingRun
from skillboard.schemas import LONG, TEXT, schema
from skillboard.sources.inputs import (
    BACKUP_FILES,
    BOARD_PAGES,
    CUR_PLAYERS,
    RAW_PLAYERS,
)
from skillboard.streaming import landing, snapshots
from skillboard.streaming.base import UpsertSink, StreamJob
from tests.support import parsed_pages
from tests.support.compare import assert_same_rows
from tests.support.crashes import run_with_crashes
from tests.support.database import Database
from tests.support.rows import (
    fetch,
    append_input_file,
    make_page_html,
    make_raw_row,
    read_input,
    make_snapshot,
    make_row_html,
)
from tests.support.spark import make_df

RUN = RankingRun(date(2025, 3, 19))
NUM_INPUT_CHUNKS = 3
JOBS = {
    "stream_fetch_health": landing.FetchHealthStream,
    "stream_interval_hours": snapshots.IntervalHoursStream,
    "stream_qualification": snapshots.QualificationStream,
    "stream_leaderboard": lambda warehouse: snapshots.LeaderboardStream(warehouse, RUN),
    "stream_curate": snapshots.CurateStream,
}


def run_stream_with_crashes(job: StreamJob, data_dir: str) -> str:
    """Run `job` on shuffled input chunks, crashing at each write; return the landing directory."""
    rows = read_input(data_dir, job.source).to_pylist()
    Random(0).shuffle(rows)
    landing_dir = f"{job.warehouse.folder}-landing"
    for chunk_index in range(NUM_INPUT_CHUNKS):
        append_input_file(landing_dir, job.source, rows[chunk_index::NUM_INPUT_CHUNKS])
    assert (
        run_with_crashes(lambda: job.catch_up(landing_dir, files_per_batch=1))
        >= 2 * NUM_INPUT_CHUNKS
    )
    return landing_dir


def test_page_stream_keeps_latest_usable_fetches(warehouse, odd_dir):
    job = landing.PageExtractStream(warehouse)
    run_stream_with_crashes(job, odd_dir)
    fetches = read_input(odd_dir, BOARD_PAGES).to_pylist()
    assert_same_rows(job.result(), parsed_pages.extract_page_rows(fetches))


def test_backup_ingest_skips_redelivered_files(warehouse, odd_dir):
    job = landing.BackupIngestStream(warehouse)
    landing_dir = run_stream_with_crashes(job, odd_dir)
    append_input_file(
        landing_dir, BACKUP_FILES, read_input(odd_dir, BACKUP_FILES).to_pylist()
    )
    ledger_df = job.catch_up(landing_dir)

    database = Database(odd_dir)
    database.assert_matches(ledger_df, "stream_backup_ingest")
    assert_same_rows(
        warehouse.raw.read(), [row[1:] for row in database.result("backup_rows")]
    )
    assert warehouse.bad_lines.read().count() == sum(
        row.bad_lines for row in ledger_df.collect()
    )


def test_newer_empty_fetch_clears_page_rows(warehouse, tmp_path):
    job = landing.PageExtractStream(warehouse)
    arrivals = [
        (fetch(1, make_page_html(make_row_html("ana")), minute=5), 1),
        (fetch(1, "busy", minute=9), 1),
        (fetch(1, make_page_html(), minute=7), 0),
        (fetch(1, make_page_html(make_row_html("late")), minute=6), 0),
    ]
    for fetch_row, expected_count in arrivals:
        append_input_file(tmp_path, BOARD_PAGES, [fetch_row])
        assert job.catch_up(str(tmp_path)).count() == expected_count


def test_late_row_replaces_later_dated_rows_and_date_ties_are_kept(warehouse, tmp_path):
    append_input_file(tmp_path, CUR_PLAYERS, [make_snapshot("old", 20250101)])
    append_input_file(
        tmp_path,
        RAW_PLAYERS,
        [make_raw_row("bea", 20250307), make_raw_row("cai", 20250305)],
    )
    job = snapshots.CurateStream(warehouse)
    other_date_files = set()
    for day, expected_days in [(5, [5]), (5, [5, 5]), (9, [5, 5]), (2, [2])]:
        append_input_file(
            tmp_path,
            RAW_PLAYERS,
            [make_raw_row("ana", 20250300 + day), make_raw_row("old", 20241231)],
        )
        added_rows = (
            job.catch_up(str(tmp_path))
            .selectExpr("*", "input_file_name() AS file")
            .collect()
        )
        assert [
            row.fecha_proceso % 100 for row in added_rows if row.nickname == "ana"
        ] == expected_days
        other_date_files |= {row.file for row in added_rows if row.nickname == "bea"}
    assert len(other_date_files) == 1
    nicknames = [row.nickname for row in warehouse.curated.read().collect()]
    assert sorted(nicknames) == ["ana", "bea", "cai", "old"]


def test_leaderboard_stream_writes_incrementally(spark, tmp_path):
    job = snapshots.LeaderboardStream(
        Warehouse(spark, str(tmp_path / "out"), keep_versions=1), RUN
    )
    append_input_file(
        tmp_path, CUR_PLAYERS, [make_snapshot(f"p{i}", 20250310) for i in range(200)]
    )
    job.catch_up(str(tmp_path))
    append_input_file(tmp_path, CUR_PLAYERS, [make_snapshot("p7", 20250311, kda=9.0)])
    assert (
        job.catch_up(str(tmp_path)).filter("position = 1").first().nombre_jugador
        == "p7"
    )
    assert job.result().count() == 200
    assert [table_slice.load for table_slice in job.latest.slices()].count(
        job.load_name(1)
    ) == 1
    assert not Path(job.board.path, "version=1").exists()

    append_input_file(
        tmp_path, CUR_PLAYERS, [make_snapshot("of another month", 20250210)]
    )
    job.catch_up(str(tmp_path))
    assert (len(job.latest.loads()), job.board.version()) == (2, 2)


def test_late_row_qualifies_player_without_replacing_latest_snapshot(
    warehouse, tmp_path
):
    job = snapshots.LeaderboardStream(warehouse, RUN)
    append_input_file(
        tmp_path, CUR_PLAYERS, [make_snapshot("wiped", 20250315, hours=1, kda=0.5)]
    )
    assert job.catch_up(str(tmp_path)).isEmpty()
    append_input_file(
        tmp_path, CUR_PLAYERS, [make_snapshot("wiped", 20250302, hours=8)]
    )
    leaderboard_df = job.catch_up(str(tmp_path))
    assert_same_rows(
        leaderboard_df.select("kda", "fecha_actualizacion"), [(0.5, 20250315)]
    )


def test_upsert_sink_periodically_compacts_superseded_rows(spark, warehouse: Warehouse):
    table_schema = schema(name=TEXT, revision=LONG)
    sink = UpsertSink(warehouse.table("keyed", table_schema), ["name"], max_loads=2)
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 5)], [("a", 2)], [("b", 4)], [("c", 1)]]
    ):
        for _ in range(2):
            sink.upsert(make_df(spark, rows, table_schema), f"batch-{batch_id}")
    assert_same_rows(sink.read(), [("a", 2), ("b", 5), ("c", 1)])
    assert sink.table.read().count() == 3

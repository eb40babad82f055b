"""Tests for queries with no single reference statement, against an HTML parser and multi-step SQL."""

import statistics
from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import pytest

from skillboard.queries import loading, streams, tournaments
from skillboard.queries.catalog import load_reference_sql
from skillboard.schemas import RAW
from skillboard.sources.inputs import BOARD_PAGES
from tests.support import parsed_pages
from tests.support.compare import assert_same_rows
from tests.support.database import Database
from tests.support.rows import RUN_DATE, read_input
from tests.support.spark import assert_scalable


@pytest.fixture(autouse=True)
def plans_that_scale(stored_plans) -> Iterator[None]:
    yield
    assert_scalable(*stored_plans)


@pytest.fixture
def fetches(data_dir) -> list[dict]:
    return read_input(data_dir, BOARD_PAGES).to_pylist()


def run_day(database: Database, fetches: list[dict], run_date: date) -> list[dict]:
    batch = parsed_pages.extract_board_rows(
        [fetch for fetch in fetches if fetch["run_date"] == run_date]
    )
    assert batch
    database.append_raw(batch)
    database.append_curated("curate_latest_batch")
    return batch


def test_extract_board_rows(spark, data_dir, fetches):
    assert_same_rows(
        loading.extract_board_rows(spark, data_dir),
        parsed_pages.extract_board_rows(fetches),
    )


def test_decode_protected_names(spark, data_dir, fetches):
    expected = parsed_pages.extract_protected_names(fetches)
    assert expected
    assert_same_rows(loading.decode_protected_names(spark, data_dir), expected)


def test_stream_page_extract(spark, data_dir, fetches):
    assert_same_rows(
        streams.stream_page_extract(spark, data_dir),
        parsed_pages.extract_page_rows(fetches),
    )


def test_raw_table_append(spark, data_dir, fetches):
    database = Database(data_dir)
    database.append_raw(parsed_pages.extract_board_rows(fetches))
    expected = database.rows(
        """SELECT fecha_proceso, count(*), count(DISTINCT raw_players), count(DISTINCT cs_nick)
           FROM raw_players GROUP BY fecha_proceso"""
    )
    assert_same_rows(loading.raw_table_append(spark, data_dir), expected)


def test_daily_run(spark, data_dir, fetches):
    database = Database(data_dir)
    run_day(database, fetches, RUN_DATE)
    assert_same_rows(loading.daily_run(spark, data_dir), database.final_rows(RUN_DATE))


def test_daily_run_restart(spark, data_dir, fetches):
    database = Database(data_dir)
    batch_rows = run_day(database, fetches, date(2025, 3, 27)) + run_day(
        database, fetches, RUN_DATE
    )
    rows_by_store = {
        "backup": [(row["fecha_proceso"], row["cs_nick"]) for row in batch_rows],
        "raw": database.rows("SELECT fecha_proceso, cs_nick FROM raw_players"),
        "curated": database.rows("SELECT fecha_proceso, nickname FROM cur_players"),
        "final": [(row[10], row[1]) for row in database.final_rows(RUN_DATE)],
    }
    names_by_store_day = defaultdict(list)
    for store, rows in rows_by_store.items():
        for day, name in rows:
            names_by_store_day[store, int(day)].append(name)
    expected = [
        (*key, len(names), len(set(names) - {None, ""}))
        for key, names in names_by_store_day.items()
    ]
    assert_same_rows(loading.daily_run_restart(spark, data_dir), expected)


def test_outage_recovery(spark, data_dir, fetches):
    database = Database(data_dir)
    database.append_raw([row[1:] for row in database.result("csv_backup_restore")])
    loaded_dates = database.raw_dates()
    board_rows = parsed_pages.extract_board_rows(fetches)
    database.append_raw(
        [row for row in board_rows if row["fecha_proceso"] not in loaded_dates]
    )
    database.append_curated("curate_backfill")
    assert_same_rows(
        loading.outage_recovery(spark, data_dir), database.final_rows(RUN_DATE)
    )


def get_stored_positions(
    database: Database, backup_rows: list[dict], as_of: date, day: str = "%"
) -> dict:
    """Return positions by (store, nickname), filtering raw and curated dates by the LIKE pattern `day`."""
    date_filter = f"WHERE fecha_proceso::VARCHAR LIKE '{day}'"
    rows_by_store = {
        "backup": [(row["cs_nick"], row["list_position"]) for row in backup_rows],
        "raw": database.rows(
            f"SELECT cs_nick, list_position FROM raw_players {date_filter}"
        ),
        "curated": database.rows(
            f"SELECT nickname, list_position FROM cur_players {date_filter}"
        ),
        "final": [(row[1], row[0]) for row in database.final_rows(as_of)],
    }
    positions = defaultdict(list)
    for store, rows in rows_by_store.items():
        for name, position in rows:
            positions[store, name or ""].append(int(position))
    return positions


def test_csv_backup_write(spark, data_dir):
    rows = Database(data_dir).rows("FROM raw_players")
    expected = [
        (*(cell or None for cell in row), row[-1][:4], row[-1][4:6]) for row in rows
    ]
    assert_same_rows(loading.csv_backup_write(spark, data_dir), expected)


def test_every_account_gets_a_suspect_rank(spark, data_dir):
    accounts_query = (
        "SELECT DISTINCT nickname FROM cur_players WHERE nickname != 'Player'"
    )
    ranked_rows = tournaments.suspect_account_detection(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in ranked_rows], Database(data_dir).rows(accounts_query)
    )
    suspicion_scores = [
        row.suspicion for row in ranked_rows if row.suspicion is not None
    ]
    for row in ranked_rows:
        higher_scores = [
            score
            for score in suspicion_scores
            if row.suspicion is None or score > row.suspicion
        ]
        assert row.suspect_rank == len(higher_scores) + 1


def test_board_strength(spark, data_dir, empty_dir, fetches):
    listings = defaultdict(list)
    for board, process_date, _, _, _, *cells in parsed_pages.extract_page_rows(fetches):
        listing = listings[board, int(process_date)]
        listing.append((str(len(listing) + 1), *cells, process_date))

    board_stats = []
    for key, rows in listings.items():
        database = Database(empty_dir)
        database.append_raw(rows)
        database.append_curated("typed_raw_rows")
        players = database.rows(
            f"""SELECT score, nickname FROM ({load_reference_sql("daily_snapshots")})
                WHERE whole_hours >= 5 AND score IS NOT NULL ORDER BY score DESC, nickname"""
        )
        if players:
            median = statistics.median_low(score for score, _ in players)
            board_stats.append((*key, len(players), median, *players[0]))
    expected = [
        (
            *board,
            1
            + sum(
                other[1] == board[1] and other[3] > board[3] for other in board_stats
            ),
        )
        for board in board_stats
    ]
    assert_same_rows(tournaments.board_strength(spark, data_dir), expected)

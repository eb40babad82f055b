"""Builders for test input rows. All players, boards and pages are synthetic."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skillboard.schemas import RAW, RAW_CELLS
from skillboard.sources.inputs import ALL_INPUTS, InputTable
from tests.support.spark import make_arrow_table

RUN_DATE = date(2025, 3, 28)
TABLE_TAG = '<table class="ipsTable ipsTable_responsive ipsTable_zebra">'
BACKUP_HEADER = "POSITION|CS_NICK|POINTS"

_serial_numbers = itertools.count(1)


def make_snapshot(nickname: str | None, day: int, hours: int = 10, **overrides) -> dict:
    """Build a curated row."""
    return {
        "list_position": 1,
        "nickname": nickname,
        "points": 1_200,
        "games_won": 20,
        "kills": 600,
        "assists": 150,
        "deaths": 500,
        "kda": 1.5,
        "headshots": 200,
        "hits": 2_000,
        "shots": 10_000,
        "shot_acc_ratio": 20.0,
        "headshot_acc_ratio": 2.0,
        "dmg_done": 72_000,
        "dmg_per_hit": 36.0,
        "days_played": 0,
        "hours_played": hours,
        "minutes_played": 0,
        "fecha_proceso": day,
    } | overrides


def make_raw_row(nickname: str | None, day: int, **overrides) -> dict:
    """Build a raw row that, without overrides, parses to `make_snapshot(nickname, day)`."""
    return {
        "list_position": "1",
        "cs_nick": nickname,
        "points": "1.200",
        "games_won": "20",
        "kills": "600",
        "assists": "150",
        "deaths": "500",
        "hs": "200",
        "hits": "2.000",
        "shots": "10.000",
        "accuaracy": "20,00%",
        "damage": "72.000",
        "time_played": "10 horas",
        "fecha_proceso": str(day),
    } | overrides


def make_row_html(nickname_cell: str, **overrides) -> str:
    """Build the HTML for a player's row in a ranking table."""
    cells = make_raw_row(nickname_cell, 0, **overrides)
    return (
        "<tr><td>7</td>"
        + "".join(f"<td>{cells[name]}</td>" for name in RAW_CELLS)
        + "</tr>"
    )


def make_page_html(*rows: str, page_count: int | None = 9) -> str:
    """Build an HTML page with a ranking table containing `rows`."""
    paginator = (
        f'<ul class="ipsPagination" data-pages="{page_count}">' if page_count else ""
    )
    return (
        f"<html>{paginator}{TABLE_TAG}<tr><th>#</th></tr>{''.join(rows)}</table></html>"
    )


def fetch(page_no: int, html: str | None, minute: int = 0, **overrides) -> dict:
    """Build a page fetch record timestamped `minute` minutes after midnight on the run date."""
    run_date = overrides.get("run_date", RUN_DATE)
    return {
        "fetch_id": next(_serial_numbers),
        "board": "north",
        "run_date": run_date,
        "page_no": page_no,
        "url": "https://ranks.example/",
        "fetched_at": datetime.combine(run_date, time()) + timedelta(minutes=minute),
        "http_status": 200,
        "html": html,
    } | overrides


def make_backup_line(row: Mapping) -> str:
    """Serialize a raw row as a pipe-delimited line for a backup file."""
    values = (row[name] or "" for name in RAW.names)
    return "|".join(
        '"{}"'.format(value.replace('"', '""')) if set(value) & set('|"') else value
        for value in values
    )


def make_backup_file(path: str, csv_text: str | None) -> dict:
    """Build a record for a file in the backup directory."""
    return {
        "file_path": path,
        "modified_at": datetime(2025, 3, 1),
        "csv_text": csv_text,
    }


def append_input_file(
    data_dir: Path | str, table: InputTable, rows: Iterable[Mapping]
) -> None:
    """Append `rows` to an input table as one new Parquet file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table.schema),
        table_dir / f"{next(_serial_numbers):08}.parquet",
    )


def write_inputs(data_dir: Path, **rows_by_table: list[Mapping]) -> str:
    """Write the four input tables as two files each; omitted tables are empty."""
    for table in ALL_INPUTS:
        rows = rows_by_table.get(table.name, [])
        append_input_file(data_dir, table, rows[::2])
        append_input_file(data_dir, table, rows[1::2])
    return str(data_dir)


def read_input(data_dir: str, table: InputTable) -> pa.Table:
    """Read an input table into an Arrow table."""
    return pq.read_table(Path(data_dir, f"{table.name}.parquet"))

"""Random input tables with a high rate of edge cases.

All data, including the malformed pages and files, is synthetic.
"""

import html
from datetime import date, timedelta
from random import Random

from skillboard.rules import DEFAULT_NICKNAME, to_date_key
from skillboard.schemas import RAW_CELLS, RAW_COUNTS
from tests.support.rows import (
    BACKUP_HEADER,
    TABLE_TAG,
    make_backup_file,
    make_backup_line,
    fetch,
    make_raw_row,
    make_snapshot,
)

EDGE_CASE_NICKNAMES = (
    *(
        None,
        "",
        " ",
        "NULL",
        "007",
        "7",
        "ana",
        "Ana",
        " ana",
        "a n a",
        "ａｎａ",
        "ΟΔΟΣ",
        "οδος",
    ),
    *("José", "Jose\u0301", "Jose", "a|b", '"q"', "back\\", "<b>x", "R&D", "&amp;"),
    *(
        "#1",
        "it's",
        "me@home",
        "\N{DIRECT HIT}",
        "\N{REPLACEMENT CHARACTER}",
        "long" * 480,
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "-",
        "s/d",
        "1,234",
        "1 234",
        " 12",
        "12 ",
        "\t7",
        "+5",
        "-1.500",
        "1.2.3",
        "0",
    ),
    *("1.234", "007", "\xa09", "٣", "5e3", "4.294.967.296", "12\n"),
)
EDGE_CASE_PERCENTAGES = (
    *(
        None,
        "",
        "nan%",
        "%",
        "100,00%",
        "100,01%",
        "025,00%",
        ",5%",
        "7,%",
        "-3,25%",
        "1e2%",
    ),
    *("2e%", "12.5", " 8,5 %", "1,2,3%"),
)
EDGE_CASE_PLAY_TIMES = (
    *(
        None,
        "",
        "30 segundos",
        "100 días, 2 horas y 1 minuto",
        "3 días, 15 minutos",
        "5 minutos",
    ),
    *(
        "1 día y 3 horas",
        "1 día y 30 minutos",
        "2 semanas, 1 día y 4 horas",
        "2 DÍAS y 3 HORAS",
    ),
    *(
        "2 dias, 3 horas",
        "2 di\u0301as",
        "4\xa0horas y\xa059\xa0minutos",
        "2 days, 3 hours",
    ),
    *(
        "-3 horas",
        "1 día 6 horas 40 minutos",
        "4 horas y 59 minutos",
        "13 horas",
        "hoy, y minutos",
    ),
)

# Covers month boundaries and a date after the reported run; January is omitted.
_CURATED_DAYS = [
    to_date_key(start_date + timedelta(days=offset))
    for start_date in (
        date(2024, 10, 28),
        date(2024, 12, 24),
        date(2025, 2, 24),
        date(2025, 3, 12),
    )
    for offset in (0, 1, 2, 3, 4, 6, 7)
] + [20250320, 20250402]
_RAW_DAYS = (20241230, 20241231, 20250201, 20250319, 20250321, 20250325)
_BACKUP_DAYS = (20241114, 20250228, 20250319)
_RUN_DATES = (date(2025, 3, 1), date(2025, 3, 27), date(2025, 3, 28))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the four input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "cur_players": _with_duplicates(
            rng, [_random_snapshot(rng) for _ in range(1_200)]
        ),
        "raw_players": _with_duplicates(
            rng, [_random_raw_row(rng, rng.choice(_RAW_DAYS)) for _ in range(500)]
        ),
        "board_pages": [
            _random_fetch(rng, board, run_date, page_no)
            for board, page_count in {
                "north": 7,
                "south": 3,
                "east": 3,
                "west": 2,
                "tiny": 1,
            }.items()
            for run_date in _RUN_DATES
            for page_no in range(1, page_count + 1)
            for _ in range(rng.choice((0, 1, 1, 1, 2, 3)))
        ],
        "backup_files": [
            _random_backup_file(rng, file_index) for file_index in range(30)
        ],
    }


def _maybe_edge_case(rng: Random, default, edge_cases, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_nickname(rng: Random) -> str | None:
    candidates = (
        DEFAULT_NICKNAME,
        rng.choice(EDGE_CASE_NICKNAMES),
        f"p{rng.randrange(60)}",
    )
    return rng.choice(candidates)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 10)
    near_duplicates = [
        row | {"list_position": rows[0]["list_position"]} for row in duplicates[::3]
    ]
    all_rows = rows + duplicates + near_duplicates + [rows[1]] * 40
    rng.shuffle(all_rows)
    return all_rows


def _random_snapshot(rng: Random) -> dict:
    """Build a curated row with low-cardinality values, so ties and equal change keys are common."""
    row = make_snapshot(
        _random_nickname(rng),
        rng.choice(_CURATED_DAYS),
        hours=rng.choice((0, 4, 5, 10, 23, -2)),
        list_position=rng.randint(1, 3),
        days_played=_maybe_edge_case(rng, 0, (1, 3, -1, 999)),
        minutes_played=rng.choice((0, 0, 30, 31, 59)),
        points=rng.choice((1_200, 1_201, -5, 2**55, 2**55 + 1)),
        kills=rng.choice((600, 601, 19, 20)),
        kda=rng.choice((1.5, 1.5, 0.25, 1.0, 2.75, 40.0)),
        shot_acc_ratio=rng.choice((20.0, 20.125, 18.5, 0.0, 140.0)),
        headshot_acc_ratio=rng.choice((2.0, 2.0, 1.25)),
        dmg_done=_maybe_edge_case(
            rng, 72_000 + 9 * rng.randrange(60), (2**32 - 1,), 0.02
        ),
    )
    nullable_columns = list(row)[2:15]
    return row | {
        name: _maybe_edge_case(rng, row[name], (None, 0), 0.04)
        for name in nullable_columns
    }


def _random_raw_row(rng: Random, day: int) -> dict:
    row = make_raw_row(
        _random_nickname(rng),
        day,
        list_position=str(rng.randint(1, 3)),
        points=rng.choice(("1.200", "1.201", "1.202", "-5")),
        kills=rng.choice(("600", "601", "602")),
        accuaracy=_maybe_edge_case(rng, "20,00%", EDGE_CASE_PERCENTAGES, 0.2),
        time_played=_maybe_edge_case(rng, "10 horas", EDGE_CASE_PLAY_TIMES, 0.4),
    )
    return row | {
        name: _maybe_edge_case(rng, row[name], EDGE_CASE_NUMBERS, 0.04)
        for name in RAW_COUNTS
    }


def _random_fetch(rng: Random, board: str, run_date: date, page_no: int) -> dict:
    page_html = _random_page(rng)
    body = _maybe_edge_case(
        rng,
        page_html,
        (None, "<h1>Mantenimiento</h1>", page_html[: len(page_html) // 2]),
        0.15,
    )
    return fetch(
        page_no,
        body,
        minute=rng.choice((0, 0, 5, 90, 3_000)),
        board=board,
        run_date=run_date,
        http_status=_maybe_edge_case(rng, 200, (None, 404, 503)),
    )


def _random_page(rng: Random) -> str:
    page_count = _maybe_edge_case(
        rng, rng.randint(3, 8), (0, 1, 2, "", "3x", "-2"), 0.2
    )
    paginator = rng.choice(
        (
            f'<ul class="ipsPagination" data-pages="{page_count}">',
            f"<UL DATA-PAGES='{page_count}'\nclass='wide ipsPagination'>",
            f'<ul class="menu" data-pages="50"><ul class=ipsPagination data-pages="{page_count}">',
        )
    )
    opening_tag = rng.choice(
        (TABLE_TAG, TABLE_TAG.replace('"', "'").replace("table", "TABLE id=t"))
    )
    rows_html = "".join(_random_table_row(rng) for _ in range(rng.randint(0, 8)))
    ignored_tables = f"<!-- {TABLE_TAG}{_random_table_row(rng, plain=True)}</table> -->"
    ignored_tables += (
        f'<table class="ipsTable">{_random_table_row(rng, plain=True)}</table>'
    )
    return f"<html>{paginator}{ignored_tables}{opening_tag}<tr><th>#</th></tr>{rows_html}</table></html>"


def _random_table_row(rng: Random, plain: bool = False) -> str:
    raw_row = _random_raw_row(rng, 0)
    cells = ["1", *(html.escape(raw_row[name] or "") for name in RAW_CELLS)]
    cells[1] = _maybe_edge_case(rng, cells[1], _make_protected_cells(cells[1]), 0.25)
    cells[-1] = cells[-1].replace(
        "í", rng.choice(("í", "&iacute;", "&#237;", "&#xED;"))
    )
    cells = _maybe_edge_case(
        rng, cells, (cells[:1], cells[:-1], [*cells, "extra"]), 0.15
    )
    cell_template = rng.choice(
        (
            "<td>{}</td>",
            "<TD class='a>b'>\n {} </TD>",
            '<td align="right"><b>{}</b>&nbsp;</td>',
        )
    )
    row_html = "<tr>" + "".join(map(cell_template.format, cells)) + "</tr>"
    return (
        row_html
        if plain
        else _maybe_edge_case(rng, row_html, (f"<!-- {row_html} -->",))
    )


def _make_protected_cells(text: str) -> list[str]:
    cfemail_values = (
        '"422327623a"',
        "'FF00aa'",
        "42232",
        '"42"',
        '"4"',
        '""',
        '"zz12"',
    )
    links = [
        f"<a href='/x' data-cfemail={value}>[email&#160;protected]</a>"
        for value in cfemail_values
    ]
    return [
        f"<A HREF=/x>{text}</A>",
        f"{text} {links[0]}{links[1]}",
        *(link + text for link in links),
    ]


def _random_backup_file(rng: Random, file_index: int) -> dict:
    day = rng.choice(_BACKUP_DAYS)
    lines = [BACKUP_HEADER]
    for _ in range(rng.choice((0, 3, 12, 25))):
        line = make_backup_line(
            _random_raw_row(rng, _maybe_edge_case(rng, day, (20200101,), 0.03))
        )
        malformed_lines = ("", BACKUP_HEADER, line[:-12], f"{line}|", f'"{line}', " ")
        lines.append(_maybe_edge_case(rng, line, malformed_lines, 0.08))
    csv_text = rng.choice(("", "\ufeff")) + rng.choice(("\n", "\r\n", "\r")).join(lines)
    suffix = _maybe_edge_case(rng, ".csv", (" (copia).csv", ".csv.bak"), 0.15)
    return make_backup_file(
        f"b{file_index}/players_{day}{suffix}",
        _maybe_edge_case(rng, csv_text, (None, "")),
    )

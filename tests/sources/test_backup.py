"""Tests for CSV backups. The malformed files are synthetic test data."""

from skillboard.schemas import BACKUP_FILES, RAW
from skillboard.sources.backup import (
    parse_backup_lines,
    bad_lines,
    extract_valid_rows,
    read_backup,
    write_backup,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_data import EDGE_CASE_NICKNAMES
from tests.support.rows import (
    BACKUP_HEADER,
    make_backup_file,
    make_backup_line,
    make_raw_row,
)
from tests.support.spark import make_df

EDGE_CASE_TEXTS = (
    *EDGE_CASE_NICKNAMES,
    *(
        '"',
        '""',
        '"|"',
        '\\"',
        "\\N",
        "null",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "x\t",
        "a\0b",
    ),
    *("\0", "\N{BYTE ORDER MARK}a", "a\N{LINE SEPARATOR}b"),
)


def test_round_trip_preserves_values(spark, tmp_path):
    rows = [
        make_raw_row(text, 20250301, time_played=text) for text in EDGE_CASE_TEXTS
    ] * 2
    write_backup(make_df(spark, rows, RAW), str(tmp_path))
    expected = [
        (*(value or None for value in row.values()), "2025", "03") for row in rows
    ]
    assert_same_rows(read_backup(spark, str(tmp_path)), expected)


def test_file_has_header_and_minimal_quoting(spark, tmp_path):
    encoded_names = {
        "a|b": '"a|b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        "a\rb": '"a\rb"',
        " a\\": " a\\",
    }
    rows = [make_raw_row(name, 20241231) for name in encoded_names]
    write_backup(make_df(spark, rows, RAW).coalesce(1), str(tmp_path))

    (csv_path,) = tmp_path.glob("backup_year=2024/backup_month=12/*/*.csv")
    header, body = csv_path.read_bytes().decode().split("\n", 1)
    assert header.startswith(BACKUP_HEADER) and header.count("|") == 13
    line = make_backup_line(make_raw_row("NAME", 20241231))
    assert body == "".join(
        f"{line.replace('NAME', text)}\n" for text in encoded_names.values()
    )


def test_second_write_overwrites_only_its_date_partition(spark, tmp_path):
    backup_dir = str(tmp_path)
    write_backup(
        make_df(
            spark, [make_raw_row("kept", 20250301), make_raw_row("old", 20250302)], RAW
        ),
        backup_dir,
    )
    write_backup(make_df(spark, [make_raw_row("new", 20250302)], RAW), backup_dir)
    assert_same_rows(
        read_backup(spark, backup_dir).select("cs_nick"), [("kept",), ("new",)]
    )


def test_malformed_lines_are_quarantined_with_error_reason(spark):
    valid_row = make_raw_row('a|"b"\\', 20250131, hs=None)
    line = make_backup_line(make_raw_row("ana", 20250131))
    errors_by_line = {
        line.replace("ana", '"ana'): "quotes",
        line.replace("ana|", ""): "field_count",
        f"{line}|": "field_count",
        line.replace("0131", "0130"): "date",
    }
    text = "\r\n".join(
        [
            f"\N{BYTE ORDER MARK}{BACKUP_HEADER}",
            make_backup_line(valid_row),
            "",
            *errors_by_line,
        ]
    )
    path = "north/players_20250131.csv"
    files = [
        make_backup_file(path, text),
        make_backup_file("north/players_20250131 (copia).csv", text),
    ]

    lines_df = parse_backup_lines(make_df(spark, files, BACKUP_FILES))
    assert_same_rows(extract_valid_rows(lines_df), [(path, *valid_row.values())])
    assert_same_rows(
        bad_lines(lines_df), [(path, *error) for error in errors_by_line.items()]
    )

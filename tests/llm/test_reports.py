"""Tests that each report with a plain SQL equivalent matches that query's result in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from skillboard.llm import queries
from skillboard.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import append_input_file, read_input

SQL_QUERY_NAMES = sorted(
    file.stem for file in Path(queries.__file__).with_name("sql").glob("*.sql")
)


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_large")
    passage = generate_text("passage", 130)
    texts = [
        *EDGE_CASE_TEXTS,
        *[passage] * 3,
        *(f"Home\n{replace_random_words(passage, n, 2)}" for n in range(30)),
    ]
    append_input_file(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    append_input_file(
        tmp_path, PAGES, [(-n, None, text) for n, text in enumerate(texts)]
    )
    append_input_file(
        tmp_path, BENCHMARK, enumerate([*EDGE_CASE_TEXTS, passage[200:400]], start=5)
    )
    return str(tmp_path)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_report_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table in (DOCUMENTS, PAGES, BENCHMARK):
        connection.from_arrow(read_input(corpus_dir, table)).create(table.name)
    expected = connection.sql(queries.get_duckdb_sql(name))
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]

    result_df = getattr(queries, name)(spark, corpus_dir)
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result_df, expected.fetchall())

"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

import pytest

import corpus_pipeline
from skillboard.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing
from tests.support.rows import append_input_file
from tests.support.spark import make_df

QUESTION = generate_text("question", 12)


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "site", text and len(text) or 0


@pytest.fixture
def folder(tmp_path) -> str:
    append_input_file(tmp_path, BENCHMARK, [(1, QUESTION)])
    return str(tmp_path)


def test_applies_each_stage_and_packs_clean_documents(spark, folder):
    clean_texts, quotation = {n: generate_text(n, 80) for n in range(8)}, generate_text(
        "quotation", 40
    )
    raw_texts = {
        n: f"{text}\nAll rights reserved {2000 + n}" for n, text in clean_texts.items()
    }
    clean_texts |= {8: f"{generate_text(8, 50)}\n{quotation}", 9: generate_text(9, 50)}
    raw_texts |= {
        8: clean_texts[8],
        9: f"{quotation}!\n{clean_texts[9]}",
        10: "too short",
    }
    raw_texts |= {11: clean_texts[1].upper(), 12: f"{generate_text(12, 50)} {QUESTION}"}
    append_input_file(
        folder, DOCUMENTS, [make_document(*row) for row in raw_texts.items()]
    )

    docs_df = DOCUMENTS.read(spark, folder)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs_df, folder).collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        dropped_ids.append(raw_texts.keys() - {row.doc_id for row in rows})
        docs_df = make_df(spark, rows, DOCUMENTS.schema)
    assert dropped_ids == [{10}, {10}, {10, 11}, {10, 11, 12}]
    assert_valid_packing(corpus_pipeline.run(spark, folder).collect(), clean_texts)


@pytest.mark.parametrize(
    ("name", "ids_left"),
    [
        ("quality_rules", {None, 20, 21}),
        ("line_dedup", {None, 20, 21, *range(10)}),
        ("simhash_near_dedup", {None, 20, 21, 0, *range(4, 10)}),
        ("decontamination", {None, 20, 21, *range(10)}),
        ("packing", {None, 20, 21, *range(10)}),
    ],
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, ids_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)] + [
        make_document(20, generate_text(20, 30))
    ] * 2
    rows += [
        (None, generate_text(0, 30), None, None, None),
        make_document(21, generate_text(21, 20_000)),
    ]
    result_df = stage(
        spark, with_conflicting_columns(make_df(spark, rows, DOCUMENTS.schema)), folder
    )
    assert {row.doc_id for row in result_df.collect()} == ids_left
    empty_df = make_df(spark, [], DOCUMENTS.schema)
    assert name == "packing" or result_df.dtypes == empty_df.dtypes
    assert stage(spark, empty_df, folder).collect() == []

"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillboard.llm.decontamination import WuManber, find_contamination
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"
WORD_STRATEGY = st.sampled_from([b"a", b"b"])


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination_search(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.data(), st.integers(1, 7), st.lists(WORD_STRATEGY, max_size=80).map(tuple))
def test_wu_manber_finds_all_occurrences(data, min_length, words):
    pattern_strategy = st.lists(
        WORD_STRATEGY, min_size=min_length, max_size=min_length + 2
    ).map(tuple)
    patterns = data.draw(st.sets(pattern_strategy, min_size=1, max_size=6))
    expected = [
        (pos, p)
        for p in patterns
        for pos in range(len(words))
        if words[pos:][: len(p)] == p
    ]
    assert sorted(WuManber(patterns).occurrences(words)) == sorted(expected)


@pytest.mark.parametrize("table_bytes", [2**27, 20_000])
def test_hits_match_reference_regardless_of_benchmark_sharding(spark, table_bytes):
    question = generate_text("question", 40)
    items = [
        (9, question),
        (10, question),
        (10, question),
        (None, generate_text("nameless", 12)),
    ]
    items += [
        (2, "École!"),
        (3, "two, WORDS"),
        (4, None),
        (5, "?!"),
        (6, "ha " * 15),
        (7, "a b a"),
    ]
    question_words = question.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(question_words[:9]),
        "-".join(question_words[30:]).upper(),
        replace_random_words(question, 0, 2),
    ]
    texts += [
        generate_text("nameless", 30),
        "ha " * 500,
        "a b a b a c a b a",
        "école ha",
    ]
    texts += [f"{generate_text('long', 80_000)}\n{question}"]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, items, ITEMS_SCHEMA),
        table_bytes=table_bytes,
    )
    actual = [
        (
            doc_id,
            word_count,
            hit_count,
            [pos for span in spans for pos in range(*span)],
            *rest,
        )
        for doc_id, _, word_count, hit_count, spans, *rest in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (n, *reference_contamination_search(text, items))
            for n, text in enumerate(texts)
        ],
    )


def test_small_benchmark_is_searched_once_without_shuffle(spark):
    docs_df = make_df(spark, [(1, "x y"), (2, "z")], "doc_id long, text string")
    clean_df = find_contamination(
        docs_df, make_df(spark, [(1, "x y")], ITEMS_SCHEMA)
    ).filter("NOT contaminated")
    plan = get_physical_plan(clean_df)
    assert not re.search("Exchange|Join", plan)
    assert plan.count("ArrowEvalPython") == plan.count("compute(") == 1
    assert_same_rows(clean_df.select("doc_id", "text"), [(2, "z")])


@pytest.mark.parametrize("table_bytes", [2**27, 300])
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, table_bytes):
    expected = [
        (1, "x y", 2),
        (1, "x y", 2),
        (1, "z", 0),
        (None, "x y", 2),
        (None, None, 0),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in expected])
    )
    items_df = corpus.with_conflicting_columns(
        make_df(spark, [(1, "x y")], ITEMS_SCHEMA)
    )
    result_df = find_contamination(docs_df, items_df, table_bytes=table_bytes)
    assert_same_rows(result_df.select("doc_id", "text", "n_hit"), expected)
    assert corpus.get_preserved_columns(result_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "n_words"
    }


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, [(1, "x")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [(1, "x")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, "x", 1, 0, [], [], False)])

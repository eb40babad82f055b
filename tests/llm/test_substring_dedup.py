"""Tests for substring deduplication against a reference that indexes every n-gram."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillboard.llm.substring_dedup import ReferenceBlock, drop_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_same_rows

WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def get_ngrams(words: list, ngram_size: int) -> list[tuple]:
    return [
        tuple(words[pos : pos + ngram_size])
        for pos in range(len(words) - ngram_size + 1)
    ]


def get_covered_positions(
    words: list, seen_ngrams: set[tuple], ngram_size: int
) -> set[int]:
    starts = (
        pos
        for pos, ngram in enumerate(get_ngrams(words, ngram_size))
        if ngram in seen_ngrams
    )
    return {start + offset for start in starts for offset in range(ngram_size)}


def assert_matches_reference(spark, texts: list, window: int = 50, **options) -> None:
    seen_ngrams, expected = set(), []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        removed_positions = get_covered_positions(words, seen_ngrams, window)
        seen_ngrams.update(get_ngrams(words, window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    result_rows = drop_repeated_passages(
        make_documents_df(spark, enumerate(texts)), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in result_rows
    ]
    assert_same_rows(actual, expected)
    assert any(0 < row.n_removed < row.n_words for row in result_rows)


@settings(max_examples=1_000, deadline=None, database=None)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY, st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_shared_ngrams(
    reference_words, words, ngram_size
):
    spans = ReferenceBlock(reference_words).duplicate_spans(words, ngram_size)
    actual = {pos for span in spans for pos in range(*span)}
    assert actual == get_covered_positions(
        words, set(get_ngrams(reference_words, ngram_size)), ngram_size
    )


def test_finds_ngram_spanning_greedy_parse_boundary():
    spans = ReferenceBlock(b"x a b y a b c d".split()).duplicate_spans(
        b"x a b c d".split(), 4
    )
    assert list(spans) == [(1, 5)]


def test_handles_duplicates_shared_passages_and_edge_case_texts(spark, as_if_large):
    passage = generate_text("passage", 120).split()
    long_text = generate_text("long", 30_000)
    overlapping_texts = [
        f"{generate_text(n, n)}\n{' '.join(passage[n : n + 48 + n % 5 * 7 % 23])}  {generate_text(-n, 9)}"
        for n in range(1, 50)
    ]
    boundary_length_texts = [" ".join(passage[:count]) for count in (49, 49, 50, 50)]
    self_repeating_text = generate_text("own", 60) + " " + generate_text("own", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *boundary_length_texts,
        self_repeating_text,
        "ha " * 3_000,
        "oh " + "ha " * 60,
    ]
    assert_matches_reference(
        spark, [*texts, long_text, replace_random_words(long_text, 0, 200)]
    )


@pytest.mark.parametrize(("window", "block_words"), [(1, 2), (6, 1), (9, 7)])
def test_removes_random_duplicates_across_block_boundaries(spark, window, block_words):
    vocab_size = 400 if window == 1 else 3
    texts = [
        generate_text(seed, Random(seed).randrange(60), vocab_size)
        for seed in range(40)
    ]
    assert_matches_reference(spark, texts, window, block_words=block_words)


def test_handles_whitespace_duplicate_rows_null_ids_and_extra_columns(spark):
    unchanged_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "z a b c"),
        (None, "a b c"),
        (3, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [*unchanged_rows, *[(2, " é\n\na\tb c\ny ")] * 2])
    )
    result_df = drop_repeated_passages(docs_df, window=3)
    assert_same_rows(
        result_df.select("doc_id", "text"), [*unchanged_rows, *[(2, " é\n\ny ")] * 2]
    )
    assert result_df.filter("doc_id = 2").first().removed_spans == [(1, 4)]
    assert corpus.get_preserved_columns(result_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "n_words"
    }


def test_handles_empty_input(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).collect() == []

"""Tests for fuzzy line deduplication against an all-pairs Jaccard similarity reference."""

import numpy as np
import pytest

from skillboard.llm import queries
from skillboard.llm.line_dedup import LineSimilarity, drop_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_same_rows

WHITESPACE = " \t\n\v\f\r"


def jaccard(left: str, right: str) -> float:
    a, b = (
        {line[pos : pos + 8] for pos in range(max(1, len(line) - 7))}
        for line in (left, right)
    )
    return len(a & b) / len(a | b)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    lines_by_doc = {
        doc_id: list(enumerate((text or "").split("\n"))) for doc_id, text in rows
    }
    lines = {
        (i, n): line
        for i, doc_lines in lines_by_doc.items()
        for n, line in doc_lines
        if line.strip(WHITESPACE)
    }

    def is_near_duplicate(left, right):
        shorter, longer = sorted((lines[left], lines[right]), key=len)
        return len(longer) < 2 * len(shorter) + 100 and jaccard(shorter, longer) >= 0.8

    duplicate_keys = {
        key
        for key, root in corpus.reference_connected_components(
            lines, is_near_duplicate
        ).items()
        if key != root
    }
    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for n, line in lines_by_doc[doc_id]
                if (doc_id, n) not in duplicate_keys
            ),
            [n for n, _ in lines_by_doc[doc_id] if (doc_id, n) in duplicate_keys],
        )
        for doc_id, text in rows
    ]


def test_keeps_one_line_per_connected_component(spark, small_tiles):
    footer = generate_text("footer", 25)
    long_line = generate_text("long", 60_000)
    edit_chain = [generate_text("chain", 40)]
    for step in range(10):
        edit_chain.append(replace_random_words(edit_chain[-1], step))
    assert jaccard(edit_chain[0], edit_chain[-1]) < 0.6
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *reversed(edit_chain),
        long_line,
        replace_random_words(long_line, 0),
        "x\n\nx\ny",
    ]
    texts += [
        f"{generate_text(n, 12)}\nMenu\n \n{replace_random_words(footer, n, n % 3)}"
        for n in range(45)
    ]
    rows = list(enumerate(texts, start=-3))
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows)), reference_line_dedup(rows)
    )


@pytest.mark.parametrize(
    ("first_letter", "letters"), [(0x80, 99), (0x4E00, 99), (0x1F300, 400)]
)
def test_similarity_threshold_is_exact_across_unicode_ranges(first_letter, letters):
    alphabet = "".join(map(chr, range(first_letter, first_letter + letters)))
    line = alphabet[:57]
    is_similar = LineSimilarity().compare([alphabet[30:], line, line[:47], line[:46]])
    assert jaccard(line, line[:47]) == 0.8
    assert (is_similar(1, 2), is_similar(1, 3), is_similar(0, 1)) == (
        True,
        False,
        False,
    )


@pytest.mark.parametrize("word_count", [22, 150])
def test_lsh_recall_is_high_near_similarity_threshold(word_count):
    lines = [generate_text(seed, word_count) for seed in range(3_000)]
    pairs = [
        (line, replace_random_words(line, line, word_count // 20)) for line in lines
    ]
    borderline_pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.84]
    bands = [
        np.array(LineSimilarity().buckets(side).to_pylist())
        for side in zip(*borderline_pairs)
    ]
    assert len(borderline_pairs) > 1_000
    assert (bands[0] == bands[1]).any(axis=1).mean() > 0.995
    assert len(np.unique(bands[0])) == bands[0].size


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a\na"), (2, "b\nc"), (2, "a\nd")]
    result_df = drop_repeated_lines(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [*rows[:3], (2, "c"), (2, "d")]
    )
    assert corpus.get_preserved_columns(result_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "removed_lines"
    }


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_deduplicates_sample_lines_without_dropping_documents(spark, sample_dir):
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    lines = [
        line for row in rows for line in row.text.split("\n") if line.strip(WHITESPACE)
    ]
    assert len({row.doc_id for row in rows}) == len(rows) == 1_000
    assert (
        len(set(lines)) == len(lines) > sum(len(row.removed_lines) for row in rows) > 0
    )

"""Tests for quality rules against hand-computed cases and a pure-Python reference."""

import re
from collections import Counter

from skillboard.llm.quality import QualityRules, apply_quality_rules
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    repeated_phrase = f"{generate_text(0, 9)} {generate_text(0, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "#* $%\n#* $%\n \n \n&|<>\n#* $%\r",
        "spam " * 50_000,
    ]
    texts += [
        generate_text(1, 100_000),
        f"{repeated_phrase} {generate_text(2, 42)}",
        f"{repeated_phrase} {generate_text(2, 41)}",
    ]
    texts += [generate_text(count, count, vocabulary=2) for count in range(15, 60)]
    docs_df = make_df(
        spark, [(n, text, "host") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    expected = [(n, *reference_metrics(text or "")) for n, text in enumerate(texts)]
    assert_same_rows(
        apply_quality_rules(docs_df).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_content(
    spark, as_if_large
):
    notice = generate_text("notice", 60)
    rows = [
        (n, f"Page {n * 7} of 40\n{generate_text(n, 30)}\n\n{notice}", None)
        for n in range(4)
    ]
    rows += [
        (4, f"PAGE  3\tof 9\n{generate_text(4, 19)}\n{notice}", None),
        (5, f"page 3 of 9\n{generate_text(5, 27)}\n{notice}", None),
        (6, f"{generate_text(6, 30)}\n{notice}", "another host"),
        (7, None, None),
    ]
    result_df = apply_quality_rules(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines", "words_left", "kept"),
        [
            *((n, f"{generate_text(n, 30)}\n", [0, 3], 30, True) for n in range(4)),
            (4, generate_text(4, 19), [0, 2], 19, False),
            (5, generate_text(5, 27), [0, 2], 27, False),
            (6, rows[6][1], [], 90, True),
            (7, None, [], 0, False),
        ],
    )


def test_boilerplate_must_exceed_distinct_document_count_and_share_thresholds(spark):
    rows = [(n, f"{generate_text(n, 3)}\nin four", "host") for n in (0, 1, 2, None)]
    rows += [
        (n, f"{generate_text(n, 3)}\nin three\nin three", "host")
        for n in (3, 4, 5, 5, 5)
    ]
    rows += [(n, generate_text(n, 3), "host") for n in (6, 7, 8)]
    docs_df = corpus.with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    for thresholds in ((3, 0.0), (1, 0.3)):
        rules = QualityRules(
            max_line_documents=thresholds[0], max_line_share=thresholds[1]
        )
        result_df = apply_quality_rules(docs_df, rules=rules)
        expected = [
            (doc_id, text.removesuffix("\nin four")) for doc_id, text, _ in rows
        ]
        assert_same_rows(result_df.select("doc_id", "text"), expected)
    overwritten_columns = {"n_words", "kept", "removed_lines"}
    assert (
        corpus.get_preserved_columns(result_df)
        == set(CONFLICTING_COLUMN_NAMES) - overwritten_columns
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = apply_quality_rules(make_df(spark, [], DOCUMENT_SCHEMA))
    assert result_df.collect() == []
    plan = get_physical_plan(
        apply_quality_rules(make_df(spark, [(1, "a", "b")], DOCUMENT_SCHEMA))
    )
    assert not re.search("Python|Arrow|Pandas", plan)

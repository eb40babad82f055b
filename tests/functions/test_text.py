"""Tests for Unicode-aware text cleaning."""

from unicodedata import normalize

from skillboard.functions.text import folded, full_match, strip
from tests.support.odd_data import EDGE_CASE_NICKNAMES
from tests.support.spark import evaluate


def test_folded_matches_python_normalization(spark):
    names = [
        *filter(None, EDGE_CASE_NICKNAMES),
        "İI",
        "ﬁ½",
        "a\N{IDEOGRAPHIC SPACE}b",
        "´",
    ]
    expected = {
        name: "".join(normalize("NFKC", name).lower().split()) for name in names
    }
    assert evaluate(spark, folded, [*names, None]) == expected | {None: None}


def test_strip_preserves_inner_whitespace(spark):
    inner = f"a{' ' * 100_000}b"
    expected = {"\xa0 a b\r\n": "a b", " \t ": "", f"{inner}  ": inner, None: None}
    assert evaluate(spark, strip, expected) == expected


def test_full_match_rejects_partial_matches(spark):
    expected = {"12": True, "12\n": False, " 12": False, None: None}
    assert evaluate(spark, lambda text: full_match(text, r"\d+"), expected) == expected

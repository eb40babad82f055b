"""Tests for SimHash grouping against reference fingerprints and all-pairs Hamming distances."""

import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from skillboard.llm import queries, simhash
from skillboard.llm.simhash import drop_near_duplicates, near_duplicate_groups
from skillboard.llm.tables import DOCUMENTS
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> list[tuple]:
    roots = corpus.reference_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return [(doc_id, fingerprints[doc_id], root) for doc_id, root in roots.items()]


def collect_unsigned_groups(groups_df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in groups_df.collect()
    ]


def test_groups_match_reference_for_edge_case_long_and_near_duplicate_texts(
    spark, small_tiles
):
    original = generate_text("original", 300)
    near_duplicates = [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text("long", 70_000),
        *near_duplicates,
        *[original.upper()] * 30,
    ]
    rows = list(enumerate(texts, start=-5))
    expected = reference_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    )
    assert_same_rows(
        collect_unsigned_groups(near_duplicate_groups(make_documents_df(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (7, 3)])
def test_finds_all_near_duplicates_regardless_of_which_bits_differ(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    rng, fingerprints = Random(0), {}
    for doc_id in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(-1, 1))
        )
        fingerprints[doc_id] = (
            fingerprints[doc_id - 1] ^ flip_mask if doc_id % 6 else rng.getrandbits(64)
        )
    rows = [
        (doc_id, str(fingerprint - (fingerprint >> 63 << 64)))
        for doc_id, fingerprint in fingerprints.items()
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), max_distance=distance, segments=segments
    )
    assert_same_rows(
        collect_unsigned_groups(groups_df), reference_groups(fingerprints, distance)
    )


def test_keeps_all_rows_with_smallest_id_in_group_or_null_id(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    expected = [(None, text), (2, text), (2, text), (5, other_text), (6, None)]
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [*expected, (3, text), (3, text), (7, "")])
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected)
    assert near_duplicate_groups(docs_df).filter(F.isnull("component_id")).count() == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    rows = DOCUMENTS.read(spark, sample_dir).collect()
    groups = reference_groups(
        {row.doc_id: reference_fingerprint(row.text) for row in rows}
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)

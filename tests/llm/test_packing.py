"""Tests that sequence packing places each token once, respects capacity limits and keeps padding low."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillboard.llm import queries
from skillboard.llm.packing import Packer, Piece, SequenceCapacity, pack_documents
from skillboard.llm.tables import DOCUMENTS
from skillboard.llm.tokenizing import ID_TYPE, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import library_encoder
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_physical_plan

TOKENIZER = "word_bpe_49k.json"


def make_examples(sizes: list[tuple[int, int]]) -> list[Piece]:
    """Build one example for each pair of (prompt, response) token counts."""
    return [
        Piece(n, sum(size), 0, np.arange(sum(size)), size[1])
        for n, size in enumerate(sizes)
    ]


def assert_valid_packing(placements: list, texts: dict[int, str | None]) -> None:
    """Assert that pieces have the expected token IDs and no gaps or overlaps in any document or sequence."""
    pieces_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for piece in placements:
        pieces_by_doc[piece.doc_id].append(piece)
        positions_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    assert all(
        sorted(positions) == list(range(min(2048, len(positions))))
        for positions in positions_by_sequence.values()
    )
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, pieces in pieces_by_doc.items():
        token_ids = np.array(
            [*library_encoder(TOKENIZER)(texts[doc_id] or ""), 1], ID_TYPE
        )
        end = 0
        for piece in sorted(pieces):
            assert (piece.start, piece.doc_tokens) == (end, len(token_ids))
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start : end])
        assert end == len(token_ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=30),
    st.builds(
        SequenceCapacity, st.integers(1, 32), st.integers(1, 5), st.integers(1, 32)
    ),
    st.none() | st.integers(0, 4),
    st.integers(1, 20),
)
def test_respects_capacity_limits_and_preserves_loss_mask(
    sizes, capacity, max_gap, pool_size
):
    actual = []
    for sequence in Packer(capacity, max_gap, pool_size).sequences(
        make_examples(sizes)
    ):
        assert 0 < len(sequence) <= capacity.segments
        assert sum(len(piece.ids) for piece in sequence) <= capacity.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= capacity.loss_tokens
        for doc_id, _, start, token_ids, loss_tokens in sequence:
            assert token_ids[0] == start
            actual += [
                (doc_id, pos, pos >= start + len(token_ids) - loss_tokens)
                for pos in token_ids.tolist()
            ]
    expected = [
        (n, pos, pos >= size[0])
        for n, size in enumerate(sizes)
        for pos in range(sum(size))
    ]
    assert sorted(actual) == expected


def test_pairs_long_prompts_with_long_responses_without_splitting():
    sizes = [(45, 5)] * 20 + [(5, 45)] * 20
    sequences = list(
        Packer(SequenceCapacity(100, 4, 50), max_gap=None).sequences(
            make_examples(sizes)
        )
    )
    assert [sorted(piece.loss_tokens for piece in pieces) for pieces in sequences] == [
        [5, 45]
    ] * 20


@pytest.mark.parametrize("lengths", [(1_100, 1_100), (30, 3_000), (300, 400)])
def test_padding_stays_below_one_percent(lengths):
    sizes = [(0, Random(seed).randint(*lengths)) for seed in range(3_000)]
    sequence_count = len(list(Packer().sequences(make_examples(sizes))))
    assert sum(map(sum, sizes)) > 0.99 * 2048 * sequence_count


def test_packs_edge_case_and_long_texts_completely(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 30_000), *[generate_text(1, 300)] * 20]
        )
    )
    sequences_df = queries.training_sequences(
        with_conflicting_columns(make_documents_df(spark, texts.items()))
    )
    assert_valid_packing(queries.piece_placements(sequences_df).collect(), texts)


def test_handles_prompts_padding_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b", "c"), (1, "a b", "c"), (None, None, "a b")]
    docs_df = make_df(spark, rows, "doc_id long, question string, text string")
    packer, (a, b, c) = Packer(SequenceCapacity(8, 1, 8)), library_encoder(TOKENIZER)(
        "a b c"
    )
    packed_df = pack_documents(
        docs_df, TokenizerFile.read(TOKENIZER), 1, packer, "question", pad_id=7
    )
    assert_same_rows(
        [
            (np.frombuffer(row.ids, ID_TYPE).tolist(), *row.pieces[0])
            for row in packed_df.collect()
        ],
        [
            *[([a, b, c, 1], 1, 0, 4, 4, 0, 2)] * 2,
            ([a, b, 1, 7, 7, 7, 7, 7], None, 0, 3, 3, 0, 3),
        ],
    )


def test_handles_empty_input(spark):
    assert queries.training_sequences(make_documents_df(spark, [])).collect() == []


def test_packs_sample_with_low_padding_and_no_shuffle(spark, sample_dir):
    result_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    pieces = result_df.collect()
    assert_valid_packing(
        pieces, dict(row[:2] for row in DOCUMENTS.read(spark, sample_dir).collect())
    )
    assert sum(p.length for p in pieces) > 0.99 * 2048 * len(
        {p.sequence_id for p in pieces}
    )

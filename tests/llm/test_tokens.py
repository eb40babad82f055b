"""Tests for pre-tokenization, cached encoding and token counts against full-text library encoding."""

import json
import os
from functools import cache
from itertools import batched
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skillboard.llm import queries
from skillboard.llm.tables import DOCUMENTS
from skillboard.llm.token_counts import count_tokens
from skillboard.llm.tokenizing import BulkEncoder, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

JSON_TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = (
    *"     \n\r\t▁.'1ΣİaS\0\x1c\x85",
    *(
        "\N{NO-BREAK SPACE}",
        "\N{EN QUAD}",
        "\N{ZERO WIDTH SPACE}",
        "\N{LINE SEPARATOR}",
    ),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
        "the",
        "'s",
        "<s>",
        "<|endoftext|>",
    ),
)


@cache
def library_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == SENTENCEPIECE_MODEL:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("name", JSON_TOKENIZER_FILES)
@pytest.mark.parametrize("texts_at_once", [1, 3, 10_000])
def test_cached_encoding_matches_library_token_ids(name, texts_at_once):
    encoder = BulkEncoder(TokenizerFile.read(name))
    for texts in batched(
        (
            *EDGE_CASE_TEXTS[1:],
            generate_text(0, 5_000),
            *generate_edge_case_texts(5_000),
        ),
        texts_at_once,
    ):
        encoded = encoder.encode([text.encode() for text in texts])
        assert [token_ids.tolist() for token_ids in encoded] == list(
            map(library_encoder(name), texts)
        )
    assert encoder.encode([]) == []


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, *JSON_TOKENIZER_FILES])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_token_counts_are_exact_regardless_of_broadcast_size(
    spark, name, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(2_000),
        generate_text(0, 40_000, 500),
        "x" * 20_000,
        " " * 99,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    non_null_texts = [text or "" for text in texts]
    assert_same_rows(
        count_tokens(docs_df, TokenizerFile.read(name), broadcast_bytes),
        [
            (n, len(text.encode()), len(library_encoder(name)(text)))
            for n, text in enumerate(non_null_texts)
        ],
    )


def test_sums_counts_per_doc_id_and_ignores_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a"), (2, None)])
    )
    counts_df = count_tokens(docs_df, TokenizerFile.read(SENTENCEPIECE_MODEL))
    assert_same_rows(counts_df, [(1, 6, 4), (None, 1, 1), (2, 0, 0)])


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), TokenizerFile.read(SENTENCEPIECE_MODEL)
        ).collect()
        == []
    )


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], JSON_TOKENIZER_FILES[1]).read_bytes()
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="other ids"):
        TokenizerFile.read("prefixed.json", str(tmp_path))


def test_sample_report_matches_reference(spark, sample_dir):
    rows = DOCUMENTS.read(spark, sample_dir).collect()
    counts = [
        (
            r.doc_id,
            len(r.text.encode()),
            len(library_encoder(SENTENCEPIECE_MODEL)(r.text)),
        )
        for r in rows
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)

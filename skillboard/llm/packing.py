"""Pack examples into training sequences using three-dimensional vector bin packing.

Each sequence is a bin with capacity limits on tokens, segments and loss tokens. Among the pieces
that fit, the packer selects the one whose demand has the largest weighted dot product with the
remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). This pairs long
prompts with long completions and consumes the three resources evenly.

Each task packs its own partition from a bounded pool, so token ids are never shuffled. Each
sequence is a single row, so a task retry cannot leave a partial sequence.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.llm.batches import map_partitions
from skillboard.llm.documents import text_or_empty
from skillboard.llm.tokenizing import ID_TYPE, BulkEncoder, TokenizerFile

# Larger batches have a smaller fraction of distinct words to encode.
_BATCH_BYTES = 32 * 2**20
_SEQUENCE_SCHEMA = (
    "ids binary, n_tokens long, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long, loss_tokens: long>>"
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous slice of an example's ids. The last `loss_tokens` ids count toward the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and the remainder."""
        prompt_length = len(self.ids) - self.loss_tokens
        length = min(len(self.ids), max_tokens, prompt_length + max_loss_tokens)
        n_loss = max(0, length - prompt_length)
        remainder = self._replace(
            start=self.start + length,
            ids=self.ids[length:],
            loss_tokens=self.loss_tokens - n_loss,
        )
        return self._replace(ids=self.ids[:length], loss_tokens=n_loss), remainder


@dataclass(frozen=True)
class Packer:
    """Greedy bin packer for training examples.

    Attributes:
        limits: Capacity of an empty sequence. Examples that exceed it are split.
        max_gap: If no piece fits and more than this many tokens are free, a piece is split to fill
            the gap. If None, examples that fit in one sequence are never split.
        pool_size: Number of candidate pieces that a task buffers.
    """

    limits: SequenceCapacity = SequenceCapacity()
    max_gap: int | None = 16
    pool_size: int = 1024

    def __post_init__(self):
        if min(*astuple(self.limits), self.pool_size) < 1:
            raise ValueError(f"The limits and the pool size must be positive: {self}")

    def sequences(self, examples: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield packed sequences that contain every token of `examples` exactly once."""
        pieces = self._within_limits(examples)
        carryover = []
        while pool := list(islice(pieces, self.pool_size)):
            # A pool's last sequence is rarely full, so carry its pieces over to the next pool.
            *completed, carryover = self._empty_pool(carryover + pool)
            yield from completed
        if carryover:
            yield carryover

    def _within_limits(self, examples: Iterable[Piece]) -> Iterator[Piece]:
        for remainder in examples:
            while len(remainder.ids):
                piece, remainder = remainder.cut(
                    self.limits.tokens, self.limits.loss_tokens
                )
                yield piece

    def _empty_pool(self, pool: list[Piece]) -> Iterator[list[Piece]]:
        capacity = np.array(astuple(self.limits))
        demands = np.array(list(map(_required_capacity, pool)), float).T.copy()
        # Normalize each resource by sequence capacity and give scarcer resources more weight.
        weights = demands.mean(axis=1) / capacity.astype(float) ** 3
        pending = np.ones(len(pool), bool)
        while pending.any():
            sequence, remaining = [], capacity.copy()
            while pending.any():
                scores = (weights * remaining) @ demands * pending
                feasible_scores = scores * (demands <= remaining[:, None]).all(axis=0)
                tokens, segments, loss_tokens = remaining.tolist()
                if feasible_scores[best := feasible_scores.argmax()]:
                    piece, pending[best] = pool[best], False
                elif segments and loss_tokens and self._worth_filling(tokens):
                    best = scores.argmax()
                    piece, pool[best] = pool[best].cut(tokens, loss_tokens)
                    demands[:, best] = _required_capacity(pool[best])
                else:
                    break
                sequence.append(piece)
                remaining -= _required_capacity(piece)
            yield sequence

    def _worth_filling(self, gap: int) -> bool:
        return self.max_gap is not None and gap > self.max_gap


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    packer: Packer = Packer(),
    prompt_col: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into rows of `sequence_id`, `ids`, `n_tokens` and `pieces`.

    Each example concatenates the token ids of `prompt_col` (if given), those of `text`, and
    `eos_id`. Only the prompt is excluded from the loss. `ids` contains little-endian 32-bit values,
    padded to the token limit unless the token count is a power of two. Each piece records its
    `doc_id`, its `start` and `length` within the example's `doc_tokens`, its `offset` in the
    sequence, and its number of trailing `loss_tokens`.

    Null or empty text produces only `eos_id`. Every row is a separate example, including duplicates
    and rows with a null id. Ties between pieces are broken by input order.
    """
    if tokenizer.is_sentencepiece:
        raise ValueError("Packing needs a tokenizer in the .json format.")

    def tokenize_rows(rows: Iterator[tuple]) -> Iterator[Piece]:
        encoder = BulkEncoder(tokenizer)
        eos = np.array([eos_id], ID_TYPE)
        for batch in _batch_rows(rows):
            encoded = encoder.encode([text for _, *texts in batch for text in texts])
            for (doc_id, *_), (prompt_ids, text_ids) in zip(
                batch, batched(encoded, 2), strict=True
            ):
                ids = np.concatenate([prompt_ids, text_ids, eos])
                yield Piece(doc_id, len(ids), 0, ids, len(text_ids) + 1)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pieces in packer.sequences(tokenize_rows(rows)):
            yield _sequence_row(pieces, packer.limits.tokens, pad_id)
        # Spark reuses the Python worker, so release the memory for later tasks.
        pa.default_memory_pool().release_unused()

    prompt_text = F.coalesce(prompt_col, F.lit("")) if prompt_col else F.lit("")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        prompt_text.cast("binary").alias("prompt"),
        text_or_empty().cast("binary").alias("text"),
    )
    packed = map_partitions(texts, pack_partition, _SEQUENCE_SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _required_capacity(piece: Piece) -> tuple[int, int, int]:
    return len(piece.ids), 1, piece.loss_tokens


def _sequence_row(pieces: list[Piece], max_length: int, pad_id: int) -> tuple:
    ids = np.full(max_length, pad_id, ID_TYPE)
    placements = []
    offset = 0
    for doc_id, doc_tokens, start, piece_ids, loss_tokens in pieces:
        placements.append(
            (doc_id, start, len(piece_ids), doc_tokens, offset, loss_tokens)
        )
        ids[offset : offset + len(piece_ids)] = piece_ids
        offset += len(piece_ids)
    return (
        (ids[:offset] if offset.bit_count() == 1 else ids).tobytes(),
        offset,
        placements,
    )

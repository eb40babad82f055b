"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping word blocks. Each block is greedily factorized against a
reference block, where a factor is the longest word sequence that also occurs in the reference
(Kuruppu et al., "Relative Lempel-Ziv Compression of Genomes", SPIRE 2010). Long factors are
duplicate spans. Greedy parsing can split a duplicate window, so windows that cross a factor
boundary are also checked.

Any block can be a reference, and an index selects the relevant ones. Anchors chosen by winnowing
(about one per twenty words) filter out text that is unique to one document. Each remaining window
is mapped to the earliest block containing it, so a passage shared by a million documents needs only
one reference per document. Hashes only select references; removal is based on exact word matches.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise, repeat
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.llm import documents
from skillboard.llm.batches import map_partitions, map_texts
from skillboard.llm.documents import DOCUMENT_KEY
from skillboard.llm.spans import SPANS_TYPE, Span, merge_spans
from skillboard.operators.joins import bloom_prefilter, skew_join
from skillboard.sources.scratch import save


class ReferenceBlock:
    """A block of words indexed by a suffix array, with each word encoded as one character."""

    _LITERAL = "\0"

    def __init__(self, words: list[bytes]):
        self._letters = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), 1)
        }
        self._text = self._spell(words)
        self._suffixes = sorted(self._text[start:] for start in range(len(words)))

    def duplicate_spans(self, words: list[bytes], window: int) -> Iterator[Span]:
        """Yield spans covering exactly the windows of `words` that also occur in this block."""
        text = self._spell(words)
        # Factors contain only words from the reference, so skip runs shorter than a window.
        for run in re.finditer(f"[^{self._LITERAL}]{{{window},}}", text):
            factors = list(self._factors(text, *run.span()))
            yield from ((start, end) for start, end in factors if end - start >= window)
            # A factor starting inside a duplicate window extends at least to the window's end, so
            # the window crosses at most one factor boundary.
            for (left, boundary), (_, right) in pairwise(factors):
                first = max(left, boundary - window + 1)
                last = min(boundary - 1, right - window)
                for start in range(first, last + 1):
                    if text[start : start + window] in self._text:
                        yield start, start + window

    def _factors(self, text: str, start: int, end: int) -> Iterator[Span]:
        while start < end:
            remainder = text[start:end]
            index = bisect_left(self._suffixes, remainder)
            neighbors = self._suffixes[max(0, index - 1) : index + 1]
            length = max(len(commonprefix([remainder, suffix])) for suffix in neighbors)
            yield start, start + length
            start += length

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(self._LITERAL)))


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, block_words: int = 512
) -> DataFrame:
    """Remove from `text` every `window`-word sequence that also occurs under a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`. Words are split on ASCII
    whitespace, matched exactly, and removed with their trailing whitespace. Duplicates are detected
    on the original input. Repeats within one document, null texts and texts shorter than `window`
    are preserved. Rows with the same id are not deduplicated against each other. Rows with a null
    id are excluded from matching and left unchanged. `block_words` sets the block size for parsing
    and does not affect the result.
    """
    with_id = documents.select_with_key(docs).filter(F.isnotnull("doc_id"))
    texts = with_id.withColumn("text", F.col("text").cast("binary"))
    blocks = save(_candidate_blocks(texts, window, block_words), "reference-blocks")
    spans = _find_duplicate_spans(
        save(_pair_with_references(blocks), "block-references"), blocks, window
    )
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    return documents.join_annotations(
        docs, save(doc_spans, "duplicate-spans"), _remove_spans, few=True
    )


def _candidate_blocks(texts: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return blocks that may overlap another document, with the candidate hashes in `windows`."""

    def split_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, shared_anchors in rows:
            words = text.split()
            word_hashes = _word_hashes(words)
            hashes = _rolling_reduce(word_hashes, window, _combine_hashes)
            is_shared = np.isin(_window_minimizers(word_hashes, window), shared_anchors)
            for offset in range(0, len(hashes), block_words):
                bounds = slice(offset, offset + block_words)
                if is_shared[bounds].any():
                    block = b" ".join(words[offset : bounds.stop + window - 1])
                    yield doc_id, text_hash, offset, block, np.unique(
                        hashes[bounds][is_shared[bounds]]
                    )

    anchors = save(_shared_anchors(texts, window), "shared-anchors")
    candidates = bloom_prefilter(
        texts, anchors, DOCUMENT_KEY, anchors.count()
    ).dropDuplicates(list(DOCUMENT_KEY))
    schema = (
        "doc_id long, text_hash long, first long, words binary, windows array<long>"
    )
    blocks = map_partitions(
        candidates.join(anchors, list(DOCUMENT_KEY)), split_blocks, schema
    )
    return blocks.withColumn("block", F.xxhash64(*DOCUMENT_KEY, "first"))


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the `anchors` each document shares with another id, omitting documents with none."""

    def compute_anchors(batch: list[bytes]) -> list[np.ndarray]:
        return [
            np.unique(_window_minimizers(_word_hashes(text.split()), window))
            for text in batch
        ]

    anchor_array = map_texts(F.col("text"), lambda: compute_anchors, "array<long>")
    anchors = save(
        texts.select(*DOCUMENT_KEY, F.explode(anchor_array).alias("anchor")), "anchors"
    )
    flagged = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    shared = skew_join(
        anchors, save(flagged.filter("several"), "anchors"), ["anchor"], "left_semi"
    )
    return shared.groupBy(*DOCUMENT_KEY).agg(F.collect_set("anchor").alias("anchors"))


def _pair_with_references(blocks: DataFrame) -> DataFrame:
    """Pair each `block` with every `reference` block where one of its windows first occurs."""
    windows = blocks.select("doc_id", "block", F.explode("windows").alias("hash"))
    index = windows.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.min_by("block", "doc_id").alias("reference"),
    )
    repeated = index.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    matches = skew_join(windows, save(repeated, "window-index"), ["hash"])
    duplicates = matches.filter(F.col("doc_id") > F.col("first_id"))
    return duplicates.select("block", "reference").distinct()


def _find_duplicate_spans(
    pairs: DataFrame, blocks: DataFrame, window: int
) -> DataFrame:
    """Factorize each block against its references and return each document's duplicate spans."""

    def parse_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for reference_words, targets in groupby(rows, itemgetter(0)):
            reference = ReferenceBlock(reference_words.split())
            for _, doc_id, text_hash, offset, words in targets:
                for start, end in merge_spans(
                    reference.duplicate_spans(words.split(), window)
                ):
                    yield doc_id, text_hash, offset + start, offset + end

    pair_count = pairs.count()
    candidates = bloom_prefilter(blocks.drop("windows"), pairs, ["block"], pair_count)
    targets = save(
        candidates.join(pairs.hint("shuffle_hash"), "block"), "blocks-to-parse"
    )
    sources = blocks.select(
        F.col("block").alias("reference"), F.col("words").alias("source")
    )
    references = bloom_prefilter(sources, pairs, ["reference"], pair_count)
    sorted_pairs = skew_join(targets, references, ["reference"]).sortWithinPartitions(
        "reference"
    )
    schema = "doc_id long, text_hash long, start long, end long"
    return map_partitions(
        sorted_pairs.select("source", *DOCUMENT_KEY, "first", "words"),
        parse_blocks,
        schema,
    )


def _remove_spans(findings: Column) -> Column:
    def remove_from_text(text: str | None, spans: list[Span] | None) -> tuple:
        encoded = (text or "").encode()
        removed = merge_spans(spans or ())
        if not removed:
            return text, len(encoded.split()), 0, []
        starts = [word.start() for word in re.finditer(rb"\S+", encoded)] + [
            len(encoded)
        ]
        bounds = [
            0,
            *(starts[index] for span in removed for index in span),
            len(encoded),
        ]
        cleaned = b"".join(
            encoded[slice(*bounds[i : i + 2])] for i in range(0, len(bounds), 2)
        )
        return (
            cleaned.decode(),
            len(starts) - 1,
            sum(end - start for start, end in removed),
            removed,
        )

    schema = f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    return F.udf(remove_from_text, schema, useArrow=True)("text", findings["spans"])


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def _window_minimizers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimizer (smallest n-gram hash), which is equal for equal windows."""
    ngram_size = max(1, window // 4)
    ngram_hashes = _rolling_reduce(word_hashes, ngram_size, _combine_hashes)
    return _rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling ranges, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> 29)).view(np.int64) + right

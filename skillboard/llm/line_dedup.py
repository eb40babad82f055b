"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are merged first. Each distinct line gets a MinHash signature over its character
shingles, split into LSH bands. Lines that match in any band are verified by exact Jaccard similarity.
Verified pairs are grouped into connected components, and only the first line of each is kept.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let
from skillboard.llm import documents
from skillboard.llm.batches import map_texts
from skillboard.llm.linking import linked_components
from skillboard.operators.joins import bloom_prefilter
from skillboard.sources.scratch import save


@dataclass(frozen=True)
class LineSimilarity:
    """The similarity threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Lines with similarity s become candidates with probability 1 - (1 - s ** rows_per_band) ** bands.
    With the defaults, that is 99.8% at the threshold and 99.99% at 0.85 or above. A line shorter
    than a shingle only matches exact duplicates.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    rows_per_band: int = 5

    def buckets(self, lines: list[str]) -> pa.ListArray:
        """Return each line's LSH bucket keys, one 64-bit hash per signature band."""
        hashes, starts = self._shingle_hashes(lines)
        shape = (self.bands, self.rows_per_band)
        # Multiplying by an odd number permutes the 32-bit hashes.
        permutations = (
            np.random.RandomState(0).randint(2**32, size=shape, dtype=np.uint32) | 1
        )
        keys = np.empty((self.bands, len(lines)), np.uint64)
        permuted = np.empty_like(hashes)
        for band, key in enumerate(keys):
            key[:] = band
            for factor in permutations[band]:
                key *= np.uint64(0x9E3779B97F4A7C15)
                key += np.minimum.reduceat(
                    np.multiply(hashes, factor, out=permuted), starts
                )
        offsets = np.arange(len(lines) + 1, dtype=np.int32) * self.bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    def compare(self, lines: list[str]) -> Callable[[int, int], bool]:
        """Return a predicate that tests exact Jaccard similarity for two indices into `lines`."""
        # Similar lines differ in few shingles, so store symmetric differences from the first line.
        shingle_sets = self._shingle_sets(lines)
        reference = next(shingle_sets)
        sizes, diffs = [len(reference)], [set()]
        for shingles in shingle_sets:
            sizes.append(len(shingles))
            diffs.append(
                set(np.setxor1d(shingles, reference, assume_unique=True).tolist())
            )

        def is_similar(left: int, right: int) -> bool:
            left_diff, right_diff = diffs[left], diffs[right]
            diff_size = (
                len(left_diff) + len(right_diff) - 2 * len(left_diff & right_diff)
            )
            total = sizes[left] + sizes[right]
            return (total - diff_size) / (total + diff_size) >= self.threshold

        return is_similar

    def _shingle_sets(self, lines: list[str]) -> Iterator[np.ndarray]:
        """Yield each line's distinct shingles, as int64 if exactly 8 bytes wide, else as bytes."""
        width = self.shingle_chars
        encoded, step = _encode_fixed_width([line.ljust(width, "\n") for line in lines])
        dtype = np.dtype("<i8" if width * step == 8 else f"V{width * step}")
        for line in encoded:
            shingles = np.sort(
                np.ndarray(len(line) // step - width + 1, dtype, line, strides=step)
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def _shingle_hashes(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes and each line's start offset in it."""
        width = self.shingle_chars
        padded = [line.ljust(width, "\n") for line in lines]
        lengths = np.fromiter(map(len, padded), np.int64)
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) - width + 1, np.uint32)
        for offset in range(width):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        cross_line_indices = np.cumsum(lengths)[:-1, None] - np.arange(1, width)
        counts = lengths - width + 1
        return np.delete(hashes, cross_line_indices.ravel()), np.cumsum(counts) - counts


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return all documents with duplicate lines removed from `text` and listed in `removed_lines`.

    Lines are split on line feeds and numbered from 0. Each cluster of similar lines keeps its first
    occurrence in the document with the lowest ID. Blank lines are always kept, and null text stays
    null. Duplicate rows count as one document and get the same result. Ties between different texts
    with the same ID are broken by text hash. Rows with a null ID are skipped and returned unchanged.
    """
    keyed_docs = documents.select_with_key(docs).filter(F.isnotnull("doc_id"))
    lines = documents.explode_lines(keyed_docs).withColumn("node", F.xxhash64("line"))
    buckets = map_texts(F.col("line"), lambda: similarity.buckets, "array<long>")
    signatures = save(
        lines.groupBy("node", "line")
        .agg(F.min(F.struct(*documents.DOCUMENT_KEY, "line_no")).alias("first"))
        .select("node", "first", buckets.alias("buckets")),
        "line-signatures",
    )
    canonical_lines = (
        signatures.join(
            _cluster_similar_lines(signatures, lines, similarity), "node", "left"
        )
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
        .groupBy(*documents.DOCUMENT_KEY)
        .agg(F.collect_list("line_no").alias("kept_lines"))
    )
    return documents.join_annotations(
        docs, canonical_lines, lambda row: _filter_lines(row["kept_lines"])
    )


def _cluster_similar_lines(
    signatures: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Cluster similar lines, re-reading the text only for those that share an LSH bucket."""
    entries = signatures.select(F.explode("buckets").alias("bucket"), "node")
    collisions = save(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), "shared-bands"
    )
    candidates = save(
        bloom_prefilter(entries, collisions, ["bucket"], collisions.count()),
        "line-candidates",
    )
    texts = bloom_prefilter(lines, candidates, ["node"], candidates.count())
    payloads = save(
        texts.select("node", F.col("line").alias("payload")).distinct(), "line-texts"
    )
    return linked_components(candidates, payloads, similarity.compare)


def _encode_fixed_width(lines: list[str]) -> tuple[list[bytes], int]:
    """Return the encoded lines and bytes per character: 1 if the alphabet fits, otherwise 4."""
    with suppress(UnicodeEncodeError):
        return [line.encode("latin-1") for line in lines], 1
    char_codes = {ord(char): code for code, char in enumerate(set().union(*lines))}
    if len(char_codes) <= 256:
        return [line.translate(char_codes).encode("latin-1") for line in lines], 1
    return [line.encode("utf-32-le") for line in lines], 4


def _filter_lines(kept_lines: Column) -> Column:
    def line_no_if_eligible(line: Column, line_no: Column) -> Column:
        return F.when(F.isnotnull("doc_id") & documents.has_word(line), line_no)

    eligible = F.transform(
        documents.split_lines(documents.text_or_empty()), line_no_if_eligible
    )
    removed = F.array_except(
        F.array_compact(eligible), F.coalesce(kept_lines, F.array())
    )
    return let(
        removed,
        lambda line_numbers: F.struct(
            documents.remove_lines(F.col("text"), line_numbers).alias("text"),
            line_numbers.alias("removed_lines"),
        ),
    )

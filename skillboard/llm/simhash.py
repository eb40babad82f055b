"""Near-duplicate document detection using SimHash and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m
segments (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", CVPR 2012). Each
distinct fingerprint therefore probes a segment index with the small Hamming ball around each of its
segments, and candidates are verified on the full fingerprint. The search is exact.
"""

from collections.abc import Callable
from itertools import combinations, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.llm.batches import map_texts
from skillboard.llm.documents import text_or_empty
from skillboard.llm.linking import linked_components
from skillboard.operators.joins import skew_join
from skillboard.sources.scratch import save

_BITS = 64
_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: each bit is set if over half of its XXH64 shingle hashes set it.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(encoded: bytes) -> int:
        words = encoded.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(
        text.cast("binary"), lambda: lambda texts: list(map(hash_text, texts)), "long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Null and
    blank texts match each other. Rows with the same id share a component and are all returned. Rows
    with a null id are never linked and get a null `component_id`.

    `segments` affects performance only. The optimum is about 64 / log2(number of documents).
    """
    if not 2 <= segments <= _BITS:
        raise ValueError(
            f"A fingerprint is cut into 2 to {_BITS} segments, not {segments}."
        )
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = save(
        docs.select(F.col("doc_id").cast("long"), simhash), "fingerprints"
    )
    with_id = fingerprints.filter(F.isnotnull("doc_id"))
    # Deduplicate by fingerprint so each is searched once, represented by its smallest `doc_id`.
    nodes = save(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "firsts"
    )

    def make_distance_predicate(values: list[int]) -> Callable[[int, int], bool]:
        unsigned = [value % 2**_BITS for value in values]
        return lambda i, j: (unsigned[i] ^ unsigned[j]).bit_count() <= max_distance

    components = linked_components(
        save(
            _probe_buckets(nodes, max_distance // segments, segments), "segment-matches"
        ),
        nodes.withColumnRenamed("fingerprint", "payload"),
        make_distance_predicate,
    )
    roots = save(nodes.join(components, "node", "left"), "fingerprint-components")
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("root", "node"))
    return skew_join(fingerprints, roots, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Drop near duplicates, keeping rows with their group's smallest id and rows with a null id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _probe_buckets(fingerprints: DataFrame, radius: int, segments: int) -> DataFrame:
    """Pair each `node` with every non-empty `bucket` within `radius` bits of any of its segments."""
    bounds = [_BITS * index // segments for index in range(segments + 1)]
    entries = []
    for index, (low, high) in enumerate(pairwise(bounds)):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << high - low) - 1
        )
        flip_masks = F.lit(_hamming_ball(high - low, radius)).cast("array<long>")
        entries.append(
            F.struct((segment + (index << 32)).alias("home"), flip_masks.alias("ball"))
        )
    node_segments = fingerprints.select("node", F.inline(F.array(*entries)))
    buckets = node_segments.select(F.col("home").alias("bucket")).distinct()
    probes = (
        node_segments.withColumn("flips", F.explode("ball"))
        .withColumn("bucket", F.col("home").bitwiseXOR(F.col("flips")))
        # Hamming distance is symmetric, so probe only from the higher value of each pair.
        .filter(F.col("bucket") <= F.col("home"))
        .select("bucket", "node")
    )
    return skew_join(
        probes, save(buckets, "segment-table"), ["bucket"], "left_semi"
    ).distinct()


def _hamming_ball(width: int, radius: int) -> list[int]:
    flips = (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]

"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Applies "A Fast Algorithm for Multi-Pattern Searching" (1994) to words instead of characters. The
last block of words in the search window determines how far the window can safely shift, so most of
a clean document is skipped.
"""

import math
import string
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let
from skillboard.llm import documents
from skillboard.llm.batches import map_texts
from skillboard.llm.documents import DOCUMENT_KEY
from skillboard.llm.spans import SPANS_TYPE, merge_spans
from skillboard.sources.scratch import save

Words = tuple[bytes, ...]

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_WORD_BYTES = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
# Memory overhead per n-gram in a worker's search tables, excluding its text.
_BYTES_PER_WINDOW = 700


class WuManber:
    """A multi-pattern matcher whose maximum shift grows with the shortest pattern's length."""

    def __init__(self, patterns: Collection[Words]):
        self._reach = min_len = min(map(len, patterns))
        self._block = block_size = min(3, max(1, min_len // 2))
        self._shifts: dict[Words, int] = {}
        self._buckets: dict[tuple[Words, bytes], list[Words]] = defaultdict(list)
        for pattern in patterns:
            for end in range(block_size, min_len + 1):
                suffix = pattern[end - block_size : end]
                self._shifts[suffix] = min(
                    min_len - end, self._shifts.get(suffix, min_len)
                )
            # Include the first word in the key, since many patterns may share a suffix block.
            self._buckets[pattern[min_len - block_size : min_len], pattern[0]].append(
                pattern
            )

    def occurrences(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield the start index and pattern of every match."""
        min_len = self._reach
        block_size = self._block
        get_shift = self._shifts.get
        end = min_len
        num_words = len(words)
        max_shift = min_len - block_size + 1
        while end <= num_words:
            suffix = words[end - block_size : end]
            shift = get_shift(suffix, max_shift)
            if not shift:
                start = end - min_len
                for pattern in self._buckets.get((suffix, words[start]), ()):
                    if words[start : start + len(pattern)] == pattern:
                        yield start, pattern
            end += shift or 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    table_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Annotate every document with the spans that match a benchmark item.

    A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. Every
    word n-gram of an item is a search pattern, and items shorter than `ngram_size` are matched in
    full. Adds `n_words`, `n_hit` (words covered by matches), `hit_spans`, `item_ids` (sorted,
    distinct strings) and `contaminated`.

    Results depend only on the text, so null IDs and duplicate rows need no special handling. Items
    without words never match. Items with a null ID produce hits but are omitted from `item_ids`.

    Args:
        docs: The documents to check.
        benchmark: Rows of `item_id` and `text`.
        ngram_size: The number of consecutive words required for a match.
        table_bytes: Approximate memory limit for a task's search tables. If the benchmark fits,
            the documents are scanned once with no shuffle. Otherwise it is sharded, which costs
            one scan per shard and a join of the documents that have hits.
    """
    ngrams = save(_benchmark_ngrams(benchmark, ngram_size), "benchmark-windows")
    (total_bytes,) = ngrams.agg(
        F.sum(F.octet_length("words") + _BYTES_PER_WINDOW)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / table_bytes)

    def search(shard: int) -> Column:
        patterns = ngrams.filter(
            F.pmod(F.hash("*"), F.lit(num_shards)) == shard
        ).toArrow()
        return _search_patterns(documents.text_or_empty(), patterns)

    # Search the first shard without a shuffle. For the other shards, only the hits are joined back.
    if num_shards == 1:
        return documents.with_struct_fields(docs, _contamination_fields(search(0)))
    other_hits = save(
        _hits_by_document(docs, map(search, range(1, num_shards))), "benchmark-hits"
    )
    first_hits = search(0)
    return documents.join_annotations(
        docs,
        other_hits,
        lambda hits: _contamination_fields(_merge_hits(first_hits, hits)),
        few=True,
    )


def _hits_by_document(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Run the searches sequentially and return `spans` and `items` for documents with hits."""

    def scan(search: Column) -> DataFrame:
        hits = documents.with_struct_fields(
            documents.select_with_key(docs), search
        ).filter(F.size("spans") > 0)
        return save(hits.select(*DOCUMENT_KEY, "spans", "items"), "benchmark-hits")

    all_hits = reduce(DataFrame.union, map(scan, searches))
    return all_hits.groupBy(*DOCUMENT_KEY).agg(
        *(F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items"))
    )


def _merge_hits(hits: Column, other: Column) -> Column:
    """Merge two search results. `other` may be null."""
    spans, items = (
        F.array_union(hits[name], F.coalesce(other[name], F.array()))
        for name in ("spans", "items")
    )
    return F.struct(
        hits["n_words"].alias("n_words"),
        _merge_overlapping_spans(spans).alias("spans"),
        F.sort_array(items).alias("items"),
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct pairs of `words` (a space-separated n-gram) and `item_id`."""

    def to_ngrams(text: bytes) -> list[bytes]:
        words = _split_words(text)
        starts = range(max(1, len(words) - ngram_size + 1) if words else 0)
        return [b" ".join(words[start : start + ngram_size]) for start in starts]

    text = documents.text_or_empty().cast("binary")
    ngrams = map_texts(
        text, lambda: lambda texts: list(map(to_ngrams, texts)), "array<binary>"
    )
    item_id = F.col("item_id").cast("string")
    return benchmark.select(F.explode(ngrams).alias("words"), item_id).distinct()


def _search_patterns(text: Column, patterns: pa.Table) -> Column:
    def make_scanner() -> Callable[[list[bytes]], list[tuple]]:
        item_ids, vocab = defaultdict(list), {}
        for ngram, item_id in zip(*patterns.to_pydict().values(), strict=True):
            item_ids[
                tuple(vocab.setdefault(word, word) for word in ngram.split())
            ].append(item_id)
        # A single short pattern would limit every shift, so build one matcher per length bucket.
        by_length = defaultdict(list)
        for pattern in item_ids:
            by_length[len(pattern).bit_length()].append(pattern)
        matchers = list(map(WuManber, by_length.values()))

        def scan(encoded: bytes) -> tuple:
            words = _split_words(encoded)
            hits = [hit for matcher in matchers for hit in matcher.occurrences(words)]
            spans = merge_spans(
                (start, start + len(pattern)) for start, pattern in hits
            )
            matched_ids = set().union(
                *map(item_ids.get, {pattern for _, pattern in hits})
            )
            return len(words), spans, sorted(matched_ids - {None})

        return lambda texts: list(map(scan, texts))

    schema = f"n_words long, spans {SPANS_TYPE}, items array<string>"
    return map_texts(text.cast("binary"), make_scanner, schema)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, pairing the sorted starts and ends by index."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])

    def merge_sorted(pairs: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            is_contiguous = (
                F.get(pairs, index - 1)["end"] >= F.get(pairs, index)["start"]
            )
            return ~F.coalesce(is_contiguous, F.lit(False))

        merged_starts = F.filter(pairs, lambda _, index: has_gap_before(index))["start"]
        merged_ends = F.filter(pairs, lambda _, index: has_gap_before(index + 1))["end"]
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return let(F.arrays_zip(starts, ends).cast(SPANS_TYPE), merge_sorted)


def _contamination_fields(hits: Column) -> Column:
    num_hit_words = F.aggregate(
        hits["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return F.struct(
        hits["n_words"].alias("n_words"),
        num_hit_words.alias("n_hit"),
        hits["spans"].alias("hit_spans"),
        hits["items"].alias("item_ids"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )


def _split_words(text: bytes) -> Words:
    return tuple(text.translate(_WORD_BYTES).split())

"""Equi-joins for large tables with potentially skewed join keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.literals import map_lookup

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SLICE = 25_000
SAMPLE_FRACTION = 0.002
MAX_SALT_BUCKETS = 8_192
# Any key beyond this limit has less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 5_000
# Broadcast row limit, assuming narrow rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 4


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    lookup_count: int | None = None,
) -> DataFrame:
    """Return `df.join(lookup, keys, how)`, salting the hot keys of `df` to mitigate skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregated `lookup` does not. Instead, hot keys are detected by sampling `df`, their
    rows are salted into buckets, and only their `lookup` rows are replicated, once per bucket.
    Sampling affects the partitioning, never the result.

    Args:
        df: The skewed side. It is read twice, so pass a scan or a checkpoint.
        lookup: The side with few rows per key. It may have any number of keys.
        keys: The join key columns.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        row_count: Row count of `df`, if known. Sampling is skipped if it fits in one bucket.
        lookup_count: Approximate row count of a selective `lookup`. If set, an inner or semi join
            applies `bloom_prefilter` to `df` before the shuffle, and `lookup` is read twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"Repeating lookup rows would change the result of a {how} join."
        )
    key_hash = _join_key_hash(keys, df, lookup)
    fits_one_bucket = row_count is not None and row_count <= ROWS_PER_SLICE
    hot_keys = {} if fits_one_bucket else _hot_key_salt_counts(df, key_hash)
    if lookup_count is not None and how in ("inner", "left_semi"):
        df = bloom_prefilter(df, lookup, keys, lookup_count)
    if not hot_keys:
        return df.join(lookup, list(keys), how)

    num_salts = F.when(
        key_hash.isin(*hot_keys), map_lookup(hot_keys, key_hash, "int")
    ).otherwise(1)
    # Unlike a random salt, row content and partition ID are stable across task retries.
    # The partition ID also spreads exact duplicate rows across buckets.
    salt = F.hash(F.spark_partition_id(), "*")
    salted = df.withColumn("_slice", F.pmod(salt, num_salts))
    replicated = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], wanted_count: int
) -> DataFrame:
    """Drop rows of `df` whose key is definitely not in `lookup`, without shuffling `df`.

    False positives remain, so the join is still required. The keys are broadcast as a Bloom filter
    of at most MAX_FILTER_WORDS 64-bit words, with a false positive rate of about 0.5%. The rate
    rises gradually once the filter is over capacity, reaching 20% at 32 million keys.
    """
    return df.join(*_build_bloom_filter(df, lookup, keys, wanted_count), "left_semi")


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Left join a large `df` to a narrow `lookup` table that matches few of its rows.

    Rows rejected by the Bloom filter (see `bloom_prefilter`) bypass the shuffle, and the rest use
    a shuffle hash join to avoid a sort. Both sides are read twice.
    """
    bloom_filter, might_match = _build_bloom_filter(df, lookup, keys, lookup_count)
    candidates = df.join(bloom_filter, might_match, "left_semi")
    joined = candidates.join(lookup.hint("shuffle_hash"), list(keys), "left")
    # Catalyst rewrites a left join to an empty relation as a projection of null columns.
    unmatched = df.join(bloom_filter, might_match, "left_anti").join(
        lookup.limit(0), list(keys), "left"
    )
    return joined.union(unmatched)


def _build_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], wanted_count: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the `lookup` keys and the join condition to probe it."""
    key_hash = _join_key_hash(keys, df, lookup)
    word_index = F.pmod(
        key_hash, F.lit(min(MAX_FILTER_WORDS, wanted_count // _KEYS_PER_WORD + 1))
    )
    positions = (
        F.shiftrightunsigned(key_hash, shift) % 64 for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_match = (word_index == words["_word"]) & (
        F.bitwise_not(words["_bits"]).bitwiseAND(mask) == 0
    )
    return F.broadcast(words), might_match


def _join_key_hash(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    """Hash the join keys. Types must match, as equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise ValueError(
            f"The join keys {mismatched} must have the same type on both sides."
        )
    return F.xxhash64(*keys)


def _hot_key_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, most frequent key first."""
    samples_per_bucket = ROWS_PER_SLICE * SAMPLE_FRACTION
    (hot_keys,) = (
        df.sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .agg(F.collect_list(F.struct("fingerprint", "count")))
        .first()
    )
    return {
        key: min(MAX_SALT_BUCKETS, math.ceil(count / samples_per_bucket))
        for key, count in hot_keys
    }

"""Tests for joins, sorts and repartitioning on skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from skillboard.operators import joins
from skillboard.operators.joins import bloom_prefilter, skew_join, sparse_left_join
from skillboard.operators.partitioning import (
    salted_sort,
    repartition_small_scan,
    spread_selection,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_largest_task_share, get_physical_plan


@pytest.fixture
def rows(spark):
    """Return skewed rows: half are exact duplicates with key 0, and a tenth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id)
    return spark.range(0, 1_000, numPartitions=20).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    entries = [(key, "first") for key in (None, *range(900))]
    return make_df(spark, [*entries, (0, "second")], "key long, value string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, as_if_large, how):
    assert_same_rows(
        skew_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_with_lookup_count_matches_plain_join(rows, lookup, as_if_large, how):
    small_lookup_df = lookup.filter("key < 30 OR key IS NULL")
    joined_df = skew_join(
        rows, small_lookup_df, ["key"], how, lookup_count=small_lookup_df.count()
    )
    assert_same_rows(joined_df, rows.join(small_lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_tasks(rows, lookup, as_if_large):
    assert get_largest_task_share(rows.join(lookup, "key")) > 0.5
    assert get_largest_task_share(skew_join(rows, lookup, ["key"])) < 1 / 3


def test_skew_join_rejects_full_join_and_mismatched_key_types(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew_join(rows, lookup, ["key"], "full")
    with pytest.raises(ValueError, match="same type"):
        skew_join(rows, lookup.withColumn("key", F.col("key").cast("int")), ["key"])


def test_bloom_prefilter_keeps_matching_keys(spark, rows):
    keys_df = make_df(spark, [(3,), (5,), (4,)], "key long")
    assert_same_rows(
        bloom_prefilter(rows, keys_df, ["key"], wanted_count=3), [(3,), (5,)]
    )


@pytest.mark.parametrize(
    ("keys_per_word", "most_let_through"), [(4, 0.01), (8, 0.05), (16, 0.2)]
)
def test_bloom_prefilter_degrades_gracefully_past_size_limit(
    spark, monkeypatch, keys_per_word, most_let_through
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1_000)
    key_count = 1_000 * keys_per_word
    filtered_df = bloom_prefilter(
        spark.range(key_count + 100_000), spark.range(key_count), ["id"], key_count
    )
    assert filtered_df.filter(F.col("id") < key_count).count() == key_count
    assert filtered_df.count() - key_count < most_let_through * 100_000


def test_sparse_left_join_shuffles_only_candidate_rows(rows, lookup, as_if_large):
    small_lookup_df = lookup.filter("key < 30 OR key IS NULL")
    joined_df = sparse_left_join(
        rows, small_lookup_df, ["key"], small_lookup_df.count()
    )
    assert len(re.findall(r"Join .*LeftOuter", get_physical_plan(joined_df))) == 1
    assert_same_rows(joined_df, rows.join(small_lookup_df, "key", "left"))


def test_salted_sort_distributes_hot_key_across_tasks(rows, as_if_large):
    non_null_df = rows.dropna()
    assert salted_sort(non_null_df, "key").collect() == sorted(non_null_df.collect())
    assert get_largest_task_share(salted_sort(non_null_df, "key")) < 1 / 3


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(0, 100, numPartitions=cores + 1))
    )


def test_rows_selected_from_one_partition_are_redistributed(spark):
    selected_df = spread_selection(
        spark.range(0, 2_000, numPartitions=20).filter("id < 100")
    )
    assert_same_rows(selected_df, spark.range(100))
    assert get_largest_task_share(selected_df) < 0.1

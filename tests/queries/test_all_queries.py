"""Tests that every query handles empty tables and produces scalable physical plans."""

import pytest
from pyspark.sql import functions as F
from skillboard.queries.catalog import QUERIES
from skillboard.sources.scratch import checkpoint
from tests.support.spark import assert_scalable, get_physical_plan


@pytest.mark.parametrize("name", QUERIES)
def test_query_is_scalable_and_returns_no_rows_for_empty_tables(
    spark, empty_dir, stored_plans, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert_scalable(*stored_plans, get_physical_plan(result_df))
    assert result_df.collect() == []


@pytest.mark.parametrize("groups", ["", "PARTITION BY _group"])
def test_scalability_check_rejects_single_partition_window(spark, groups):
    df = checkpoint(spark.range(99).withColumn("_group", F.lit(0)))
    with pytest.raises(AssertionError, match="a window over"):
        assert_scalable(
            get_physical_plan(df.selectExpr(f"rank() OVER ({groups} ORDER BY id)"))
        )

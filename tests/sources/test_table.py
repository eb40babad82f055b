"""Tests for versioned and date-partitioned tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skillboard.schemas import LONG, TEXT, schema
from skillboard.sources.table import (
    SchemaMismatchError,
    DatePartitionedTable,
    LoadSlice,
    VersionedTable,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df

TABLE_SCHEMA = schema(day=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "a table"), TABLE_SCHEMA, ["day"])
    table.append(make_df(spark, [("007", 1)], TABLE_SCHEMA), "first")
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path / "new"), TABLE_SCHEMA, ["day"]).read()
    assert (df.schema, df.count()) == (TABLE_SCHEMA, 0)


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    table.append(make_df(spark, [(1, "007"), (2, "008")], "value long, day string"))
    assert_same_rows(table.read(), [("007", 1), ("007", 1), ("008", 2)])


def test_partitions_are_listed_from_metadata(spark, table):
    table.append(make_df(spark, [("008", 2), ("007", 3)], TABLE_SCHEMA), "second")
    assert table.partitions() == ["007", "008"]
    assert table.partitions(without=["second"]) == ["007"]


def test_named_load_is_idempotent(spark, table):
    reopened_table = VersionedTable(spark, table.path, TABLE_SCHEMA, ["day"])
    reopened_table.append(make_df(spark, [("009", 9)], TABLE_SCHEMA), "first")
    assert_same_rows(reopened_table.read_with_load(), [("007", 1, "first")])


def test_replace_can_read_own_table_and_preserves_snapshot_isolation(table):
    original_df = table.read()
    for _ in range(2):
        table.replace(table.read().withColumn("value", F.col("value") + 1), "increment")
    assert_same_rows(table.read(), [("007", 2)])
    assert_same_rows(original_df, [("007", 1)])


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    df = spark.range(0, 100, numPartitions=4).select(F.lit("008").alias("day"), "id")
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error(F.lit("lost disk"))
    )
    with pytest.raises(PySparkException, match="lost disk"):
        write(table, df.select("day", failing_expr.alias("value")), "second")
    assert table.loads() == ["first"]
    assert_same_rows(table.read(), [("007", 1)])


@pytest.mark.parametrize(
    "columns",
    ["day string", "day string, value int", "day string, value long, more long"],
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(SchemaMismatchError):
        table.append(make_df(spark, [], columns))


def test_append_rejects_path_traversal_in_load_name(table):
    with pytest.raises(ValueError, match="load name"):
        table.append(table.read(), "../elsewhere")


def test_replace_dates_overwrites_only_given_partitions(spark, tmp_path):
    date_table = DatePartitionedTable(
        spark, str(tmp_path / "dated"), TABLE_SCHEMA, "day"
    )
    assert date_table.read().isEmpty()
    date_table.replace_dates(
        make_df(spark, [("a", 1), ("b", 2), ("b", 3)], TABLE_SCHEMA)
    )
    date_table.replace_dates(make_df(spark, [("b", 4)], TABLE_SCHEMA))
    assert_same_rows(date_table.read(), [("a", 1), ("b", 4)])
    date_table.replace_dates(
        make_df(spark, [], TABLE_SCHEMA),
        covered=make_df(spark, [("a", 0)], TABLE_SCHEMA),
    )
    assert_same_rows(date_table.read(), [("b", 4)])


def test_load_replaces_slices_and_rewrite_preserves_lineage(spark, table):
    def assert_table_contents(*expected: tuple) -> None:
        assert_same_rows(table.read(), expected)
        assert_same_rows(spark.sql(query), expected)

    query = table.as_sql()
    table.replace(make_df(spark, [("7", 1)], TABLE_SCHEMA), "earlier")
    table.append(
        make_df(spark, [("8", 2), ("9", 3)], TABLE_SCHEMA),
        "second",
        table.slices(),
        ["a"],
    )
    table.append(
        make_df(spark, [("8", 4)], TABLE_SCHEMA),
        "third",
        [LoadSlice("second", "8")],
        ["b"],
    )
    assert table.slices() == [("second", "9"), ("third", "8")]
    assert_table_contents(("9", 3), ("8", 4))
    table.rewrite(table.read_with_load().filter("value = 4"))
    assert (table.loads(), table.sources()) == (
        ["earlier", "second", "third"],
        {"a", "b"},
    )
    assert_table_contents(("8", 4))
    table.replace(make_df(spark, [], TABLE_SCHEMA))
    assert_table_contents()


def test_retention_expires_only_versions_written_by_same_instance(spark, table):
    table.replace(table.read())
    table_with_retention = VersionedTable(
        spark, table.path, TABLE_SCHEMA, ["day"], keep_versions=2
    )
    for _ in range(3):
        table_with_retention.replace(table_with_retention.read())
    retained_versions = [
        version
        for version in range(5)
        if Path(table.path, f"version={version}").exists()
    ]
    assert retained_versions == [0, 1, 3, 4]

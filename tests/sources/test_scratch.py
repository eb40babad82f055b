"""Tests for checkpointing and materializing intermediate results."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from skillboard.sources.scratch import (
    checkpoint_with_count,
    save,
    materialize_partitioned,
    resolve_checkpoint_dir,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_physical_plan


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoint_dir_is_read_from_spark_config():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert resolve_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(make_mock_session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(resolve_checkpoint_dir(make_mock_session("local[2]", None))).is_dir()


def test_checkpoint_is_written_to_checkpoint_dir(spark):
    resolve_checkpoint_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    checkpointed_df, row_count = checkpoint_with_count(spark.range(10))
    assert row_count == checkpointed_df.count() == 10
    assert set(checkpoint_dir.iterdir()) - paths_before


@pytest.mark.parametrize("row_count", [0, 10])
def test_saved_table_is_read_from_checkpoint_dir(spark, row_count):
    conf_before = spark.conf.getAll
    saved_df = save(spark.range(row_count).distinct(), "numbers")
    assert saved_df.count() == row_count
    checkpoint_dir = resolve_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in saved_df.inputFiles())
    assert conf_before.items() <= spark.conf.getAll.items()


@pytest.mark.parametrize("rows", [[("007", 1), ("20250301", 2), (None, 3)], []])
def test_materialize_partitioned_preserves_rows_and_schema(spark, rows):
    saved_df = materialize_partitioned(
        make_df(spark, rows, "day string, kills long"), "day", "test"
    )
    assert saved_df.dtypes == [("day", "string"), ("kills", "bigint")]
    assert_same_rows(saved_df, rows)


def test_materialize_partitioned_enables_partition_pruning(spark):
    saved_df = materialize_partitioned(
        make_df(spark, [("1", 1), ("2", 2)], "day string, kills long"), "day", "test"
    )
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ = 2",
        get_physical_plan(saved_df.filter("day = '2'")),
    )

"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names, and make checkpoints go there.

    Without the setting, the application's own checkpoint folder serves. Without that too, a
    session on one machine gets a temporary folder, and a session on a cluster is refused.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or existing_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skillboard-")
    if existing_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{resolve_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def save(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet under the checkpoint directory and read it back.

    Prefer this to `checkpoint` for large results: the output is compressed, reads support column
    pruning, and Spark cleans up the upstream shuffle files as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_column: str, prefix: str
) -> DataFrame:
    """Materialize `df` as Parquet partitioned by `partition_column` to enable partition pruning.

    Each value gets a directory, so use a low-cardinality column. Empty strings in that column are
    read back as null.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.partitionBy(partition_column).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it can be reused without recomputation."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, row_count=F.count("*"))
    return checkpointed_df, metrics["row_count"]

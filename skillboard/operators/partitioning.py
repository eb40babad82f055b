"""Repartitioning and sorting helpers that increase parallelism and avoid skewed tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_small_scan(
    scan: DataFrame, judged_by: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan of few files across all cores before expensive per-row work.

    Parquet row groups are not splittable, so a scan of few files may use only one or two cores.
    Inputs with enough files or splits, including all large ones, are not shuffled. A stream has
    no input files yet, so pass a batch scan of its directory as `judged_by`.
    """
    batch_scan = scan if judged_by is None else judged_by
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if (
        batch_scan.rdd.getNumPartitions() > parallelism
        or len(batch_scan.inputFiles()) >= parallelism
    ):
        return scan
    return scan.repartition(parallelism)


def spread_selection(scan: DataFrame) -> DataFrame:
    """Repartition a filtered scan whose rows are concentrated in a few splits.

    Unlike `repartition_small_scan`, this shuffles regardless of the total number of splits.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(max(parallelism, scan.rdd.getNumPartitions()))


def salted_sort(df: DataFrame, column: str) -> DataFrame:
    """Sort `df` like `orderBy`, salting by partition ID so a hot value can span multiple tasks."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(column, "_origin").drop("_origin")

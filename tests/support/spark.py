"""Helpers for building test DataFrames and inspecting Spark plans and metrics."""

import contextlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Single-partition windows are allowed only over the sizes of a ranking's ranges or bands.
_ROW_WINDOW_PATTERN = (
    r"Window (?!.*(?:sum\(_size|before_band|AS updated|sum\(_w|max\(_w))"
)
_FORBIDDEN_PLAN_OPERATORS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python code for single rows": r"BatchEvalPython",
    "a window over all rows in one task": rf"{_ROW_WINDOW_PATTERN}.*\n.*Sort .*\n.*Exchange SinglePart",
    "a window over a constant": rf"{_ROW_WINDOW_PATTERN}.*\], \[(?:_group#)?\d+\]",
}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or mappings; columns missing from a mapping are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid Python worker overhead."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    dtype="string",
) -> dict:
    """Apply `column_fn` to `values` and return a mapping from each input to its result."""
    # The shuffle makes the expression run through codegen, as it does on real input.
    df = make_df(spark, [(value,) for value in values], f"value {dtype}").repartition(2)
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. Unlike capturing `explain` output, this is thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def assert_scalable(*plans: str) -> None:
    """Assert that no plan contains an operator that prevents horizontal scaling."""
    for plan in plans:
        for description, pattern in _FORBIDDEN_PLAN_OPERATORS.items():
            assert not re.search(pattern, plan), f"The plan has {description}:\n{plan}"


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

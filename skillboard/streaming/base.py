"""Base classes for resumable streaming jobs, and an upsert sink that keeps one row per key."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skillboard.jobs.warehouse import Warehouse
from skillboard.operators.grouping import max_row_per_key
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.schemas import LONG, schema
from skillboard.sources.inputs import InputTable
from skillboard.sources.table import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in a warehouse.

    On restart, Spark replays the unfinished micro-batch. Each write is a load named after the
    batch, so writes that were already committed are skipped.

    Attributes:
        name: The name of the job's table and checkpoint directory.
        source: The input table to stream files from.
        has_large_rows: Whether each row is a whole page or file, making even small batches costly.
    """

    name: str
    source: ClassVar[InputTable]
    has_large_rows: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def load_name(self, batch_id: int) -> str:
        """Return the load name that a micro-batch uses in each table."""
        return f"{self.name}-{batch_id}"

    def start(
        self,
        data_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process files added since the last run; keep running if `interval` ('1 minute') is set."""
        spark = self.warehouse.spark
        stream_df = self.source.stream(spark, data_dir, files_per_batch)
        if self.has_large_rows:
            stream_df = repartition_small_scan(
                stream_df, judged_by=self.source.read(spark, data_dir)
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/_streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()


class UpsertSink:
    """A merge-on-read sink that returns the maximum row ever written for each key.

    Rows are compared by their non-key columns, in schema order. A micro-batch appends only its own
    rows, so its cost doesn't grow with the table. After `max_loads` loads, the table is compacted
    to remove superseded rows.
    """

    def __init__(self, table: VersionedTable, key: Sequence[str], max_loads: int = 20):
        self.table = table
        self._key = list(key)
        self._max_loads = max_loads

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert `df`, which must have one row per key, unless the load already exists."""
        if len(self.table.loads()) < self._max_loads:
            self.table.append(df, load_name)
        else:
            self.table.replace(
                self._winners(self.table.read().unionByName(df)), load_name
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.table.read()
        return self._winners(df) if len(self.table.loads()) > 1 else df

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._key]
        return max_row_per_key(df, self._key, value_columns).select(*df.columns)


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts updated groups into a table named after the job.

    Spark partially aggregates before the shuffle and keeps one small state row per group.
    """

    key: ClassVar[StructType]
    figures: ClassVar[StructType]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        table_schema = schema(self.key, schema(batch_no=LONG), self.figures)
        self.sink = UpsertSink(warehouse.table(self.name, table_schema), self.key.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = self.load_name(batch_id)
        if self.sink.table.has_load(load_name):
            # Spark commits a micro-batch's state only after all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.sink.upsert(
                batch_df.withColumn("batch_no", F.lit(batch_id).cast(LONG)), load_name
            )

    def result(self) -> DataFrame:
        return self.sink.read().drop("batch_no")

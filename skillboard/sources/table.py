"""Parquet tables with declared schemas and idempotent writes."""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillboard.schemas import TEXT, schema
from skillboard.sources.folder import HadoopDirectory

_LOAD_METADATA_PATH = "_note/note.json"
_LOAD_METADATA_SCHEMA = "version int, replaces array<string>"
# An empty load in a reserved version, so that SQL can infer the schema of an empty table.
_SCHEMA_LOAD_PATH = "version=-1/load=columns"
_PARQUET_OPTIONS = {
    # Dictionary encoding is slow for running totals, and light compression saves as much space.
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Row groups aren't splittable. Small ones keep reads parallel when a month has few files.
    "parquet.block.size": str(16 << 20),
}


class SchemaMismatchError(ValueError):
    """Raised when a batch does not match the table's declared schema."""


class LoadSlice(NamedTuple):
    """The rows of a load that share a value, usually a date, in the table's `slice_by` column."""

    load: str
    value: str

    def __str__(self) -> str:
        return f"{self.load}/{self.value}"


class VersionedTable:
    """A Parquet table laid out as `version=<n>/load=<name>/`, created if it does not exist.

    Each load is written to a hidden staging directory and committed with a single rename, so
    writes are atomic even if the job fails, and readers never see partial data. A load whose name
    already exists is skipped, which makes retries idempotent. Each load's metadata file records
    its sources and the slices of earlier loads that it replaces.

    The latest version holds the current data. Older ones are retained only for in-flight readers.
    Plain appends may run concurrently with each other, but not with a write that replaces rows.
    The file system must support atomic directory renames.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        table_schema: The declared schema.
        partition_by: The partition columns within each load.
        slice_by: The column that defines slices. Defaults to the first partition column.
        keep_versions: If set, how many of the versions written by this instance to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
        slice_by: str | None = None,
        keep_versions: int | None = None,
    ):
        self.path = path
        self.schema = table_schema
        self._spark = spark
        self._partition_by = list(partition_by)
        self._slice_by = slice_by or next(iter(partition_by), None)
        self._keep_versions = keep_versions
        self._notes: dict[str, dict] = {}
        self._folder = HadoopDirectory(spark, path)
        if not self._folder.has(f"{_SCHEMA_LOAD_PATH}/{_LOAD_METADATA_PATH}"):
            self._declare()

    def read(self) -> DataFrame:
        """Return the table's current rows with the declared schema."""
        return self.read_with_load().drop("load")

    def read_with_load(self) -> DataFrame:
        """Like `read`, with a trailing `load` column that holds each row's load name."""
        read_schema = schema(self.schema, load=TEXT)
        version = self.version()
        metadata = self._notes_by_load(version) if self._slice_by else {}
        df = (
            self._spark.read.schema(read_schema)
            .parquet(f"{self.path}/version={version}")
            .to(read_schema)
        )
        if self._slice_by:
            # Exclude concurrently committed loads, whose metadata has not been read.
            df = df.where(
                F.col("load").isin(*metadata)
                & ~self.is_in(_get_replaced_paths(metadata.values()))
            )
        return df

    def read_slices(self, slices: Collection[LoadSlice]) -> DataFrame:
        """Return the rows in the given slices."""
        return self.read_with_load().where(self.is_in(slices)).drop("load")

    def is_in(self, slices: Collection[LoadSlice | str]) -> Column:
        """Return a predicate that matches the `read_with_load` rows in the given slices."""
        return (
            F.expr(self._slice_name).isin(*map(str, slices)) if slices else F.lit(False)
        )

    def as_sql(self) -> str:
        """Return a SQL query that reads the table's latest contents at execution time.

        SQL infers partition column types, so partition values must not have leading zeros.
        """
        path = self.path.replace("`", "``")
        metadata = f"""(SELECT inline(array(from_json(value, '{_LOAD_METADATA_SCHEMA}')))
            FROM text.`{path}/version=*/load=*/{_LOAD_METADATA_PATH}`)"""
        is_latest = f"version = (SELECT max(version) FROM {metadata})"
        replaced = f"(SELECT flatten(collect_list(replaces)) FROM {metadata} WHERE {is_latest})"
        is_active = (
            f"NOT array_contains({replaced}, {self._slice_name})"
            if self._slice_by
            else "true"
        )
        columns = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}"
            for f in self.schema
        )
        return f"SELECT {', '.join(columns)} FROM parquet.`{path}` WHERE {is_latest} AND {is_active}"

    def version(self) -> int:
        """Return the current version number, which increments on each full overwrite."""
        return max(map(int, self._folder.partition_values("version")))

    def loads(self) -> list[str]:
        """Return the names of the loads in the current version."""
        return self._folder.partition_values(f"version={self.version()}/load")

    def has_load(self, name: str) -> bool:
        """Return whether the load exists in the current version."""
        return self._folder.has(f"version={self.version()}/load={name}")

    def sources(self) -> set[str]:
        """Return the sources recorded in the metadata of the current loads."""
        metadata = self._notes_by_load(self.version()).values()
        return {source for entry in metadata for source in entry.get("sources", ())}

    def slices(self) -> list[LoadSlice]:
        """List the non-empty slices from directory names; `slice_by` must be a partition column."""
        version = self.version()
        metadata = self._notes_by_load(version)
        replaced = _get_replaced_paths(metadata.values())
        partition_values = self._folder.partition_values
        all_slices = (
            LoadSlice(load, value)
            for load in metadata
            for value in partition_values(
                f"version={version}/load={load}/{self._slice_by}"
            )
        )
        return [
            load_slice for load_slice in all_slices if str(load_slice) not in replaced
        ]

    def slices_of(self, df: DataFrame) -> list[LoadSlice]:
        """Return the slices that contain the given `read_with_load` rows."""
        slices_df = df.select("load", F.col(self._slice_by).cast(TEXT)).distinct()
        return sorted(LoadSlice(*row) for row in slices_df.collect())

    def partitions(self, without: Collection[str] = ()) -> list[str]:
        """Return the sorted partition values, excluding the loads in `without`."""
        return sorted({value for load, value in self.slices() if load not in without})

    def append(
        self,
        df: DataFrame,
        name: str | None = None,
        replaces: Iterable[LoadSlice] = (),
        sources: Iterable[LoadSlice | str] = (),
    ) -> None:
        """Append `df`, superseding the slices in `replaces`. Named loads are idempotent."""
        name = _validate_load_name(name)
        if not self.has_load(name):
            staging_path = _new_staging_path()
            version = self.version()
            self._write(df, staging_path)
            self._write_note(staging_path, version, replaces, sources)
            self._folder.rename(staging_path, f"version={version}/load={name}")

    def replace(self, df: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with `df`, which may read from it. Named loads are idempotent."""
        name = _validate_load_name(name)
        if not self.has_load(name):
            staging_path = _new_staging_path()
            version = self.version() + 1
            self._write(df, f"{staging_path}/load={name}")
            self._write_note(f"{staging_path}/load={name}", version)
            self._publish(staging_path, version)

    def rewrite(self, df: DataFrame) -> None:
        """Like `replace`, but preserve load names and sources. `df` must have a `load` column."""
        staging_path = _new_staging_path()
        version = self.version() + 1
        validated_df = _enforce_schema(df, schema(self.schema, load=TEXT))
        writer = validated_df.write.partitionBy("load", *self._partition_by)
        writer.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/{staging_path}")
        for load, metadata in self._notes_by_load(version - 1).items():
            self._write_note(
                f"{staging_path}/load={load}",
                version,
                sources=metadata.get("sources", ()),
            )
        self._publish(staging_path, version)

    @property
    def _slice_name(self) -> str:
        return f"concat_ws('/', load, string({self._slice_by}))"

    def _declare(self) -> None:
        file_schema = StructType(
            [f for f in self.schema if f.name not in self._partition_by]
        )
        pq.write_table(
            to_arrow_schema(file_schema).empty_table(),
            buffer := pa.BufferOutputStream(),
        )
        partition = "".join(f"{column}=0/" for column in self._partition_by)
        self._folder.create("version=0")
        self._folder.write(
            f"{_SCHEMA_LOAD_PATH}/{partition}empty.parquet", bytes(buffer.getvalue())
        )
        self._write_note(_SCHEMA_LOAD_PATH, -1)

    def _write(self, df: DataFrame, subdir: str) -> None:
        writer = _enforce_schema(df, self.schema).write.partitionBy(self._partition_by)
        writer.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/{subdir}")

    def _publish(self, staging_path: str, version: int) -> None:
        self._folder.rename(staging_path, f"version={version}")
        if self._keep_versions:
            self._folder.remove_own(f"version={version - self._keep_versions}")

    def _write_note(
        self,
        load_path: str,
        version: int,
        replaces: Iterable = (),
        sources: Iterable = (),
    ) -> None:
        lineage = {
            "replaces": sorted(map(str, replaces)),
            "sources": sorted(map(str, sources)),
        }
        self._folder.write(
            f"{load_path}/{_LOAD_METADATA_PATH}",
            json.dumps({"version": version, **lineage}).encode(),
        )

    def _notes_by_load(self, version: int) -> dict[str, dict]:
        """Return metadata by load name. Committed metadata is immutable, so it is cached."""
        directory = self._folder
        loads = directory.partition_values(f"version={version}/load")
        paths = {
            load: f"version={version}/load={load}/{_LOAD_METADATA_PATH}"
            for load in loads
        }
        for path in set(paths.values()) - set(self._notes):
            self._notes[path] = (
                json.loads(directory.read(path)) if directory.has(path) else {}
            )
        return {load: self._notes[path] for load, path in paths.items()}


class DatePartitionedTable:
    """A date-partitioned Parquet table for results that can be recomputed."""

    def __init__(
        self, spark: SparkSession, path: str, table_schema: StructType, date_column: str
    ):
        self.path = path
        self.schema = table_schema
        self._spark = spark
        self._date_column = date_column
        HadoopDirectory(spark, path).create(".")

    def read(self) -> DataFrame:
        """Return the rows of all date partitions with the declared schema."""
        df = self._spark.read.schema(self.schema).parquet(self.path).to(self.schema)
        return df.dropna("all", subset=df.drop(self._date_column).columns)

    def replace_dates(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Overwrite only the date partitions present in `df` or `covered`."""
        df = _enforce_schema(df, self.schema)
        if covered is not None:
            # Dynamic overwrite skips dates with no rows, so add placeholder rows that `read` drops.
            placeholders = covered.select(self._date_column).distinct()
            df = df.unionByName(placeholders, allowMissingColumns=True)
        (
            df
            # Rebalance to write few files per date while splitting dates too large for one task.
            .hint("rebalance", self._date_column)
            .write.partitionBy(self._date_column)
            .option("partitionOverwriteMode", "DYNAMIC")
            .parquet(self.path, mode="overwrite")
        )


def _enforce_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Reorder columns to match the schema, raising if any names or types differ."""
    expected = [(field.name, field.dataType.simpleString()) for field in table_schema]
    if sorted(df.dtypes) != sorted(expected):
        missing = [column for column in expected if column not in df.dtypes]
        unexpected = [column for column in df.dtypes if column not in expected]
        raise SchemaMismatchError(
            f"The batch lacks {missing}, and has the undeclared {unexpected}"
        )
    return df.to(table_schema)


def _get_replaced_paths(metadata: Iterable[dict]) -> set[str]:
    return {
        slice_path for entry in metadata for slice_path in entry.get("replaces", ())
    }


def _validate_load_name(name: str | None) -> str:
    if name is None:
        return f"load-{uuid.uuid4().hex}"
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(f"A load name has only letters, digits, '_' and '-': {name!r}")
    return name


def _new_staging_path() -> str:
    return f"_staging/{uuid.uuid4().hex}"

"""Tables that the jobs maintain under a single output directory."""

import re
import uuid
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillboard import schemas
from skillboard.jobs.parallel import run_concurrently
from skillboard.plans.snapshots import with_period
from skillboard.sources.backup import read_backup
from skillboard.sources.folder import HadoopDirectory
from skillboard.sources.inputs import CUR_PLAYERS, RAW_PLAYERS
from skillboard.sources.scratch import new_scratch_path
from skillboard.sources.table import DatePartitionedTable, VersionedTable

# ID of the load that seeds a table from the input directory.
INITIAL_LOAD = "opening"
# ID prefix of raw loads that supersede a date's earlier rows.
CORRECTION_LOAD = "correction"
# Size limit for broadcasting the ban list, and the memory overhead per nickname.
MAX_BROADCAST_BAN_BYTES = 64 << 20
_BYTES_PER_BAN = 48


def run_load_id(run_date: date) -> str:
    """Return the load ID that a run uses for each table."""
    return f"run-{run_date}"


def extra_run_load_id(run_date: date) -> str:
    """Return a unique ID for an extra load, which is written even if the run has completed."""
    return f"{run_load_id(run_date)}-{uuid.uuid4().hex}"


def get_run_dates_by_load(table: VersionedTable) -> dict[str, date]:
    """Map the ID of each load written for a run to its run date."""
    matches = (re.match(r"run-(\d{4}-\d\d-\d\d)", load) for load in table.loads())
    return {match.string: date.fromisoformat(match[1]) for match in matches if match}


def input_file() -> Column:
    """Return the URI-encoded name of an input row's source file."""
    return F.substring_index("_metadata.file_path", "/", -1)


class Warehouse:
    """An output directory with one subdirectory per table, created on first use.

    `keep_versions` limits how many versions written by this process each table retains, which
    bounds storage for a long-running stream. Versions from other writers are never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.backup_folder = f"{folder}/backup"
        self.keep_versions = keep_versions
        self._ban_sizes: dict[tuple, int] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Return an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        slice_by: str | None = None,
    ) -> VersionedTable:
        """Open or create a table in this warehouse."""
        path = f"{self.folder}/{name}"
        return VersionedTable(
            self.spark, path, schema, partition_by, slice_by, self.keep_versions
        )

    def dated_table(
        self, name: str, schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        """Open or create a table whose date partitions are overwritten individually."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, date_column
        )

    @cached_property
    def raw(self) -> VersionedTable:
        """All daily ranking rows, stored as strings."""
        return self.table("raw", schemas.RAW, ["fecha_proceso"])

    @cached_property
    def curated(self) -> VersionedTable:
        """The typed log of new or changed snapshots."""
        return self.table(
            "curated", schemas.CURATED_BY_MONTH, ["periodo"], "fecha_proceso"
        )

    @cached_property
    def curated_with_copies(self) -> VersionedTable:
        """The curated table plus `copies`, the number of rows deduplicated into each row."""
        schema = schemas.schema(schemas.CURATED_BY_MONTH, copies=schemas.LONG)
        return self.table("curated", schema, ["periodo"], "fecha_proceso")

    @cached_property
    def banned(self) -> VersionedTable:
        """The nicknames that all jobs exclude."""
        return self.table("banned", schemas.schema(nickname=schemas.TEXT))

    @cached_property
    def final(self) -> VersionedTable:
        """The published ranking with hours and history."""
        return self.table("final", schemas.FINAL)

    @cached_property
    def leaderboard_history(self) -> DatePartitionedTable:
        """Snapshots of the leaderboard after each past run."""
        return self.dated_table(
            "leaderboard_history", schemas.REPLAYED_BOARDS, "board_date"
        )

    @cached_property
    def player_state(self) -> VersionedTable:
        """The latest snapshot for each player."""
        return self.table("player_state", schemas.CURATED)

    @cached_property
    def page_problems(self) -> DatePartitionedTable:
        """Pages required by a run that had no usable fetch."""
        return self.dated_table("page_problems", schemas.PAGE_PROBLEMS, "run_date")

    @cached_property
    def short_rows(self) -> DatePartitionedTable:
        """Ranking table rows quarantined for having too few cells."""
        return self.dated_table("short_rows", schemas.SHORT_ROWS, "run_date")

    @cached_property
    def bad_lines(self) -> VersionedTable:
        """Lines of backup files that could not be loaded."""
        return self.table("bad_lines", schemas.BAD_LINES)

    @cached_property
    def raw_clean(self) -> VersionedTable:
        """Raw rows in which every field passed the latest validation."""
        return self.table("raw_clean", schemas.RAW)

    @cached_property
    def raw_quarantine(self) -> VersionedTable:
        """Raw rows in which at least one field failed the latest validation."""
        return self.table("raw_quarantine", schemas.RAW)

    def seed(self, data_dir: str) -> None:
        """Seed the raw and curated tables from the input directory, unless already seeded."""
        tasks = (
            partial(seed_fn, data_dir) for seed_fn in (self.seed_raw, self.seed_curated)
        )
        run_concurrently(self.spark, *tasks)

    def seed_raw(self, data_dir: str) -> None:
        """Load the input directory's raw rows, if any. This is idempotent."""
        if not self.raw.has_load(INITIAL_LOAD) and RAW_PLAYERS.exists(
            self.spark, data_dir
        ):
            df = RAW_PLAYERS.read(self.spark, data_dir)
            files = {path.rpartition("/")[2] for path in df.inputFiles()}
            self.take_raw_files(
                df.withColumn("file", input_file()), files, INITIAL_LOAD
            )

    def seed_curated(self, data_dir: str) -> None:
        """Load the input directory's curated rows, if any. This is idempotent."""
        if not self.curated.has_load(INITIAL_LOAD) and CUR_PLAYERS.exists(
            self.spark, data_dir
        ):
            df = self.without_banned(CUR_PLAYERS.read(self.spark, data_dir), "nickname")
            self.curated.append(with_period(df), INITIAL_LOAD)

    def take_raw_files(self, df: DataFrame, files: set[str], load: str) -> None:
        """Append raw input rows, skipping those whose `file` has already been ingested."""
        ingested = files & self.raw.sources()
        new_df = df.filter(~F.col("file").isin(*ingested)).drop("file")
        self.raw.append(
            self.without_banned(new_df, "cs_nick"), load, sources=files - ingested
        )

    def append_raw(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows to the raw table once per `load`, excluding banned players."""
        self.raw.append(self.without_banned(df, "cs_nick"), load)

    def without_banned(self, df: DataFrame, nickname: str) -> DataFrame:
        """Drop rows where the column named by `nickname` matches the ban list."""
        has_ban_list = HadoopDirectory(self.spark, self.folder).has("banned")
        return self._join_bans(df, nickname, "left_anti") if has_ban_list else df

    def only_banned(self, df: DataFrame, nickname: str) -> DataFrame:
        """Keep rows where the column named by `nickname` matches the ban list."""
        return self._join_bans(df, nickname, "left_semi")

    def has_backup(self) -> bool:
        """Return whether a daily run has written a backup to this warehouse."""
        return HadoopDirectory(self.spark, self.backup_folder).has(".")

    def added_snapshots(self) -> DataFrame:
        """Return the curated rows written by jobs, excluding the initial load."""
        return (
            self.curated.read_with_load()
            .filter(F.col("load") != INITIAL_LOAD)
            .drop("load")
        )

    def entries(self) -> DataFrame:
        """Union the four stores' rows as `store`, `snapshot_date`, `nickname` and `position`."""
        raw_columns = ("fecha_proceso", "cs_nick", "list_position")
        stores = {
            "backup": read_backup(self.spark, self.backup_folder).select(*raw_columns),
            "raw": self.raw.read().select(*raw_columns),
            "curated": self.curated.read().select(
                "fecha_proceso", "nickname", "list_position"
            ),
            "final": self.final.read().select(
                "fecha_actualizacion", "nombre_jugador", "position"
            ),
        }
        entries = (
            df.select(
                F.lit(store).alias("store"),
                df[0].cast("long").alias("snapshot_date"),
                df[1].alias("nickname"),
                df[2].try_cast("long").alias("position"),
            )
            for store, df in stores.items()
        )
        return reduce(DataFrame.union, entries)

    def inventory(self) -> DataFrame:
        """Count rows and distinct nicknames per date in each of the daily run's four stores."""
        # The backup can't distinguish empty nicknames from nulls, so exclude them in every store.
        nickname_count = F.count_distinct(F.nullif("nickname", F.lit("")))
        grouped = self.entries().groupBy("store", "snapshot_date")
        return grouped.agg(
            F.count("*").alias("row_count"), nickname_count.alias("nicknames")
        )

    def _join_bans(self, df: DataFrame, nickname: str, how: str) -> DataFrame:
        # Broadcasting avoids shuffling entire stores, so it pays off even above the session's
        # broadcast threshold. For larger ban lists, adaptive execution handles skewed nicknames.
        bans = self.banned.read().toDF("_ban")
        if self._ban_bytes() <= MAX_BROADCAST_BAN_BYTES:
            bans = F.broadcast(bans)
        return df.join(bans, F.col(nickname) == F.col("_ban"), how)

    def _ban_bytes(self) -> int:
        """Estimate the ban list's in-memory size. The result is cached until the list changes."""
        cache_key = (self.banned.version(), *self.banned.loads())
        if cache_key not in self._ban_sizes:
            size = F.zeroifnull(F.sum(F.octet_length("nickname") + _BYTES_PER_BAN))
            (self._ban_sizes[cache_key],) = self.banned.read().agg(size).first()
        return self._ban_sizes[cache_key]

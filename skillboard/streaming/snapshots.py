"""Streaming jobs for player rows: curation, live leaderboard, average hours and qualification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillboard.functions.metrics import mean_interval_hours, whole_hours
from skillboard.jobs.curate import curate_backlog
from skillboard.jobs.warehouse import Warehouse, input_file
from skillboard.operators.joins import skew_join
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.leaderboard import rank_snapshots
from skillboard.plans.snapshots import (
    filter_month_range,
    filter_named_players,
    with_scores,
)
from skillboard.rules import MIN_HOURS, RankingRun
from skillboard.schemas import CURATED, DOUBLE, INT, LEADERBOARD, LONG, TEXT, schema
from skillboard.sources.inputs import CUR_PLAYERS, RAW_PLAYERS
from skillboard.streaming.base import AggregateJob, StreamJob


class CurateStream(StreamJob):
    """Ingests new raw files into the raw table and curates its backlog.

    Both tables are shared with the batch jobs, so each sees what the other has processed.
    A late-arriving row for an earlier date supersedes its duplicates added for later dates.
    """

    name = "curate"
    source = RAW_PLAYERS

    def start(
        self,
        data_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        self.warehouse.seed_curated(data_dir)
        return super().start(data_dir, interval, files_per_batch)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("file", input_file())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if files := {name for (name,) in batch_df.select("file").distinct().collect()}:
            self.warehouse.take_raw_files(batch_df, files, self.load_name(batch_id))
            curate_backlog(self.warehouse)

    def result(self) -> DataFrame:
        """Return the rows that have been added to the curated table."""
        return self.warehouse.added_snapshots().drop("periodo")


class LeaderboardStream(StreamJob):
    """Republishes a run's leaderboard after each micro-batch of curated rows.

    The state holds only each player's rows for their latest date and their maximum hours in the
    run's month. It is hash-partitioned by nickname into `num_buckets` buckets, a count that must
    never change, and a batch merges only the buckets it affects. A batch with no rows for the
    month writes nothing. Each month runs as a separate stream.
    """

    source = CUR_PLAYERS
    # Compact the state table after this many batches to remove superseded buckets.
    _MAX_LOADS = 20

    def __init__(self, warehouse: Warehouse, run: RankingRun, num_buckets: int = 32):
        super().__init__(warehouse)
        self.run = run
        self.name = f"live_leaderboard_{run.month}"
        state_schema = schema(CURATED, month_hours=LONG, bucket=INT)
        self.latest = warehouse.table(
            f"{self.name}_snapshots", state_schema, ["bucket"]
        )
        self.board = warehouse.table(self.name, LEADERBOARD)
        self._buckets = num_buckets

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_named_players(
            filter_month_range(stream_df, first=self.run.month)
        ).select(
            *CURATED.names,
            F.when(F.col("periodo") == self.run.month, whole_hours()).alias(
                "month_hours"
            ),
            F.pmod(F.xxhash64("nickname"), F.lit(self._buckets))
            .cast(INT)
            .alias("bucket"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = {
            str(bucket) for (bucket,) in batch_df.select("bucket").distinct().collect()
        }
        load_name = self.load_name(batch_id)
        if affected_buckets and not self.latest.has_load(load_name):
            self._merge(batch_df, affected_buckets, load_name)
        if affected_buckets and not self.board.has_load(load_name):
            qualified_df = self.latest.read().filter(
                F.col("month_hours") >= self.run.min_hours
            )
            eligible_df = self.warehouse.without_banned(qualified_df, "nickname")
            self.board.replace(
                rank_snapshots(with_scores(eligible_df, self.run.weights)), load_name
            )

    def result(self) -> DataFrame:
        return self.board.read()

    def _merge(
        self, batch_df: DataFrame, affected_buckets: set[str], load_name: str
    ) -> None:
        if len(self.latest.loads()) >= self._MAX_LOADS:
            self.latest.replace(self.latest.read())
        stale_slices = [s for s in self.latest.slices() if s.value in affected_buckets]
        combined_df = self.latest.read_slices(stale_slices).union(batch_df)
        max_per_player = combined_df.groupBy("nickname").agg(
            F.max("fecha_proceso").alias("fecha_proceso"),
            F.max("month_hours").alias("month_hours"),
        )
        latest_df = skew_join(
            combined_df.drop("month_hours"),
            max_per_player,
            ["nickname", "fecha_proceso"],
        )
        self.latest.append(
            latest_df.hint("rebalance", "bucket"), load_name, replaces=stale_slices
        )


class IntervalHoursStream(AggregateJob):
    """Maintains each player's monthly mean hours between snapshots, using constant-size state."""

    name = "interval_hours"
    source = CUR_PLAYERS
    key = schema(periodo=INT, nickname=TEXT)
    figures = schema(snapshot_count=LONG, last_date=LONG, avg_hours=DOUBLE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_player = filter_named_players(stream_df).groupBy(*self.key.names)
        return by_player.agg(
            F.count("*").alias("snapshot_count"),
            F.max("fecha_proceso").alias("last_date"),
            mean_interval_hours().alias("avg_hours"),
        )


class QualificationStream(AggregateJob):
    """Tracks the first date in each month on which a player's raw rows reach `min_hours`."""

    name = "qualifications"
    source = RAW_PLAYERS
    key = schema(periodo=INT, nickname=TEXT)
    figures = schema(qualified_on=LONG, hours_then=LONG)

    def __init__(self, warehouse: Warehouse, min_hours: int = MIN_HOURS):
        super().__init__(warehouse)
        self.min_hours = min_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        earliest_date_then_max_hours = F.struct(F.negative("fecha_proceso"), "hours")
        return (
            filter_named_players(cast_raw_rows(stream_df))
            .withColumn("hours", whole_hours())
            .filter(F.col("hours") >= self.min_hours)
            .groupBy(*self.key.names)
            .agg(
                F.min("fecha_proceso").alias("qualified_on"),
                F.max_by("hours", earliest_date_then_max_hours).alias("hours_then"),
            )
        )

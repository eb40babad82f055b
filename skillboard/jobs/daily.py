"""Daily pipeline from landed pages to the final table, and backfill after an outage."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from enum import IntEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.jobs import ingest
from skillboard.jobs.curate import (
    curate_backlog,
    curate_batch,
    curate_latest_batch,
    pending_slices,
)
from skillboard.jobs.parallel import run_concurrently
from skillboard.jobs.publish import refresh_final
from skillboard.jobs.warehouse import (
    Warehouse,
    extra_run_load_id,
    get_run_dates_by_load,
    run_load_id,
)
from skillboard.operators.partitioning import spread_selection
from skillboard.plans.listings import find_unmatched_rows
from skillboard.rules import RankingRun
from skillboard.schemas import TIMESTAMP
from skillboard.sources.backup import write_backup
from skillboard.sources.inputs import BACKUP_FILES, BOARD_PAGES
from skillboard.sources.scratch import checkpoint_with_count

logger = logging.getLogger(__name__)


class Stage(IntEnum):
    """Stages of a daily run in execution order, each named after its target table."""

    RAW = auto()
    CURATED = auto()
    FINAL = auto()


@dataclass(frozen=True)
class DailyRun:
    """Processes the pages that landed for the run date `run.as_of` into the final table.

    Each stage ends by committing one load and is skipped if its table shows it has completed. The
    tables are therefore the only progress state: an interrupted run resumes where it stopped, and
    rerunning a completed one is a no-op.

    Attributes:
        warehouse: Output warehouse.
        data_dir: Input directory. Its raw and curated rows seed the warehouse on the first run.
        run: Run date and ranking rules.
        include_last_page: Whether to also read each board's last page.
        landed_before: Optional cutoff (naive UTC). Fetches at or after this time are ignored.
    """

    warehouse: Warehouse
    data_dir: str
    run: RankingRun
    include_last_page: bool = False
    landed_before: datetime | None = None

    def execute(self, stop_after: Stage = Stage.FINAL) -> None:
        """Run the pending stages up to and including `stop_after`."""
        self._land()
        if stop_after >= Stage.CURATED:
            self._curate()
        if stop_after >= Stage.FINAL:
            self._publish()

    def top_up(self) -> None:
        """Rerun the day to load late-arriving pages into all stores without duplicating rows.

        The day's backup is overwritten. Existing raw and curated rows are preserved.
        """
        self.execute(stop_after=Stage.CURATED)
        warehouse = self.warehouse
        batch_df = self._backed_up_batch()
        existing_df = warehouse.raw.read().filter(
            F.col("fecha_proceso") == str(self.run.snapshot_date)
        )
        late_df, late_count = checkpoint_with_count(
            find_unmatched_rows(batch_df, existing_df)
        )
        if late_count:
            warehouse.raw.append(late_df, extra_run_load_id(self.run.as_of))
        pending = pending_slices(warehouse)
        curate_batch(
            warehouse,
            [raw_slice for raw_slice in pending if f"{self._load}-" in raw_slice.load],
        )
        logger.info("Run of %s: topped up by %d rows", self.run.as_of, late_count)
        self._publish()

    def _land(self) -> None:
        """Append the day's batch to the raw table."""
        warehouse = self.warehouse
        if not warehouse.raw.has_load(self._load):
            batch_df, _ = run_concurrently(
                warehouse.spark,
                self._backed_up_batch,
                lambda: warehouse.seed(self.data_dir),
            )
            warehouse.raw.append(batch_df, self._load)
            logger.info(
                "Run of %s: the batch is backed up and in the raw table", self.run.as_of
            )

    def _backed_up_batch(self) -> DataFrame:
        """Extract, back up and return the day's batch, reporting any boards that fail."""
        warehouse = self.warehouse
        fetch_filter = F.col("run_date") == self.run.as_of
        if self.landed_before:
            fetch_filter &= F.col("fetched_at") < F.lit(
                self.landed_before.isoformat()
            ).cast(TIMESTAMP)
        fetches_df = BOARD_PAGES.read(warehouse.spark, self.data_dir).filter(
            fetch_filter
        )
        # A day's pages land together, so they are concentrated in a few input splits.
        listings_df = ingest.extract_pages(
            warehouse, fetches_df, self.include_last_page, spread_selection
        )
        batch_df = warehouse.without_banned(listings_df.drop("board"), "cs_nick")
        write_backup(batch_df, warehouse.backup_folder)
        return batch_df

    def _curate(self) -> None:
        """Append new or changed rows from the latest raw batch, ignoring loads from later runs."""
        run_dates_by_load = get_run_dates_by_load(self.warehouse.raw)
        later_load_ids = [
            load_id
            for load_id, run_date in run_dates_by_load.items()
            if run_date > self.run.as_of
        ]
        curate_latest_batch(self.warehouse, without=later_load_ids)
        logger.info("Run of %s: the batch is curated", self.run.as_of)

    def _publish(self) -> None:
        """Refresh the final table. If a later run has published it, keep that run's as-of date."""
        as_of = max(
            [self.run.as_of, *get_run_dates_by_load(self.warehouse.final).values()]
        )
        refresh_final(self.warehouse, replace(self.run, as_of=as_of))
        logger.info("Run of %s: the final table is published", self.run.as_of)

    @property
    def _load(self) -> str:
        return run_load_id(self.run.as_of)


def recover(
    warehouse: Warehouse,
    data_dir: str,
    run: RankingRun,
    include_last_page: bool = False,
) -> None:
    """Backfill the dates missed during an outage, curate them and rebuild the final table.

    Each date comes from the first source that has it: the raw table, the warehouse's own backups,
    the input backup files, then the landed pages. Each step processes only the dates missing from
    its target table, so recovery is safe to restart at any point.
    """
    spark = warehouse.spark

    def backfill_raw_table() -> None:
        warehouse.seed_raw(data_dir)
        ingest.restore_own_backups(warehouse)
        if BACKUP_FILES.exists(spark, data_dir):
            ingest.restore_backups(warehouse, BACKUP_FILES.read(spark, data_dir))
        ingest.append_missed_runs(
            warehouse, BOARD_PAGES.read(spark, data_dir), include_last_page
        )

    run_concurrently(
        spark, backfill_raw_table, lambda: warehouse.seed_curated(data_dir)
    )
    curate_backlog(warehouse)
    refresh_final(warehouse, run)

"""Streaming jobs for external landing data: fetched pages and backup files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skillboard.functions.dates import snapshot_date_key
from skillboard.jobs.parallel import run_concurrently
from skillboard.jobs.warehouse import Warehouse
from skillboard.plans.pages import (
    HTTP_OK,
    PAGE_KEY,
    explode_player_rows,
    extract_ranking_table,
    parse_pages,
)
from skillboard.schemas import DATE, INT, LONG, PAGE, RAW_CELLS, TEXT, TIMESTAMP, schema
from skillboard.sources.backup import (
    parse_backup_lines,
    bad_lines,
    extract_file_date,
    extract_valid_rows,
)
from skillboard.sources.inputs import BACKUP_FILES, BOARD_PAGES
from skillboard.sources.scratch import checkpoint
from skillboard.streaming.base import AggregateJob, UpsertSink, StreamJob


class PageExtractStream(StreamJob):
    """Maintains the player rows from the latest usable fetch of each page.

    Each page is stored as one record holding all its rows. A newer fetch therefore replaces them
    all, even if it is empty, and a late-arriving older fetch is superseded without a state lookup.
    """

    name = "page_rows"
    source = BOARD_PAGES
    has_large_rows = True
    _STORED = schema(
        PAGE, fetched_at=TIMESTAMP, fetch_id=LONG, players=ArrayType(ArrayType(TEXT))
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sink = UpsertSink(warehouse.table(self.name, self._STORED), PAGE_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = parse_pages(batch_df).filter(F.isnotnull("fetch_id"))
        self.sink.upsert(pages.select(*self._STORED.names), self.load_name(batch_id))

    def result(self) -> DataFrame:
        date_key = snapshot_date_key(F.col("run_date")).alias("fecha_proceso")
        player_rows = explode_player_rows(self.sink.read())
        return player_rows.select(
            "board", date_key, "page_no", "row_no", "fetch_id", *RAW_CELLS
        )


class FetchHealthStream(AggregateJob):
    """Counts failed, broken and late fetches per board and hour."""

    name = "fetch_health"
    source = BOARD_PAGES
    has_large_rows = True
    key = schema(board=TEXT, fetch_date=DATE, fetch_hour=INT)
    figures = schema(
        fetches=LONG, failed=LONG, broken=LONG, late=LONG, first_page_failures=LONG
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
        is_unusable = F.col("unusable")
        fetches = stream_df.withColumns(
            {
                "fetch_date": F.col("fetched_at").cast(DATE),
                "fetch_hour": F.hour("fetched_at"),
                "unusable": extract_ranking_table().isNull(),
            }
        )
        return fetches.groupBy(*self.key.names).agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_http_ok).alias("failed"),
            F.count_if(is_http_ok & is_unusable).alias("broken"),
            F.count_if(F.col("fetch_date") > F.col("run_date")).alias("late"),
            F.count_if((F.col("page_no") == 1) & is_unusable).alias(
                "first_page_failures"
            ),
        )


class BackupIngestStream(StreamJob):
    """Ingests each new backup file into the raw table once and records the outcome in a ledger."""

    name = "backup_ledger"
    source = BACKUP_FILES
    has_large_rows = True
    _LEDGER = schema(
        file_path=TEXT, file_date=TEXT, good_lines=LONG, bad_lines=LONG, file_state=TEXT
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.ledger = warehouse.table(self.name, self._LEDGER)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = self.load_name(batch_id)
        if self.ledger.has_load(load_name):
            return
        files = batch_df
        if self.ledger.loads():
            files = files.join(self.ledger.read(), "file_path", "left_anti")
        lines = checkpoint(parse_backup_lines(files))
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.raw.append(
                extract_valid_rows(lines).drop("file_path"), load_name
            ),
            lambda: self.warehouse.bad_lines.append(bad_lines(lines), load_name),
        )
        # Write the ledger last, so that a batch retried before this point selects the same files.
        self.ledger.append(
            _build_ledger_entries(files, lines).select(*self._LEDGER.names), load_name
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


def _build_ledger_entries(files: DataFrame, lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_path").agg(
        F.count_if(F.isnull("fault")).alias("good_lines"),
        F.count("fault").alias("bad_lines"),
    )
    file_state = (
        F.when(F.isnull("file_date"), "ignored")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("bad_lines") > 0, "damaged")
        .when(F.col("good_lines") == 0, "empty")
        .otherwise("complete")
    )
    return (
        files.withColumns(
            {"file_date": extract_file_date(), "unreadable": F.isnull("csv_text")}
        )
        .join(line_counts, "file_path", "left")
        .fillna(0)
        .withColumn("file_state", file_state)
    )

"""Page manifests and sequentially numbered player rows for each board and run.

The `pages` input has one row per page, as returned by `pages.parse_pages`. It is read more than
once, so pass a checkpointed DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.dates import snapshot_date_key
from skillboard.plans.pages import PAGE_KEY, explode_player_rows
from skillboard.schemas import RAW, RAW_CELLS

BOARDS_URL = "https://ranks.example/boards/"
LISTING_KEY = ("board", "run_date")
# Partition pages into blocks so that a large board is not processed by a single task.
PAGES_PER_BLOCK = 1_000


def extract_board_rows(pages: DataFrame, include_last_page: bool = False) -> DataFrame:
    """Return `board` and the raw columns for all player rows on a run's required pages."""
    return _assign_list_positions(
        pages, F.col("page_no") <= _last_required_page(include_last_page)
    )


def extract_all_landed_rows(pages: DataFrame) -> DataFrame:
    """Like `extract_board_rows`, but for all pages with a usable fetch, ignoring the page count."""
    return _assign_list_positions(pages, F.lit(True))


def find_unmatched_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the raw rows in `batch` with no one-to-one match in `stored` (multiset difference).

    `list_position` is not compared because a late-arriving page shifts subsequent rows. Among
    duplicates, rows with the smallest `list_position` are matched first.
    """
    match_cols = [*RAW_CELLS, "fecha_proceso"]
    batch_rows = batch.select(*match_cols, "list_position", F.lit(1).alias("copies"))
    stored_rows = stored.select(*match_cols, F.lit(None), F.lit(-1))
    position = F.col("list_position").cast("long")
    running_total = F.sum("copies").over(
        Window.partitionBy(*match_cols).orderBy(position.asc_nulls_first())
    )
    return (
        batch_rows.union(stored_rows)
        .groupBy(*RAW.names)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("left", F.least("copies", running_total).cast("int"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), "left")))
        .select(*RAW.names)
    )


def build_page_manifest(
    pages: DataFrame, include_last_page: bool = False, boards_url: str = BOARDS_URL
) -> DataFrame:
    """List the required pages for each board and run as 'landed', 'broken' or 'missing'.

    Page 1 provides the page count and is always required. The output of `pages.get_page_statuses`
    is sufficient as input.
    """
    page_no = F.col("page_no")
    page_path = F.when(
        page_no > 1, F.concat(F.lit("page/"), page_no, F.lit("/"))
    ).otherwise("")
    state = (
        F.when(F.isnull("attempts"), "missing")
        .when(F.isnull("fetch_id"), "broken")
        .otherwise("landed")
    )
    return (
        _get_required_pages(pages, include_last_page)
        .join(pages.drop("page_count"), list(PAGE_KEY), "left")
        .select(
            *PAGE_KEY,
            "page_count",
            F.concat(F.lit(boards_url), "board", F.lit("/"), page_path).alias("url"),
            F.zeroifnull("attempts").alias("attempts"),
            state.alias("page_state"),
            "last_status",
        )
    )


def _assign_list_positions(pages: DataFrame, page_filter: Column) -> DataFrame:
    """Number rows on pages matching `page_filter`, which may reference the board's `page_count`.

    `list_position` is consecutive across pages. It is the sum of the block's row offset, the
    page's row offset within the block, and the row number within the page.
    """
    block_key = [*LISTING_KEY, "block"]
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("block")
    block_window = Window.partitionBy(*block_key).orderBy("page_no")
    size = F.col("size")

    landed_pages = pages.filter(F.isnotnull("fetch_id")).withColumns(
        {
            "block": F.floor(F.col("page_no") / PAGES_PER_BLOCK),
            "size": F.size("players"),
        }
    )
    block_offsets = (
        landed_pages.groupBy(*block_key)
        .agg(F.sum(size).alias("size"), F.max("page_count").alias("page_count"))
        .select(
            *block_key,
            (F.sum(size).over(listing_window) - size).alias("before_block"),
            F.max("page_count").over(listing_window).alias("page_count"),
        )
    )
    selected_pages = (
        landed_pages.drop("page_count")
        .join(block_offsets, block_key)
        .filter(page_filter)
        .withColumn(
            "before_page", F.col("before_block") + F.sum(size).over(block_window) - size
        )
    )
    return explode_player_rows(selected_pages).select(
        "board",
        (F.col("before_page") + F.col("row_no")).cast("string").alias("list_position"),
        *RAW_CELLS,
        snapshot_date_key(F.col("run_date")).alias("fecha_proceso"),
    )


def _get_required_pages(pages: DataFrame, include_last_page: bool) -> DataFrame:
    last_page = F.greatest(_last_required_page(include_last_page), F.lit(1))
    block_starts = F.sequence(F.lit(1), last_page, F.lit(PAGES_PER_BLOCK))
    block_start = F.col("block_start")
    block_end = block_start + F.least(
        last_page - block_start, F.lit(PAGES_PER_BLOCK - 1)
    )
    return (
        pages.groupBy(*LISTING_KEY)
        .agg(F.max("page_count").alias("page_count"))
        .withColumn("block_start", F.explode(block_starts))
        .repartition(*LISTING_KEY, "block_start")
        .withColumn("page_no", F.explode(F.sequence(block_start, block_end)))
    )


def _last_required_page(include_last_page: bool) -> Column:
    """Return the last required page number, skipping the final page unless `include_last_page`.

    Single-page boards do not report a page count.
    """
    page_count = F.col("page_count")
    return F.greatest(page_count, F.lit(1)) if include_last_page else page_count - 1

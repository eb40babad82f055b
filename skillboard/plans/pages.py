"""Parse landed HTML pages: select usable fetches and extract their ranking tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions import markup
from skillboard.schemas import RAW_CELLS

# CSS classes and attribute that identify the ranking table, the paginator and its page count.
RANKING_TABLE_CLASSES = "ipsTable ipsTable_responsive ipsTable_zebra"
PAGINATION_CLASS = "ipsPagination"
PAGE_COUNT_ATTRIBUTE = "data-pages"
# Link attribute holding the part of a nickname encoded by Cloudflare email obfuscation.
PROTECTED_ATTRIBUTE = "data-cfemail"

HTTP_OK = 200
PAGE_KEY = ("board", "run_date", "page_no")
# A player row contains the site's own rank, which is dropped, followed by the raw cells.
ROW_WIDTH = 1 + len(RAW_CELLS)


def extract_ranking_table() -> Column:
    """Return the inner HTML of a fetch's ranking table. A fetch is usable if this is not null."""
    table = markup.extract_table(
        markup.strip_hidden_markup(F.col("html")), RANKING_TABLE_CLASSES
    )
    return F.when(F.col("http_status") == HTTP_OK, table)


def get_page_statuses(fetches: DataFrame) -> DataFrame:
    """Aggregate fetches to one row per board, run date and page number.

    `fetch_id`, `fetched_at` and, on page 1, `page_count` come from the latest usable fetch and
    are null if there is none. `attempts` counts all fetches, and `last_status` is the HTTP status
    of the latest fetch, usable or not.
    """
    return _get_latest_usable_fetches(
        fetches, usable=extract_ranking_table().isNotNull()
    )


def parse_pages(fetches: DataFrame) -> DataFrame:
    """Return the `get_page_statuses` columns plus the parsed rows of each ranking table.

    `players` holds the raw cells of each player row. `short_rows` holds rows with too few cells,
    which are notices or malformed rows. The page HTML is dropped before the shuffle.
    """
    short_rows = F.filter(
        "table_rows", lambda cells: F.size(cells).between(1, ROW_WIDTH - 1)
    )
    return _get_latest_usable_fetches(
        fetches.withColumn("table_rows", markup.table_cells(extract_ranking_table())),
        F.transform(
            _filter_complete_rows(F.col("table_rows")), _extract_raw_cells
        ).alias("players"),
        short_rows.alias("short_rows"),
        usable=F.isnotnull("table_rows"),
    )


def explode_player_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's `players` array into rows with `row_no` and one column per raw cell."""
    cell_columns = {name: F.get("cells", index) for index, name in enumerate(RAW_CELLS)}
    return (
        pages.select("*", F.posexplode("players").alias("index", "cells"))
        .withColumns({"row_no": F.col("index") + 1, **cell_columns})
        .drop("players", "index", "cells")
    )


def extract_protected_names(fetches: DataFrame) -> DataFrame:
    """Return the encoded and decoded text of each nickname cell with a link in usable fetches."""
    exploded_rows = F.posexplode(
        _filter_complete_rows(markup.table_cells(extract_ranking_table()))
    )
    nickname_cell = F.get("cells", 1)
    return (
        fetches.select("fetch_id", exploded_rows.alias("index", "cells"))
        .filter(_extract_link_tag(nickname_cell).isNotNull())
        .select(
            "fetch_id",
            (F.col("index") + 1).alias("row_no"),
            _extract_encoded_name(nickname_cell).alias("encoded"),
            markup.reveal_protected(_extract_encoded_name(nickname_cell)).alias(
                "decoded"
            ),
            _decode_nickname(nickname_cell, markup.cell_text(nickname_cell)).alias(
                "cs_nick"
            ),
        )
    )


def _get_latest_usable_fetches(
    fetches: DataFrame, *extra_columns: Column, usable: Column
) -> DataFrame:
    page_count = F.when(F.col("page_no") == 1, _extract_page_count()).alias(
        "page_count"
    )
    usable_fetch = F.when(
        usable, F.struct("fetched_at", "fetch_id", page_count, *extra_columns)
    )
    return (
        fetches.withColumn("fetch", usable_fetch)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias(
                "last_status"
            ),
            F.max("fetch").alias("fetch"),
        )
        .select(*PAGE_KEY, "attempts", "last_status", "fetch.*")
    )


def _extract_page_count() -> Column:
    paginator = markup.extract_opening_tag(
        markup.strip_hidden_markup(F.col("html")), "ul", PAGINATION_CLASS
    )
    page_count_text = markup.extract_attribute(paginator, PAGE_COUNT_ATTRIBUTE)
    return F.regexp_substr(page_count_text, F.lit(r"\A\d+\z")).try_cast("int")


def _filter_complete_rows(table_rows: Column) -> Column:
    return F.filter(table_rows, lambda cells: F.size(cells) >= ROW_WIDTH)


def _extract_raw_cells(cells: Column) -> Column:
    nickname_cell = F.get(cells, 1)
    texts = F.transform(F.slice(cells, 2, len(RAW_CELLS)), markup.cell_text)
    return F.transform(
        texts,
        lambda text, index: F.when(index > 0, text).otherwise(
            _decode_nickname(nickname_cell, text)
        ),
    )


def _decode_nickname(cell: Column, text: Column) -> Column:
    """Return `text`; if the cell has a link, prepend its decoded value and drop the placeholder."""
    decoded_nickname = F.concat(
        markup.reveal_protected(_extract_encoded_name(cell)),
        F.replace(text, F.lit(markup.PROTECTED_PLACEHOLDER)),
    )
    return F.when(_extract_link_tag(cell).isNull(), text).otherwise(decoded_nickname)


def _extract_link_tag(cell: Column) -> Column:
    return markup.extract_opening_tag(cell, "a")


def _extract_encoded_name(cell: Column) -> Column:
    return markup.extract_attribute(_extract_link_tag(cell), PROTECTED_ATTRIBUTE)

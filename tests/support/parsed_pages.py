"""Expected results for the page queries, computed row by row with Python's built-in HTML parser."""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from html.parser import HTMLParser

from skillboard.schemas import RAW

_RANKING_CLASSES = ["ipsTable", "ipsTable_responsive", "ipsTable_zebra"]


@dataclass
class Cell:
    """A `td` element, with the attributes of its first link."""

    text: str = ""
    link: dict | None = None

    @property
    def encoded(self) -> str | None:
        return self.link.get("data-cfemail")

    @property
    def decoded(self) -> str | None:
        if not re.fullmatch("[0-9a-fA-F]+", self.encoded or ""):
            return None
        xor_key, *encoded_bytes = (
            int(hex_pair, 16) for hex_pair in re.findall("..?", self.encoded)
        )
        return bytes(byte ^ xor_key for byte in encoded_bytes).decode("latin-1")

    @property
    def nickname(self) -> str | None:
        if self.link is None:
            return self.text.strip()
        if self.decoded is None:
            return None
        return "".join([self.decoded, *self.text.strip().split("[email\xa0protected]")])


class Page(HTMLParser):
    """Parser that extracts the ranking table cells and page count from one fetched page."""

    def __init__(self, fetch: dict):
        super().__init__()
        self.fetch = fetch
        self._rows: list[list[Cell]] = []
        self._cell = None
        self._table = "ahead"
        self._paginator = None
        self.feed(fetch["html"] or "")

    @property
    def usable(self) -> bool:
        return self.fetch["http_status"] == 200 and self._table == "closed"

    @property
    def page_count(self) -> int:
        declared_count = (self._paginator or {}).get("data-pages") or ""
        return int(declared_count) if declared_count.isdigit() else 0

    @property
    def full_rows(self) -> list[list[Cell]]:
        return [cells for cells in self._rows if len(cells) >= 13]

    @property
    def players(self) -> list[tuple]:
        return [
            (row[1].nickname, *(cell.text.strip() for cell in row[2:13]))
            for row in self.full_rows
        ]

    @property
    def stamp(self) -> str:
        return f"{self.fetch['run_date'] - timedelta(days=1):%Y%m%d}"

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        if tag == "ul" and "ipsPagination" in classes and self._paginator is None:
            self._paginator = attributes
        elif tag == "table" and classes == _RANKING_CLASSES and self._table == "ahead":
            self._table = "open"
        elif tag == "tr" and self._table == "open":
            self._rows.append([])
        elif tag == "td" and self._table == "open":
            self._cell = Cell()
            self._rows[-1].append(self._cell)
        elif tag == "a" and self._cell and self._cell.link is None:
            self._cell.link = attributes

    def handle_endtag(self, tag):
        if tag in ("td", "tr", "table"):
            self._cell = None
        if tag == "table" and self._table == "open":
            self._table = "closed"

    def handle_data(self, data):
        if self._cell:
            self._cell.text += data


def get_latest_pages(fetches: list[dict]) -> dict[tuple, Page]:
    """Return the latest usable page for each (board, run date, page number), sorted by key."""
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    latest_pages = {
        (page.fetch["board"], page.fetch["run_date"], page.fetch["page_no"]): page
        for page in map(Page, sorted_fetches)
        if page.usable
    }
    return dict(sorted(latest_pages.items()))


def extract_board_rows(fetches: list[dict]) -> list[dict]:
    """Return `board` and the raw columns for every row on the pages each run requires."""
    pages = get_latest_pages(fetches)
    players_by_snapshot = defaultdict(list)
    for (board, run_date, page_no), page in pages.items():
        first_page = pages.get((board, run_date, 1))
        if first_page and page_no < first_page.page_count:
            players_by_snapshot[board, page.stamp] += page.players
    return [
        {
            "board": board,
            **dict(zip(RAW.names, (str(position), *cells, date_key), strict=True)),
        }
        for (board, date_key), players in players_by_snapshot.items()
        for position, cells in enumerate(players, start=1)
    ]


def extract_page_rows(fetches: list[dict]) -> list[tuple]:
    """Return the numbered rows of every page, whether or not a run requires it."""
    return [
        (board, page.stamp, page_no, row_number, page.fetch["fetch_id"], *cells)
        for (board, _, page_no), page in get_latest_pages(fetches).items()
        for row_number, cells in enumerate(page.players, start=1)
    ]


def extract_protected_names(fetches: list[dict]) -> list[tuple]:
    """Return the nickname cells that contain a link, across all usable fetches."""
    return [
        (page.fetch["fetch_id"], row_number, cell.encoded, cell.decoded, cell.nickname)
        for page in map(Page, fetches)
        for row_number, (_, cell, *_) in enumerate(page.full_rows, start=1)
        if page.usable and cell.link is not None
    ]

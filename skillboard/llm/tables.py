"""Corpus input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql.types import IntegerType, LongType, StringType

from skillboard.schemas import schema
from skillboard.sources.inputs import InputTable

_FLAG = IntegerType()
_NUMBER = LongType()
_TEXT = StringType()

DOCUMENTS = InputTable(
    "documents",
    schema(doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER),
)
PAGES = InputTable("pages", schema(page_id=_NUMBER, url=_TEXT, html=_TEXT))
BENCHMARK = InputTable("benchmark", schema(item_id=_NUMBER, text=_TEXT))
LABELS = InputTable("labels", schema(doc_id=_NUMBER, quality=_FLAG, toxic=_FLAG))
CONVERSATIONS = InputTable(
    "conversations", schema(conv_id=_NUMBER, turn=_NUMBER, role=_TEXT, text=_TEXT)
)

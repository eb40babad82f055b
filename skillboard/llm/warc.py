"""Read and write web archives (WARC 1.1), storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest, and they are partially aggregated first, so even a
payload that makes up a third of the crawl causes no skew. I/O uses Spark's built-in writer and
reader, so any storage backend works and failed tasks leave no partial files.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillboard.llm.batches import map_partitions, map_texts
from skillboard.operators.joins import skew_join, sparse_left_join
from skillboard.sources.folder import HadoopDirectory
from skillboard.sources.scratch import save

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The header fields that `read_archives` returns, keyed by column name.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    records_per_file: int = 2_000,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes
    the response and the rest become revisits. Null IDs sort last, and ties are broken by URL.
    Duplicate rows produce identical records. A null `html` becomes an empty payload and a null
    `url` becomes `about:blank`; whitespace and control characters in a URL become `%20`. Other
    columns are ignored.

    Each record is a separate gzip member, as tools that seek in `.warc.gz` files expect. A task
    reads an entire file into memory, so lower `records_per_file` if pages are large.
    """
    records = _build_records(pages)
    headers = save(records.drop("payload"), "warc-headers")
    revisits = save(_find_revisits(headers, min_revisit_bytes), "warc-revisits")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_batch(batch: list[bytes]) -> list[bytes]:
        return [_compress_record(record, compression_level) for record in batch]

    gzip_members = map_texts(_serialise_record(date), lambda: compress_batch, "binary")
    (
        sparse_left_join(records, revisits, ["record_id"], revisits.count())
        .select(gzip_members.cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression="none", lineSep="\0")
    )
    HadoopDirectory(pages.sparkSession, path).change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a directory's `.warc` and `.warc.gz` files.

    The columns are `file`, `record_type`, `record_id`, `date`, `url`, `page_id`, `stated_digest`,
    `refers_to_record` and `payload`. A corrupt file raises an error that includes its path.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, content in files:
            stream = (
                gzip.open(io.BytesIO(content))
                if name.endswith(".gz")
                else io.BytesIO(content)
            )
            try:
                for fields, block in _read_records(stream):
                    if fields.get("warc-type") in ("response", "revisit"):
                        values = (
                            fields.get(field.lower())
                            for field in _HEADER_FIELDS.values()
                        )
                        yield name, *values, block.partition(b"\r\n\r\n")[2]
            except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{name} is damaged: {error!r}") from error

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = f"file string, {', '.join(f'{name} string' for name in _HEADER_FIELDS)}, payload binary"
    records = map_partitions(files.select("path", "content"), parse_files, schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace `payload` with the original payload's `payload_bytes` and SHA-256 `payload_digest`.

    A revisit inherits both from the response it references, and gets that response's `page_id` as
    `refers_to`. If the response is missing from `records`, all three are null.
    """
    is_response = F.col("record_type") == "response"
    payload_stats = {
        "payload_bytes": F.when(is_response, F.octet_length("payload").cast("long")),
        "payload_digest": F.when(is_response, F.sha2("payload", 256)),
    }
    headers = save(records.withColumns(payload_stats).drop("payload"), "warc-headers")
    responses = headers.filter(is_response)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_stats,
    ).dropDuplicates(["refers_to_record"])
    revisits = headers.filter(~is_response).drop(*payload_stats)
    resolved = skew_join(revisits, originals, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_records(pages: DataFrame) -> DataFrame:
    """Derive each page's payload, digest and deterministic, content-based record ID."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    records = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_hash = F.sha2(F.format_string("%s %s %s", "page_id", "url", "digest"), 256)
    # Format the hash as a name-based UUIDv8.
    record_id = F.regexp_replace(
        record_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return records.withColumn("record_id", record_id)


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `record_id` of each revisit, with the `original_id` and `original_url`."""
    candidates = headers.filter(F.col("size") >= min_bytes)
    sort_key = F.struct(F.isnull("page_id"), "page_id", "url", "record_id")
    originals = candidates.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    return (
        skew_join(candidates, originals.filter(F.col("rows") > 1), ["digest"])
        .filter(F.col("record_id") != F.col("first.record_id"))
        .select("record_id", "first.record_id", "first.url")
        .toDF("record_id", "original_id", "original_url")
        .distinct()
    )


def _serialise_record(date: str) -> Column:
    """Serialise a record to bytes. A revisit keeps the HTTP header but omits the payload."""
    is_revisit = F.isnotnull("original_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original_id"),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    return F.concat(
        _format_header("WARC/1.1", warc_fields),
        http_header,
        payload,
        F.lit(b"\r\n\r\n"),
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(fields[name]).cast("string"))
        for name in fields
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the last byte, which the text writer's NUL line separator restores.

    A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records
    of 16 MiB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {first_line[:20]!r}")
        lines = iter(lambda: stream.readline().strip(), b"")
        pairs = (line.decode(errors="replace").partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise EOFError("The last record is cut off")
        yield fields, block

"""Predefined reports, each running one operator with default settings on a directory of tables.

`sql/` contains equivalent DuckDB queries for some of them.
"""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillboard.llm import chat, documents, warc
from skillboard.llm.decontamination import find_contamination
from skillboard.llm.line_dedup import drop_repeated_lines
from skillboard.llm.packing import pack_documents
from skillboard.llm.quality import apply_quality_rules
from skillboard.llm.simhash import near_duplicate_groups
from skillboard.llm.substring_dedup import drop_repeated_passages
from skillboard.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from skillboard.llm.token_counts import count_tokens
from skillboard.llm.tokenizing import ID_TYPE, TokenizerFile
from skillboard.llm.toxicity import train_toxicity_model
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
# The pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back their record metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(PAGES.read(spark, data_dir), path, UNKNOWN_CAPTURE_TIME)
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_hash = F.format_string("%016x", "fingerprint")
    return near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in an earlier document, and hash the rest."""
    kept_hash = _sha256(documents.split_words(documents.text_or_empty()), " ")
    return drop_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_hash.alias("kept_sha256")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and masked text.

    SHA-256 digests cannot be merged from partial results, so unlike the formatting step, this
    report collects each conversation into a single row.
    """
    text = F.col("text")
    parsed_part = F.struct(
        "part",
        chat.parse_conversation(text).alias("turns"),
        chat.extract_masked_texts(text, F.col("loss_spans")).alias("masked"),
    )
    conversations = (
        chat.format_conversations(turns)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
    )
    parsed = F.flatten("parts.turns")
    masked = F.flatten("parts.masked")
    serialized = F.transform(
        parsed, lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return conversations.select(
        "conv_id",
        F.size(parsed).cast("long").alias("n_turns"),
        _sha256(serialized, "").alias("turns_sha256"),
        F.length(F.array_join(masked, "")).cast("long").alias("loss_chars"),
        _sha256(masked, "").alias("loss_sha256"),
        "formatted_chars",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return piece_placements(
        training_sequences(DOCUMENTS.read(spark, data_dir), tokenizer_dir)
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences with the default tokenizer."""
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT)


def piece_placements(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a CRC32 checksum of its token ids."""
    id_bytes = ID_TYPE.itemsize
    ids = F.col("ids").substr(
        F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    annotated = apply_quality_rules(_read_documents(spark, data_dir))
    return annotated.select("doc_id", *metric_cols, "base_failed", "kept", "words_left")


def get_duckdb_sql(name: str) -> str:
    """Return a report's DuckDB query, which expects views named after the input tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir))


def _sha256(texts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)

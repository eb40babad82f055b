"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage writes Parquet to the shared directory and the next stage reads it back, so losing an
executor recomputes at most part of one stage. All but the last return the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillboard.llm.decontamination import find_contamination
from skillboard.llm.line_dedup import drop_repeated_lines
from skillboard.llm.quality import apply_quality_rules
from skillboard.llm.queries import piece_placements, training_sequences
from skillboard.llm.simhash import drop_near_duplicates
from skillboard.llm.tables import BENCHMARK, DOCUMENTS
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.sources.scratch import save


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy docs."""
    return _update_char_counts(
        apply_quality_rules(_select_document_columns(docs)).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines. All documents are retained, even those left empty."""
    return _update_char_counts(drop_repeated_lines(_select_document_columns(docs)))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    flagged_df = find_contamination(
        _select_document_columns(docs), BENCHMARK.read(spark, sf_dir)
    )
    return _select_document_columns(flagged_df.filter(~F.col("contaminated")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return chunk placements. Null or empty text yields only the end token."""
    return piece_placements(training_sequences(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the chunk placements."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, repartition_small_scan(docs), sf_dir), name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(DOCUMENTS.schema.names)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for documents that had lines removed."""
    n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(docs.withColumn("n_chars", n_chars))

"""Quality filtering: per-document text metrics and per-host boilerplate line removal.

Only built-in Spark functions are used, so all processing stays in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let
from skillboard.llm import documents
from skillboard.llm.documents import DOCUMENT_KEY
from skillboard.operators.joins import skew_join
from skillboard.sources.scratch import save

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`.

    Attributes:
        min_words: Minimum word count, both before and after boilerplate removal.
        repeat_window: Size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
        max_line_documents: A line is boilerplate if it appears in more than this many of a host's
            documents and also exceeds `max_line_share`.
        max_line_share: The corresponding threshold as a fraction of the host's documents.
        min_left_percent: Minimum percentage of words remaining after boilerplate removal.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return all documents with boilerplate removed from `text`, plus quality metrics and flags.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` are computed on the original text. `base_failed` flags texts that are too short
    or too repetitive. `removed_lines` lists the zero-based boilerplate line numbers, `words_left`
    counts the remaining words, and `kept` is true unless the text failed or too few words remain.

    Line matching ignores case, spacing and numeric values. Blank lines are preserved. Null text
    stays null and fails. A null host or id is treated as an ordinary value. Rows with the same id
    and text count as one document per host, and all get the same result.
    """
    with_metrics = documents.with_struct_fields(
        docs, _quality_metrics(documents.text_or_empty(), rules)
    )

    def evaluate_rules(boilerplate: Column) -> Column:
        n_words = F.col("n_words")
        n_repeated = F.col("n_repeat_words")
        removed_lines = F.coalesce(boilerplate["line_numbers"], F.array())
        n_left = n_words - F.coalesce(boilerplate["words"], F.lit(0))
        failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        too_short = (n_left < rules.min_words) | (
            100 * n_left < rules.min_left_percent * n_words
        )
        return F.struct(
            failed.alias("base_failed"),
            (~failed & ~too_short).alias("kept"),
            removed_lines.alias("removed_lines"),
            n_left.alias("words_left"),
        )

    annotated = documents.join_annotations(
        with_metrics, _find_boilerplate(docs, host_col, rules), evaluate_rules
    )
    # A separate step lets Spark prune `text` from the shuffle when it is unused downstream.
    return annotated.withColumn(
        "text", documents.remove_lines(F.col("text"), F.col("removed_lines"))
    )


def _find_boilerplate(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return the boilerplate `line_numbers` and word count (`words`) of each affected document."""
    texts = documents.select_with_key(docs, F.xxhash64(host_col).alias("host"))
    line_words = documents.split_words(F.col("line"))
    lines = documents.with_struct_fields(
        documents.explode_lines(texts), let(line_words, _line_digest)
    )
    lines = save(lines.drop("line"), "line-hashes")

    def count_docs_by(*keys: str) -> DataFrame:
        return lines.select(*keys, *DOCUMENT_KEY).distinct().groupBy(*keys).count()

    common = count_docs_by("host", "line_hash").filter(
        F.col("count") > rules.max_line_documents
    )
    host_counts = count_docs_by("host").withColumnRenamed("count", "host_documents")
    boilerplate = skew_join(save(common, "common-lines"), host_counts, ["host"]).filter(
        F.col("count") > rules.max_line_share * F.col("host_documents")
    )
    removed = skew_join(
        lines, save(boilerplate, "boilerplate"), ["host", "line_hash"], "left_semi"
    )
    distinct_lines = removed.select(*DOCUMENT_KEY, "line_no", "words").distinct()
    return distinct_lines.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("line_no")).alias("line_numbers"),
        F.sum("words").alias("words"),
    )


def _line_digest(words: Column) -> Column:
    normalized = F.regexp_replace(F.lower(F.array_join(words, " ")), "[0-9]+", "0")
    return F.struct(
        F.xxhash64(normalized).alias("line_hash"), F.size(words).alias("words")
    )


def _quality_metrics(text: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(documents.split_lines(text), documents.has_word)

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(words, rules.repeat_window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(documents.split_words(text), compute_metrics)


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)

    def build_ngram(start: Column) -> Column:
        ngram = F.array_join(F.slice(words, start, n), " ")
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(sorted_starts, index - 1), F.lit(n))

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    # Most texts have no repeated n-grams, so skip the sort when all hashes are distinct.
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, n)))
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= n, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))

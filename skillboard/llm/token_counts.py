"""Exact per-document token counts, computed by tokenizing each distinct pre-token once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.llm.batches import map_texts
from skillboard.llm.documents import text_or_empty
from skillboard.llm.tokenizing import TokenizerFile
from skillboard.sources.scratch import save

# Per-entry overhead in a broadcast table, excluding the text itself.
_BYTES_PER_ENTRY = 64


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` per `doc_id`, without materializing its token ids.

    The most frequent pre-tokens, up to `broadcast_bytes`, use a broadcast join. Only rare
    pre-tokens are shuffled, which avoids skew from hot keys.

    Null or empty text has zero tokens. Rows with the same id are treated as one document and their
    counts are summed, as are those of rows with a null id.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    pre_tokens = F.explode(F.split("text", tokenizer.cut_pattern))
    occurrences = texts.select("doc_id", pre_tokens.alias("pre_token"))
    vocabulary = save(_build_vocabulary(occurrences, tokenizer), "pre-tokens")

    is_common = F.col("frequency_class") > _frequency_class_cutoff(
        vocabulary, broadcast_bytes
    )
    common = F.broadcast(vocabulary.filter(is_common).select("pre_token", "pieces"))
    joined = occurrences.join(common, "pre_token", "left")
    rare_frequencies = (
        joined.filter(F.isnull("pieces"))
        # Repartition by pre-token so the aggregation and the join share one shuffle.
        .repartition("pre_token")
        .groupBy("pre_token", "doc_id")
        .count()
    )
    rare = rare_frequencies.join(vocabulary.filter(~is_common), "pre_token")

    zero = F.lit(0).cast("long")
    counts = (
        texts.select(
            "doc_id", F.octet_length("text").alias("n_bytes"), zero.alias("n_tokens")
        )
        .union(joined.select("doc_id", zero, "pieces"))
        .union(rare.select("doc_id", zero, F.col("count") * F.col("pieces")))
    )
    return counts.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _build_vocabulary(occurrences: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct `pre_token` with its token count (`pieces`) and `frequency_class`."""

    def make_token_counter():
        encode = tokenizer.encoder()
        return lambda pre_tokens: list(map(len, encode(pre_tokens)))

    frequencies = occurrences.groupBy("pre_token").count()
    return frequencies.select(
        "pre_token",
        map_texts(F.col("pre_token"), make_token_counter, "long").alias("pieces"),
        F.floor(4 * F.log2("count")).alias("frequency_class"),
    )


def _frequency_class_cutoff(vocabulary: DataFrame, broadcast_bytes: int) -> int:
    """Return the highest frequency class that overflows the broadcast budget, or -1 if all fit.

    Sizes accumulate in descending frequency order. At most 256 classes are collected to the driver.
    """
    entry_bytes = F.octet_length("pre_token") + _BYTES_PER_ENTRY
    class_sizes = (
        vocabulary.groupBy("frequency_class").agg(F.sum(entry_bytes)).collect()
    )
    for frequency_class, size in sorted(class_sizes, reverse=True):
        broadcast_bytes -= size
        if broadcast_bytes < 0:
            return frequency_class
    return -1

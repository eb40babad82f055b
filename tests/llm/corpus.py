"""Helpers for building small test corpora. All texts, pages and conversations are synthetic."""

from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.spark import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    " Two\twords\r\n",
    "ÉCOLE École İstanbul ΟΔΟΣ straße",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} \x1c wide\x0b\x0ctabs",
    "\N{GRINNING FACE} 漢字 e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x \0",
    "<s> </s> <|endoftext|> <unk> ▁ a▁ ▁b  it's 12,345   end ",
)
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *"text_hash line line_no node root bucket count first fingerprint component_id".split(),
    *"spans words host hits n_words kept score removed_lines ids pieces part size payload".split(),
    *"_slice _word _bits col pos pre_token label belief prompt dotted.name".split(),
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the sentinel value 'mine' for each name in CONFLICTING_COLUMN_NAMES."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def get_preserved_columns(result_df: DataFrame) -> set[str]:
    """Return the columns added by `with_conflicting_columns` that still hold the sentinel value."""
    return {
        name for name, value in result_df.first().asDict().items() if value == "mine"
    }


def generate_text(seed: object, word_count: int, vocabulary: int = 10**6) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(_spell(rng.randrange(vocabulary)) for _ in range(word_count))


def replace_random_words(text: str, seed: object, edits: int = 1) -> str:
    """Return the text with up to `edits` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = _spell(rng.randrange(10**6))
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def _spell(number: int) -> str:
    letter = chr(ord("a") + number % 26)
    return letter + _spell(number // 26) if number >= 26 else letter

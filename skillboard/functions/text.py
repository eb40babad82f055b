"""Regular expression helpers and Unicode-aware text cleaning."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points from the Latin-1 letters to the end of Latin Extended Additional.
_ACCENTED_RANGE = range(0xC0, 0x1F00)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches all of `text`, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def find_all(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract `group` from every match of `pattern` into an array."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def find_first(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract `group` from the first match. Returns null for no match and '' for an empty group."""
    return F.get(find_all(text, pattern, group), 0)


def remove(text: Column, pattern: str) -> Column:
    """Remove all matches of `pattern` from `text`."""
    return F.regexp_replace(text, pattern, "")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would keep non-breaking spaces."""
    return remove(text, r"(?U)\A\s+|\s(?<!\s\s)\s*+\z")


def folded(text: Column) -> Column:
    """Normalize `text` to NFKC, lowercase it and remove all whitespace, preserving accents."""
    # Spark has no normalization function, but bundles the ICU library for its collations.
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    # This collation lowercases using the default Unicode rules, regardless of the system locale.
    lowercased = F.lower(F.collate(normalized, "UNICODE")).cast("string")
    return F.when(text.isNotNull(), remove(lowercased, r"(?U)\s+"))


def accent_insensitive_pattern(word: str) -> str:
    """Build a regex for a lowercase ASCII word, ignoring case and composed or combining accents."""
    variants = dict.fromkeys(word, "")
    for accented in map(chr, _ACCENTED_RANGE):
        base = unicodedata.normalize("NFD", accented)[0].lower()
        if base in variants:
            variants[base] += accented
    # Large character classes are slow to match, so ASCII characters bypass them.
    letter_patterns = (
        rf"(?i:{letter}|(?!\p{{ASCII}})[{variants[letter]}])" for letter in word
    )
    return r"\p{Mn}*+".join(letter_patterns)

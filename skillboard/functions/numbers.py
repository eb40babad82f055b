"""Lenient parsers for Spanish-format numbers. Invalid input parses as zero; nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

LEADING_INTEGER = r"\A\s*([+-]?\d+)"
_LEADING_DECIMAL = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def leading_integer(text: Column) -> Column:
    """Parse the leading signed integer in `text`, clamped to 64 bits, e.g. '5 m' -> 5."""
    # Fast path: a direct cast handles most values. It is safe for strings that start with a
    # digit (':' is the character after '9').
    cast_value = F.when(text.between("0", ":"), text.try_cast("long"))
    return F.coalesce(
        cast_value, let(F.regexp_extract(text, LEADING_INTEGER, 1), _parse_clamped_long)
    )


def grouped_integer(text: Column) -> Column:
    """Parse an integer with dots as thousands separators, e.g. '12.345' -> 12345."""
    return leading_integer(F.replace(text, F.lit(".")))


def parse_percentage(text: Column) -> Column:
    """Parse a percentage with a decimal comma, e.g. '25,50%' -> 25.5."""
    number = F.regexp_extract(F.translate(text, ",%", "."), _LEADING_DECIMAL, 1)
    return F.coalesce(number.try_cast("double"), F.when(text.isNotNull(), 0.0))


def _parse_clamped_long(digits: Column) -> Column:
    limit = F.when(digits.startswith("-"), LONG_MIN).when(digits.isNotNull(), LONG_MAX)
    return F.coalesce(F.when(digits == "", 0), digits.try_cast("long"), limit)

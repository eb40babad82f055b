"""Readers for Spanish play times such as '1 día, 6 horas y 40 minutos'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import integer_divide
from skillboard.functions.numbers import LEADING_INTEGER, LONG_MAX
from skillboard.functions.text import accent_insensitive_pattern, find_all

# Minutes per unit, keyed by the prefix of the unit's Spanish name.
UNIT_MINUTES = {"semana": 10_080, "dia": 1_440, "hora": 60, "minuto": 1}

# Patterns for the positions where the site normally puts a number.
_LEADING_CHARS = r"\A(.{0,2})"
_AFTER_COMMA = r",(.{0,3})"
_AFTER_Y = r"\A(?:[^y]*+y)?(.{0,3})"
# (required substrings, extraction pattern) pairs for each unit, in priority order.
_LAYOUTS = {
    "days_played": [(["día"], _LEADING_CHARS)],
    "hours_played": [
        (["hora", ","], _AFTER_COMMA),
        (["hora", "día"], _AFTER_Y),
        (["hora"], _LEADING_CHARS),
    ],
    "minutes_played": [(["minuto"], _AFTER_Y)],
}


def play_time_parts(text: Column) -> dict[str, Column]:
    """Parse days, hours and minutes with the standard positional rules, keyed by curated column.

    Each value is read from the first two characters, or from the three after the first comma or
    the first 'y'. This misparses unusual inputs (100 days becomes 10), but the curated history
    was built this way and new rows must remain comparable with it.
    """
    return {
        name: _extract_number_by_layout(text, layouts)
        for name, layouts in _LAYOUTS.items()
    }


def careful_play_time_parts(text: Column) -> dict[str, Column]:
    """Return the same columns as `play_time_parts`, derived from `total_minutes`."""
    minutes = F.zeroifnull(total_minutes(text))
    return {
        "days_played": integer_divide(minutes, UNIT_MINUTES["dia"]),
        "hours_played": integer_divide(
            minutes % UNIT_MINUTES["dia"], UNIT_MINUTES["hora"]
        ),
        "minutes_played": minutes % UNIT_MINUTES["hora"],
    }


def total_minutes(text: Column) -> Column:
    """Sum all 'number unit' terms in minutes, ignoring order, case and accents."""
    terms = F.concat(*(_extract_unit_minutes(text, unit) for unit in UNIT_MINUTES))
    total = F.aggregate(terms, F.lit(0).cast("long"), F.try_add)
    # Terms are non-negative, so a null total for non-null text means positive overflow.
    return F.coalesce(total, F.when(text.isNotNull(), LONG_MAX))


def _extract_number_by_layout(
    text: Column, layouts: list[tuple[list[str], str]]
) -> Column:
    candidates = []
    for required_substrings, pattern in layouts:
        candidate = F.regexp_extract(text, f"(?s){pattern}", 1)
        for substring in required_substrings:
            candidate = F.when(text.contains(substring), candidate)
        candidates.append(candidate)
    digits = F.regexp_extract(F.coalesce(*candidates), LEADING_INTEGER, 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0))


def _extract_unit_minutes(text: Column, unit: str) -> Column:
    amounts = find_all(
        text, rf"(?<!\d)(\d++)\p{{IsWhite_Space}}*+{accent_insensitive_pattern(unit)}"
    )
    minutes = F.lit(UNIT_MINUTES[unit])
    return F.transform(
        amounts, lambda amount: F.try_multiply(amount.try_cast("long"), minutes)
    )

"""Arithmetic and boolean helpers that the Column operators do not provide."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum `terms` from left to right."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(operator.or_, conditions)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns named in `weights`."""
    return sum_columns(F.col(name) * float(weight) for name, weight in weights.items())


def sum_of_squares(terms: Iterable[Column]) -> Column:
    """Return the sum of the squares of `terms` (the squared L2 norm)."""
    return sum_columns(term * term for term in terms)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the truncated integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced.

    The body is interpreted, so this suits large expressions evaluated for few rows. It also
    excludes them from generated code, which the JVM stops JIT-compiling when it grows too large.
    """
    return F.get(F.transform(F.array(value), body), 0)

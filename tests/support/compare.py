"""Order-insensitive comparison of result rows."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both results have the same rows, including duplicates, within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            rows_match
        ), f"got {got}\nexpected {wanted}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{value + 0.0:.8g}" if isinstance(value, float) else "" for value in row
        ]
        return exact_values, rounded_floats

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    row_tuples = (
        tuple(row.values() if isinstance(row, Mapping) else row) for row in rows
    )
    return sorted(row_tuples, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted

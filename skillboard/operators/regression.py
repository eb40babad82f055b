"""Means, covariances and exact least squares, each computed in a single aggregation."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import all_of, weighted_sum

# Relative tolerance below which variance in `Moments` is treated as rounding noise.
_EPSILON = 1e-12
_MANTISSA_BITS = 53
# Exact sums are shuffled as digits of this bit width, so 2 ** 39 of them sum without overflow.
_DIGIT_BITS = 24


@dataclass(frozen=True)
class Moments:
    """Row count, weighted means and weighted covariance matrix of a set of columns."""

    row_count: int
    means: np.ndarray
    covariance: np.ndarray

    def precision(self, size: int | None = None) -> np.ndarray:
        """Return the precision matrix (covariance pseudo-inverse) of the first `size` columns."""
        covariance = self.covariance[:size, :size]
        stddevs = np.sqrt(np.diag(covariance))
        inv_stddevs = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
        )
        scaling = np.outer(inv_stddevs, inv_stddevs)
        return (
            np.linalg.pinv(covariance * scaling, rcond=_EPSILON, hermitian=True)
            * scaling
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. `r_squared` is None if the target is constant."""

    intercept: float
    weights: Mapping[str, float]
    r_squared: float | None
    row_count: int

    def prediction(self) -> Column:
        """Return the model's prediction as an expression over its feature columns."""
        return weighted_sum(self.weights) + self.intercept


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: Column | float = 1.0
) -> Moments:
    """Compute moments over rows whose `columns` are all finite, or zeros if there are none.

    Sums use double precision, which suits columns of moderate range, such as logarithms.
    """
    terms = [F.lit(1.0), *map(F.col, columns)]
    weighted = [F.col("_weight") * term for term in terms]
    upper_indices = np.triu_indices(len(terms))
    sums = (F.sum(weighted[i] * terms[j]) for i, j in zip(*upper_indices, strict=True))
    row_count, *totals = (
        _filter_finite(df, columns)
        .withColumn("_weight", F.lit(weight).cast("double"))
        .agg(F.count("*"), *sums)
        .first()
    )
    products = np.zeros((len(terms), len(terms)))
    if total_weight := totals[0]:
        products[upper_indices] = products[upper_indices[::-1]] = np.divide(
            totals, total_weight
        )
    means = products[0, 1:]
    covariance = products[1:, 1:] - np.outer(means, means)
    has_variance = np.diag(covariance) > _EPSILON * np.diag(products)[1:]
    return Moments(row_count, means, covariance * np.outer(has_variance, has_variance))


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    weight: Column | float = 1.0,
    ridge: float = 0.0,
) -> LinearFit | None:
    """Regress `target` on `features` with an intercept. Return None if no row is fully finite.

    The normal equations are accumulated and solved in exact arithmetic, so outliers cause no
    precision loss and the result is bitwise identical for any row order. A feature that is
    constant or collinear with earlier ones gets a coefficient of 0. `ridge` is an L2 penalty on
    all coefficients.
    """
    inputs = df.select(
        F.lit(weight).cast("double").alias("_weight"),
        F.lit(1.0).alias("_intercept"),
        *(F.col(name).cast("double") for name in (*features, target)),
    )
    row_count, gram = _exact_gram_matrix(_filter_finite(inputs, inputs.columns))
    if not gram[0, 0]:
        return None
    total_sum_of_squares = gram[-1, -1] - gram[0, -1] ** 2 / gram[0, 0]
    coef_indices = np.arange(len(gram) - 1)
    gram[coef_indices, coef_indices] += Fraction(ridge)
    for pivot in coef_indices:
        if gram[pivot, pivot]:
            pivot_row = gram[pivot] / gram[pivot, pivot]
            gram -= np.outer(gram[:, pivot], pivot_row)
            gram[pivot] = pivot_row
    intercept, *coefficients, loss = gram[:, -1]
    return LinearFit(
        intercept=float(intercept),
        weights=dict(zip(features, map(float, coefficients), strict=True)),
        r_squared=(
            float(1 - loss / total_sum_of_squares) if total_sum_of_squares else None
        ),
        row_count=row_count,
    )


def _exact_gram_matrix(df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix as fractions; the first column is the row weight."""

    def to_fixed_point(column: pa.Array) -> tuple[np.ndarray, int]:
        """Represent doubles as integers scaled by a shared power of the digit base."""
        fractions, exponents = np.frexp(column.to_numpy())
        place = int(exponents.min() - _MANTISSA_BITS) // _DIGIT_BITS
        mantissas = np.ldexp(fractions, _MANTISSA_BITS).astype(np.int64).astype(object)
        shifts = exponents - _MANTISSA_BITS - place * _DIGIT_BITS
        return mantissas << shifts.astype(object), place

    def iter_digits(batch: pa.RecordBatch) -> Iterator[dict]:
        (weights, *terms), (weight_place, *places) = zip(
            *map(to_fixed_point, batch.columns)
        )
        sums = [len(batch), *((np.array(terms) * weights) @ np.array(terms).T).flat]
        lowest_places = [0, *(np.add.outer(places, places) + weight_place).flat]
        for cell, (value, place) in enumerate(zip(sums, lowest_places, strict=True)):
            while abs(value) >> _DIGIT_BITS:
                value, digit = divmod(value, 1 << _DIGIT_BITS)
                yield {"cell": cell, "place": place, "digit": digit}
                place += 1
            yield {"cell": cell, "place": place, "digit": value}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(iter_digits(batch)))
            for batch in batches
            if len(batch)
        )

    size = len(df.columns) - 1
    totals = np.full(1 + size * size, Fraction(0))
    partial_sums = df.mapInArrow(
        compute_partial_sums, "cell long, place long, digit long"
    )
    for cell, place, digit in (
        partial_sums.groupBy("cell", "place").sum("digit").collect()
    ):
        totals[cell] += digit * Fraction(1 << _DIGIT_BITS) ** place
    return int(totals[0]), totals[1:].reshape(size, size)


def _filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(all_of(F.abs(column) < math.inf for column in columns))

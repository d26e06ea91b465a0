"""Similarity and error measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# Compare scores at nine decimal places so summation order does not affect signs or ties.
TICKS_PER_UNIT = 1e9


def to_ticks(value: str | Column) -> Column:
    """Quantize a score to integer units of 1e-9 for stable comparison and sorting."""
    column = col(value) if isinstance(value, str) else value
    return floor(column * TICKS_PER_UNIT + 0.5)


def jaccard(
    common: str = "common", size_1: str = "size_1", size_2: str = "size_2"
) -> Column:
    """Return intersection size divided by union size, or null if both sets are empty."""
    return expr(f"try_divide({common}, {size_1} + {size_2} - {common})")


def pearson(x: str, y: str) -> Column:
    """Aggregate to the Pearson correlation, or 0 if a column is constant or the result rounds to 0.

    Uses plain sums, which are exact for whole and half stars and allow partial aggregation before
    the shuffle. Spark's built-in `corr` raises an error on a constant column.
    """
    covariance = f"count(*) * sum({x} * {y}) - sum({x}) * sum({y})"
    variance_x, variance_y = (
        f"count(*) * sum({v} * {v}) - sum({v}) * sum({v})" for v in (x, y)
    )
    is_defined = expr(
        f"min({x}) < max({x}) AND min({y}) < max({y}) AND {variance_x} > 0 AND {variance_y} > 0"
    )
    correlation = expr(
        f"try_divide({covariance}, sqrt(({variance_x}) * ({variance_y})))"
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
    return when(is_defined & (to_ticks(clamped) != 0), clamped).otherwise(0.0)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted sum divided by the total absolute weight, or null if undefined."""
    return try_divide(F.sum(weight * value), F.sum(F.abs(weight)))


def squared_error(prediction: str = "prediction") -> Column:
    error = col(prediction) - col("stars")
    return error * error


def rmse(prediction: str = "prediction") -> Column:
    """Aggregate to the root mean squared error against `stars`, or null for empty input."""
    return sqrt(avg(squared_error(prediction)))


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def pair_count(size: str) -> Column:
    """Return the number of unordered pairs among `size` elements."""
    return expr(f"CAST({size} AS DECIMAL(19, 0)) * ({size} - 1) DIV 2")


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two arrays, unrolled to enable Spark codegen."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )

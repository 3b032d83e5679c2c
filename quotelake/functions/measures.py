"""Numeric expressions and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    raise_error,
    shiftright,
    stddev_pop,
    try_divide,
    try_sum,
    when,
)


def percent_change(base: Column, value: Column) -> Column:
    """Return the unrounded percent change from ``base`` to ``value``, or null if ``base`` is 0."""
    return try_divide(100 * (value - base), base)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def earliest_value(col_name: str) -> Column:
    """Aggregate: return the column's earliest non-null value by ``date``."""
    return min_by(col_name, when(isnotnull(col_name), col("date")))


def latest_value(col_name: str) -> Column:
    """Aggregate: return the column's latest non-null value by ``date``."""
    return max_by(col_name, when(isnotnull(col_name), col("date")))


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def checked_sum(col_name: str) -> Column:
    """Aggregate: sum a bigint column, failing the job on overflow regardless of ANSI mode."""
    overflow_error = raise_error(f"the sum of {col_name} does not fit a bigint")
    return coalesce(try_sum(col_name), when(count(col_name) > 0, overflow_error))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Exact, unlike variance, where merging can add rounding error."""
    return F.min(value) < F.max(value)


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: return the correlation of two non-null columns, or null instead of an error if either is constant."""
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted array as a double, or null if the array is empty."""
    size = F.size(values)
    lower, upper = (
        get(values, shiftright(index, 1)).cast("double") for index in (size - 1, size)
    )
    return (lower + upper) / 2

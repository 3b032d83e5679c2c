"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Catalyst pushes a filter through a plain projection by inlining the projected expression into the
    predicate, which would parse every value two or three times. It does not push a filter through the
    ``inline`` generator that outputs these columns.
    """
    return rows.withColumns(columns).select(
        *rows.columns, inline(array(struct(*columns)))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]

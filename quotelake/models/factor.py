"""Estimate the market factor, the dominant common component of all symbols' returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from quotelake.analytics.vectors import iter_dense_blocks, build_return_vectors
from quotelake.errors import LakeError
from quotelake.functions.measures import array_sum
from quotelake.sources.scratch import materialize_with_metrics

_TOLERANCE = 1e-11
_MAX_PASSES = 1_000
# For calendars spanning decades, reduce the subspace dimension to keep the basis within this many elements.
_MAX_BASIS_ELEMENTS = 2**20


def compute_factor_loadings(
    silver: DataFrame, min_returns: int = 20, max_directions: int = 256
) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the ``explained_share`` of its squared returns.

    The factor is the leading right singular vector of the symbol-by-date matrix of clipped returns,
    signed so that the sum of the loadings is non-negative. The matrix stays distributed by symbol. The
    result collected to the driver has one row per date and at most ``max_directions`` + 1 columns.
    """
    vectors, metrics = materialize_with_metrics(
        build_return_vectors(silver, min_returns)
    )
    if not metrics["rows"]:
        return vectors.selectExpr("symbol", "0D AS loading", "0D AS explained_share")
    calendar = np.sort(
        [day for (day,) in vectors.select(explode("days")).distinct().collect()]
    )

    # Store the factor as a dense array over the full date range so it can be indexed by day offset.
    first_day = int(calendar[0])
    dense_factor = np.zeros(calendar[-1] - first_day + 1)
    dense_factor[calendar - first_day] = _compute_leading_eigenvector(
        vectors, calendar, max_directions
    )
    weights = from_json(lit(str(dense_factor.tolist())), "array<double>")
    products = zip_with(
        "days", "returns", lambda day, value: value * weights[day - first_day]
    )
    squares = transform("returns", lambda value: value * value)
    loadings = vectors.select(
        "symbol",
        array_sum(products).alias("loading"),
        array_sum(squares).alias("energy"),
    )
    return loadings.selectExpr(
        "symbol", "loading", "try_divide(loading * loading, energy) AS explained_share"
    )


def _compute_leading_eigenvector(
    vectors: DataFrame, calendar: np.ndarray, max_directions: int
) -> np.ndarray:
    """Find the Gram matrix's leading eigenvector by subspace iteration. A full basis needs only one iteration."""
    subspace_dim = min(
        len(calendar), max_directions, max(2, _MAX_BASIS_ELEMENTS // len(calendar))
    )
    gram_product = np.random.default_rng(0).standard_normal(
        (len(calendar), subspace_dim)
    )
    for _ in range(_MAX_PASSES):
        basis, _ = np.linalg.qr(gram_product)
        gram_product, column_sums = _multiply_gram_matrix(vectors, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_product @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        )
        if subspace_dim == len(calendar) or residual <= _TOLERANCE * eigenvalues[-1]:
            return factor if column_sums @ factor >= 0 else -factor
    raise LakeError(f"the market factor has not settled after {_MAX_PASSES} passes")


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X.T @ X @ basis`` and the column sums of ``X``, the matrix whose rows are ``vectors``."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((len(calendar), basis.shape[1] + 1))
        for block in (
            block for batch in batches for block in iter_dense_blocks(batch, calendar)
        ):
            partial += block.T @ np.column_stack((block @ basis, np.ones(len(block))))
        yield pa.record_batch({"day": calendar, "cells": list(partial)})

    partials = vectors.select("days", "returns").mapInArrow(
        multiply_partition, "day bigint, cells array<double>"
    )
    cells = partials.repartition("day").select(
        "day", posexplode("cells").alias("column", "value")
    )
    sums = cells.groupBy("day", "column").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("day").agg(
        sort_array(collect_list(struct("column", "value")))["value"]
    )
    product = np.array([row for _, row in sorted(rows.collect())])
    return product[:, :-1], product[:, -1]

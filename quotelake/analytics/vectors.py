"""Per-symbol returns as sparse vectors indexed by date."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct, unix_date

from quotelake.analytics.returns import compute_returns
from quotelake.functions.measures import clip

# Returns are clipped so that outliers from splits or bad prices do not dominate a symbol's history.
RETURN_LIMIT_PCT = 10.0

_BLOCK_CELLS = 2**21


def build_return_vectors(silver: DataFrame, min_returns: int) -> DataFrame:
    """Return ``days`` (epoch days, ascending) and clipped ``returns`` per symbol with at least ``min_returns`` returns.

    Silver has one row per symbol and date, so vector length is bounded by the number of calendar days.
    """
    entry = struct(
        unix_date("date").alias("day"),
        clip(col("return_pct"), RETURN_LIMIT_PCT).alias("value"),
    )
    vectors = (
        compute_returns(silver)
        .groupBy("symbol")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    eligible = vectors.filter(size("entries") >= min_returns)
    return eligible.select(
        "symbol",
        col("entries.day").alias("days"),
        col("entries.value").alias("returns"),
    )


def iter_dense_blocks(
    vectors: pa.RecordBatch, calendar: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield sparse vectors as dense matrices of bounded size: one row per vector, one column per ``calendar`` day."""
    rows_per_block = max(_BLOCK_CELLS // len(calendar), 1)
    for chunk in (
        vectors.slice(start, rows_per_block)
        for start in range(0, len(vectors), rows_per_block)
    ):
        row_indices = np.repeat(np.arange(len(chunk)), chunk["days"].value_lengths())
        block = np.zeros((len(chunk), len(calendar)))
        block[row_indices, calendar.searchsorted(chunk["days"].flatten())] = chunk[
            "returns"
        ].flatten()
        yield block

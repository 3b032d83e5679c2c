"""Skew-resistant pair generation within buckets, splitting large buckets across tasks."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from quotelake.sources.scratch import materialize

# Approximate maximum number of rows on each side of a tile.
TILE_ROWS = 1_000

_PAIR_BATCH_SIZE = 2**14


def tiled_join(
    left: DataFrame, right: DataFrame, id_col: str, condition: Column
) -> DataFrame:
    """Join ``left`` and ``right``, aliased ``a`` and ``b``, on ``bucket`` and ``condition``.

    ``id_col`` identifies the rows within a bucket, and the columns ``left_rows`` and ``right_rows`` give the
    bucket's size on each side. A bucket's cross product is split into a grid of tiles that shuffle separately:
    a left row is replicated to one row of tiles and a right row to one column, so each pair is compared exactly
    once. The condition is evaluated inside the join, so pairs that fail it are never emitted.
    """
    spark = left.sparkSession
    # Tiles are small but compute-heavy; an explicit partition count stops AQE from coalescing them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def num_tiles(side: str) -> Column:
        return ceil(col(f"{side}_rows") / TILE_ROWS)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.withColumn(f"{side}_tile", pmod(xxhash64(id_col), num_tiles(side)))
        replicated = salted.withColumn(
            f"{other_side}_tile", explode(sequence(lit(0), num_tiles(other_side) - 1))
        )
        return replicated.repartition(
            num_partitions, "bucket", "left_tile", "right_tile"
        )

    same_tile = expr(
        "a.bucket = b.bucket AND a.left_tile = b.left_tile AND a.right_tile = b.right_tile"
    )
    a = salt_and_replicate(left, "left", "right").alias("a")
    b = salt_and_replicate(right, "right", "left").alias("b")
    return a.join(b, same_tile & condition)


def replicate_to_tiles(members: DataFrame, id_col: str) -> DataFrame:
    """Replicate the rows of each ``bucket`` so that every pair of them is compared in exactly one ``tile``.

    An oversized bucket is split into blocks by hashing ``id_col``. A tile holds either one block, on ``side`` 0,
    or two blocks, on sides -1 and 1.
    """
    skewed_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > TILE_ROWS)
    )
    num_blocks = coalesce(ceil(col("count") / TILE_ROWS), lit(1))
    replicated = members.join(skewed_buckets, "bucket", "left").withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    block = pmod(xxhash64(id_col), num_blocks)
    other_block = col("other")
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return replicated.select(
        *members.columns,
        tile.alias("tile"),
        signum(block - other_block).cast("tinyint").alias("side"),
    )


def iter_tile_pairs(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's pairs in bounded batches. Expects whole tiles, sorted by tile and side."""
    row_idx = np.arange(len(tiles))
    tile_ends = tiles.searchsorted(tiles, "right")
    right_cumsum = np.cumsum(sides > 0)
    # Row i is paired with the last pair_counts[i] rows of its tile.
    pair_counts = np.where(
        sides == 0,
        tile_ends - row_idx - 1,
        (right_cumsum[tile_ends - 1] - right_cumsum) * (sides < 0),
    )
    for batch_idx in np.split(
        row_idx, np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
    ):
        counts = pair_counts[batch_idx]
        yield batch_idx.repeat(counts), np.arange(counts.sum()) + (
            tile_ends[batch_idx] - counts.cumsum()
        ).repeat(counts)

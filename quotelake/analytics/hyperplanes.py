"""Cosine similarity search using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Each signature bit records which side of one hyperplane a vector lies on, so the expected fraction of
differing bits between two vectors is their angle divided by pi. Vectors collide only if they match on a whole
band of bits. Colliding pairs are filtered by Hamming distance and then verified with the exact similarity.

Each band costs one shuffled row per vector, while a collision costs only a few bit operations within a task.
Bands are therefore kept narrow, so that few of them are needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    sqrt,
    transform,
    xxhash64,
)

from quotelake.analytics.pairs import replicate_to_tiles, iter_tile_pairs
from quotelake.analytics.vectors import iter_dense_blocks
from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.measures import array_sum
from quotelake.sources.scratch import materialize_with_metrics

# Cap on a vector's expected collisions with unrelated vectors per band. Affects performance, not recall.
MAX_RANDOM_COLLISIONS = 256

_SIGNATURE_WORDS = 16
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
# Comparing this many signature words is enough to reject most unrelated pairs.
_PREFILTER_WORDS = 4
# Whole tiles are sent to Python in groups (packs) of about this many rows.
_PACK_ROWS, _PACKS_PER_TASK = 10_000, 25
_SEED = 20_240_506
# Approximate sample size for estimating bit agreement between unrelated vectors. Affects performance, not recall.
_SAMPLE_VECTORS = 1_000


def find_similar_vectors(
    vectors: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` whose cosine ``similarity`` is at least ``threshold``.

    ``vectors`` has an ``id``, ascending ``days`` and their ``returns``, not all zero. There are no false
    positives. A pair exactly at the threshold is missed with a probability of about ``miss_rate``, and more
    similar pairs far less often.
    """
    hashed_vectors, metrics = materialize_with_metrics(with_signatures(vectors))
    pairs = _find_candidate_pairs(
        hashed_vectors, metrics["rows"], math.acos(threshold) / math.pi, miss_rate
    )
    for side in "ab":
        side_vectors = hashed_vectors.select(
            *(col(name).alias(f"{name}_{side}") for name in ("id", "days", "returns"))
        )
        pairs = pairs.join(side_vectors, f"id_{side}")
    scored = with_pushdown_barrier(pairs, similarity=_cosine_similarity())
    return scored.filter(col("similarity") >= threshold).select(
        "id_a", "id_b", "similarity"
    )


def with_signatures(vectors: DataFrame) -> DataFrame:
    """Add each vector's LSH ``signature``, using one matrix multiplication per block of vectors."""

    def generate_plane_coordinates(day: int) -> np.ndarray:
        """Generate every hyperplane's coordinate for ``day``, seeded by the day so tasks agree without a broadcast."""
        return np.random.default_rng([_SEED, int(day) + 2**31]).standard_normal(
            _SIGNATURE_BITS
        )

    def append_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calendar = np.unique(batch["days"].flatten())
            planes = np.stack([generate_plane_coordinates(day) for day in calendar])
            words = [
                np.packbits(block @ planes > 0).view(np.int64)
                for block in iter_dense_blocks(batch, calendar)
            ]
            signatures = pa.FixedSizeListArray.from_arrays(
                np.concatenate(words), _SIGNATURE_WORDS
            )
            yield batch.append_column(
                "signature", signatures.cast(pa.list_(pa.int64()))
            )

    return vectors.mapInArrow(
        append_signatures,
        f"{vectors.schema.toNullable().toDDL()}, signature array<bigint>",
    )


def choose_band_width(
    hashed_vectors: DataFrame, vectors: int, bit_diff_rate: float
) -> int:
    """Return the smallest band width that keeps expected random collisions per vector within ``MAX_RANDOM_COLLISIONS``.

    Symbols are correlated with the market, so even unrelated ones agree on more than half of their bits. The actual
    agreement is estimated from a sample.
    """
    is_sampled = pmod(xxhash64("id"), lit(max(vectors, 1))) < _SAMPLE_VECTORS
    words = (
        hashed_vectors.filter(is_sampled)
        .select(explode("signature"))
        .toArrow()[0]
        .to_numpy()
    )
    signs = (
        2
        * np.unpackbits(words.view(np.uint8))
        .reshape(-1, _SIGNATURE_BITS)
        .astype(np.float32)
        - 1
    )
    distances = ((_SIGNATURE_BITS - signs @ signs.T) / 2)[
        np.triu_indices(len(signs), 1)
    ].astype(np.int64)
    unrelated_distances, pair_counts = np.unique(
        distances[distances > _max_hamming_distance(bit_diff_rate)], return_counts=True
    )
    width = 1
    while vectors * (
        pair_counts @ (1 - unrelated_distances / _SIGNATURE_BITS) ** width
    ) > MAX_RANDOM_COLLISIONS * len(distances):
        width += 1
    return width


def assign_lsh_buckets(hashed_vectors: DataFrame, masks: Column) -> DataFrame:
    """Return one row per vector and ``band``, with the vector's ``signature`` and LSH ``bucket``."""
    masked_words_sql = ", ".join(
        f"signature[{word}] & mask[{word}]" for word in range(_SIGNATURE_WORDS)
    )
    banded = hashed_vectors.select(
        "id", "signature", posexplode(masks).alias("band", "mask")
    )
    return banded.selectExpr(
        "id", "signature", "band", f"xxhash64(band, {masked_words_sql}) AS bucket"
    )


def band_masks(width: int, count: int) -> Column:
    """Return a constant column of ``count`` random signature masks, each with ``width`` bits set."""
    return from_json(
        lit(str(_generate_band_masks(width, count).view(np.int64).tolist())),
        "array<array<bigint>>",
    )


def _generate_band_masks(width: int, count: int) -> np.ndarray:
    mask_bits = np.tile(np.arange(_SIGNATURE_BITS) < width, (count, 1))
    return np.packbits(
        np.random.default_rng(_SEED).permuted(mask_bits, axis=1), axis=1
    ).view(np.uint64)


def _find_candidate_pairs(
    hashed_vectors: DataFrame, vectors: int, bit_diff_rate: float, miss_rate: float
) -> DataFrame:
    """Return pairs that collide in a band and pass the Hamming filter, each emitted only from its first such band."""
    width = choose_band_width(hashed_vectors, vectors, bit_diff_rate)
    num_bands = math.ceil(-math.log(miss_rate) / (1 - bit_diff_rate) ** width)
    masks = _generate_band_masks(width, num_bands)

    def compare_signatures(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by([("tile", "ascending"), ("side", "ascending")])
        signatures = (
            pack["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, _SIGNATURE_WORDS)
        )
        prefilter_words = signatures.T[:_PREFILTER_WORDS].copy()
        bands = pack["band"].to_numpy()
        matches = []
        for a, b in iter_tile_pairs(pack["tile"].to_numpy(), pack["side"].to_numpy()):
            distances = np.zeros(len(a), np.uint16)
            for word in prefilter_words:
                distances += np.bitwise_count(
                    word.take(a, mode="clip") ^ word.take(b, mode="clip")
                )
            pair_idx = np.flatnonzero(
                distances <= _max_hamming_distance(bit_diff_rate, 64 * _PREFILTER_WORDS)
            )
            diff_bits = signatures[a[pair_idx]] ^ signatures[b[pair_idx]]
            is_close = np.bitwise_count(diff_bits).sum(axis=1) <= _max_hamming_distance(
                bit_diff_rate
            )
            pair_idx = pair_idx[is_close]
            pair_idx = pair_idx[
                _is_first_collision(diff_bits[is_close], bands[a[pair_idx]], masks)
            ]
            matches.append((a[pair_idx], b[pair_idx]))
        return pa.table(
            [pack["id"].take(row_idx) for row_idx in np.concatenate(matches, axis=1)],
            ["a", "b"],
        )

    num_packs = max(math.ceil(vectors * num_bands / _PACK_ROWS), 1)
    # Tiles are small but compute-heavy; an explicit partition count stops AQE from coalescing them.
    num_partitions = max(
        hashed_vectors.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_packs / _PACKS_PER_TASK),
    )
    tiles = replicate_to_tiles(
        assign_lsh_buckets(hashed_vectors, band_masks(width, num_bands)), "id"
    ).drop("bucket")
    repartitioned = tiles.withColumn("pack", pmod("tile", lit(num_packs))).repartition(
        num_partitions, "pack"
    )
    candidates = repartitioned.groupBy("pack").applyInArrow(
        compare_signatures, hashed_vectors.selectExpr("id AS a", "id AS b").schema
    )
    return candidates.select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b")
    )


def _is_first_collision(
    diff_bits: np.ndarray, bands: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Given each pair's XORed signatures and current band, return whether it collides in no earlier band."""
    is_first = np.ones(len(bands), bool)
    pending_idx = np.arange(len(bands))
    for band, mask in enumerate(masks):
        pending_idx = pending_idx[bands[pending_idx] > band]
        if not len(pending_idx):
            break
        is_first[pending_idx] = (diff_bits[pending_idx] & mask).any(axis=1)
        pending_idx = pending_idx[is_first[pending_idx]]
    return is_first


def _max_hamming_distance(
    bit_diff_rate: float, num_bits: int = _SIGNATURE_BITS
) -> float:
    """Return the Hamming distance over ``num_bits`` bits that a pair at the threshold almost never exceeds."""
    expected = num_bits * bit_diff_rate
    return expected + 5 * math.sqrt(expected)


def _cosine_similarity() -> Column:
    """Return the cosine similarity of the two vectors in the columns suffixed ``_a`` and ``_b``."""
    a, b = (map_from_arrays(f"days_{side}", f"returns_{side}") for side in "ab")
    products = map_values(map_zip_with(a, b, lambda _, x, y: coalesce(x * y, lit(0.0))))
    sq_norm_a, sq_norm_b = (
        array_sum(transform(f"returns_{side}", lambda value: value * value))
        for side in "ab"
    )
    return array_sum(products) / sqrt(sq_norm_a * sq_norm_b)

"""Cluster symbols into peer groups by price level, liquidity and median absolute daily return."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    ln,
    log1p,
    rint,
    size,
    sort_array,
    stddev_pop,
    when,
)

from quotelake.analytics.returns import with_returns
from quotelake.errors import LakeError
from quotelake.functions.measures import clip, median_of_sorted, is_non_constant
from quotelake.sources.scratch import materialize_with_metrics

FEATURES = ("log_price", "log_volume", "typical_move")

_SCALED_FEATURES = tuple(f"standard_{name}" for name in FEATURES)
# Histogram bins are 0.5 standard deviations wide and clipped at +/-4, giving at most 17**3 cells.
_BINS_PER_STDDEV = 2
_MAX_BIN_INDEX = 8
_NUM_RESTARTS = 30
_MAX_PASSES = 1_000
_SETTLED_SHIFT = 2e-3
# Round means for reproducibility: distributed floating-point aggregates vary slightly between runs.
_DECIMALS = 8


def build_symbol_features(silver: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute log mean price, log mean volume and median absolute return for each symbol with enough returns."""
    symbol_stats = (
        with_returns(silver)
        .groupBy("symbol")
        .agg(
            ln(avg("price")).alias("log_price"),
            log1p(avg("volume")).alias("log_volume"),
            sort_array(collect_list(F.abs("return_pct"))).alias("moves"),
        )
    )
    eligible = symbol_stats.filter(size("moves") >= min_returns)
    return eligible.withColumn("typical_move", median_of_sorted(col("moves"))).drop(
        "moves"
    )


def assign_segments(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each symbol a ``segment``, numbered by price level, using k-means on the standardized features.

    K-means is sensitive to initialization, and restarts on the full dataset would multiply the scans. The
    restarts therefore run on a small histogram, and only the best result is refined on all symbols. Unlike
    initializing from a sample, this gives the same segments regardless of input partitioning. Raises
    :class:`LakeError` if the centroids do not converge.
    """
    moments = {
        name: array(avg(name), when(is_non_constant(name), stddev_pop(name)))
        for name in FEATURES
    }
    features, metrics = materialize_with_metrics(features, **moments)
    if not metrics["rows"]:
        return features.withColumn("segment", lit(0))
    points = features.withColumns(
        {f"standard_{name}": _standardize(name, *metrics[name]) for name in FEATURES}
    )

    bin_indices = [
        clip(rint(col(feature) * _BINS_PER_STDDEV), _MAX_BIN_INDEX)
        for feature in _SCALED_FEATURES
    ]
    centroids = _select_initial_centroids(
        *_compute_group_means(points, array(*bin_indices)), num_segments
    )
    for _ in range(_MAX_PASSES):
        previous, (centroids, _) = centroids, _compute_group_means(
            points, _nearest_centroid(centroids)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _SETTLED_SHIFT
        ):
            return points.withColumn("segment", _nearest_centroid(centroids)).drop(
                *_SCALED_FEATURES
            )
    raise LakeError(f"the segments have not settled after {_MAX_PASSES} passes")


def _standardize(name: str, mean: float, stddev: float | None) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)


def _compute_group_means(
    points: DataFrame, key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the group means, in ascending order, and the group sizes. ``key`` must have bounded cardinality."""
    groups = (
        points.groupBy(key.alias("key"))
        .agg(*map(avg, _SCALED_FEATURES), count("*"))
        .drop("key")
    )
    group_stats = np.unique(np.array(groups.collect()).round(_DECIMALS), axis=0)
    return group_stats[:, :-1], group_stats[:, -1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to each row's standardized features."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        distance = " + ".join(
            f"pow({name} - ({x!r}D), 2)"
            for name, x in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        candidates.append(expr(f"struct({distance} AS distance, {index} AS number)"))
    return array_min(array(*candidates))["number"]


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run weighted k-means on the histogram cells several times and return the lowest-inertia centroids."""
    rng = np.random.default_rng(0)
    fits = []
    for _ in range(_NUM_RESTARTS):
        centroids = rng.choice(
            cells,
            min(num_segments, len(cells)),
            replace=False,
            p=weights / weights.sum(),
        )
        for _ in range(_MAX_PASSES):
            distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
            labels, previous = distances.argmin(axis=1), centroids
            centroids = np.array(
                [
                    np.average(cells[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
            if np.array_equal(centroids, previous):
                break
        fits.append((distances.min(axis=1) @ weights, np.unique(centroids, axis=0)))
    return min(fits, key=lambda fit: fit[0])[1]

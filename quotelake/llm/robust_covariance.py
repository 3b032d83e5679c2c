"""Distributed minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors whose covariance has the smallest
determinant, which makes it robust to extreme outliers (Rousseeuw and Van Driessen, 1999). It is found by *concentration
steps* (C-steps): select the vectors nearest to the current estimate and refit. A fixed ``floor`` regularizes the
variances throughout, which keeps estimates well defined for tiny groups and constant features (Boudt et al., 2020).

Groups are hash-partitioned into blocks of bounded size. Each block is fitted from several initial estimates, and the
best block estimate initializes its group. C-steps then continue over the whole group: each block computes partial
moments per distance bin, which are aggregated into the next estimate. No task holds more than one block at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    count_if,
    lit,
    pandas_udf,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotelake.llm.arrays import from_list_array, row_sums
from quotelake.sources.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 1024

_RANDOM_STARTS = 8
_BANDS_PER_DOUBLING = 32
# A group has converged once a C-step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3
_ESTIMATE_COLUMNS = "mean array<double>, covariance array<double>, log_det double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist().cdf(((value / dof) ** (1 / 3) - 1 + variance) / variance**0.5)


@dataclass(frozen=True)
class Estimate:
    """A mean vector and a positive definite covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, mean: Sequence[float], covariance: Sequence[float]) -> "Estimate":
        """Build an estimate from the flattened arrays stored in a table row."""
        return cls(np.asarray(mean), np.reshape(covariance, (len(mean), len(mean))))

    @property
    def log_det(self) -> float:
        """The log-determinant of the covariance matrix."""
        return float(np.linalg.slogdet(self.covariance)[1])

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each vector."""
        whitened = (vectors - self.mean) @ np.linalg.inv(
            np.linalg.cholesky(self.covariance)
        ).T
        return np.einsum("ij,ij->i", whitened, whitened)

    def as_row(self) -> dict[str, list]:
        """Return the estimate as the columns of a single-row table."""
        return {
            "mean": [self.mean],
            "covariance": [self.covariance.ravel()],
            "log_det": [self.log_det],
        }


@dataclass(frozen=True)
class McdConfig:
    """MCD settings: each feature's minimum standard deviation (``floor``) and the fraction of vectors to fit (``support``)."""

    floor: tuple[float, ...]
    support: float = 0.6

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.floor) <= 0:
            raise ValueError(
                "the support must be at least 0.5 and below 1, and the floor positive"
            )

    def estimate(self, moments: np.ndarray) -> Estimate:
        """Compute an estimate from the summed outer products of ``(1, *vector)``, correcting for the trimmed fraction."""
        dof = len(self.floor)
        consistency_factor = self.support / _chi_square_cdf(
            chi_square_quantile(self.support, dof), dof + 2
        )
        mean = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
        return Estimate(
            mean, consistency_factor * scatter + np.diag(np.square(self.floor))
        )

    def step(self, vectors: np.ndarray, current: Estimate) -> Estimate:
        """Run one C-step over in-memory vectors."""
        support_size = int(np.ceil(self.support * len(vectors)))
        nearest_indices = np.argpartition(
            current.squared_distances(vectors), support_size - 1
        )[:support_size]
        return self.estimate(_compute_moments(vectors[nearest_indices]))

    def search(self, vectors: np.ndarray) -> Estimate:
        """Run two C-steps from the median and from several random subsets, then iterate the best result to convergence."""
        rng = np.random.default_rng(0)
        initial_estimates = [
            Estimate(np.median(vectors, axis=0), np.diag(np.square(self.floor)))
        ]
        initial_estimates += [
            self.estimate(_compute_moments(rng.choice(vectors, len(self.floor) + 1)))
            for _ in range(_RANDOM_STARTS)
        ]
        best = min(
            (
                self.step(vectors, self.step(vectors, initial))
                for initial in initial_estimates
            ),
            key=lambda estimate: estimate.log_det,
        )
        while (
            candidate := self.step(vectors, best)
        ).log_det < best.log_det - _TOLERANCE / 10:
            best = candidate
        return best


def fit_robust_covariance(
    points_df: DataFrame, config: McdConfig, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit each group's ``mean`` and flattened ``covariance`` from materialized points (``id``, ``group``, ``vector``)."""

    def fit_block(rows: pa.Table) -> pa.Table:
        values, _ = from_list_array(rows.sort_by("id")["vector"])
        estimate = config.search(values.reshape(len(rows), -1))
        return pa.table(
            {"group": rows["group"][:1], "vectors": [values], **estimate.as_row()}
        )

    block_counts_df = materialize(
        points_df.groupBy("group").agg(ceil(count("*") / block_rows).alias("n_blocks"))
    )
    bucketed_df = points_df.join(block_counts_df, "group").withColumn(
        "block", pmod(xxhash64("id"), col("n_blocks"))
    )
    blocks = bucketed_df.repartition("group", "block").groupBy("group", "block")
    blocks = materialize(
        blocks.applyInArrow(
            fit_block, f"group long, vectors array<double>, {_ESTIMATE_COLUMNS}"
        )
    )

    # Single-block groups have already converged. The others have no group-wide log-determinant yet, so start at infinity.
    best_estimate = F.min(struct("log_det", "mean", "covariance")).alias("best")
    estimates_df = blocks.groupBy("group").agg(
        best_estimate, (count("*") == 1).alias("settled")
    )
    estimates_df = estimates_df.select("group", "best.*", "settled")
    estimates_df = estimates_df.withColumn(
        "log_det", when(col("settled"), col("log_det")).otherwise(float("inf"))
    )
    while True:
        estimates_df, metrics = materialize_with_metrics(
            estimates_df, moving=count_if(~col("settled"))
        )
        if not metrics["moving"]:
            return estimates_df.select("group", "mean", "covariance")
        updated_df = _run_concentration_step(
            blocks.select("group", "vectors"), estimates_df.where("NOT settled"), config
        )
        estimates_df = estimates_df.where("settled").unionByName(updated_df)


def with_mahalanobis_distance(
    points_df: DataFrame, estimates_df: DataFrame
) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each ``vector`` from its group's estimate."""

    @pandas_udf("array<array<double>>")
    def compute_whitening_matrices(
        means: pd.Series, covariances: pd.Series
    ) -> pd.Series:
        matrices = np.stack(covariances).reshape(len(means), len(means.iloc[0]), -1)
        return pd.Series(np.linalg.inv(np.linalg.cholesky(matrices)).tolist())

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    whitening_df = materialize(
        estimates_df.select(
            "group",
            "mean",
            compute_whitening_matrices("mean", "covariance").alias("whitening"),
        )
    )
    centred = zip_with("vector", "mean", lambda value, mean: value - mean)
    whitened_squares = transform(
        "whitening",
        lambda row: array_sum(zip_with(row, centred, lambda a, b: a * b)) ** 2,
    )
    return points_df.join(whitening_df, "group").select(
        *points_df.columns, sqrt(array_sum(whitened_squares)).alias("distance")
    )


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    augmented = np.column_stack((np.ones(len(vectors)), vectors))
    return augmented.T @ augmented


def _run_concentration_step(
    blocks_df: DataFrame, estimates_df: DataFrame, config: McdConfig
) -> DataFrame:
    """Run one distributed C-step over all blocks of the groups in ``estimates_df``.

    The distance bin (``band``) that contains the support cutoff is weighted proportionally, so no tie-breaking is
    needed. Bins are about 2% wide.
    """
    matrix_size = len(config.floor) + 1
    upper_indices = np.triu_indices(matrix_size)

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for block in (row for batch in batches for row in batch.itertuples()):
            vectors = block.vectors.reshape(-1, matrix_size - 1)
            squared_distances = Estimate.of(
                block.mean, block.covariance
            ).squared_distances(vectors)
            order = np.argsort(squared_distances)
            bins = np.floor(
                _BANDS_PER_DOUBLING * np.log2(squared_distances[order] + 1e-3)
            ).astype(np.int32)
            bins, bin_starts = np.unique(bins, return_index=True)
            augmented = np.column_stack((np.ones(len(order)), vectors[order]))
            bin_moments = row_sums(
                augmented[:, upper_indices[0]] * augmented[:, upper_indices[1]],
                np.append(bin_starts, len(order)),
            )
            yield pd.DataFrame(
                {
                    "group": block.group,
                    "before": block.log_det,
                    "band": bins,
                    "moments": list(bin_moments),
                }
            )

    def update_estimate(bins: pa.Table) -> pa.Table:
        bin_moments = from_list_array(bins.sort_by("band")["moments"])[0].reshape(
            len(bins), -1
        )
        counts = bin_moments[:, 0]
        remaining_support = np.ceil(config.support * counts.sum()) - (
            np.cumsum(counts) - counts
        )
        moments = np.zeros((matrix_size, matrix_size))
        moments[upper_indices] = moments.T[upper_indices] = (
            np.clip(remaining_support / counts, 0, 1) @ bin_moments
        )
        estimate = config.estimate(moments)
        converged = estimate.log_det > bins["before"][0].as_py() - _TOLERANCE
        return pa.table(
            {"group": bins["group"][:1], **estimate.as_row(), "settled": [converged]}
        )

    partial_moments_df = blocks_df.join(estimates_df, "group").mapInPandas(
        compute_partial_moments,
        "group long, before double, band int, moments array<double>",
    )
    summed_moments = array(
        *(F.sum(col("moments")[index]) for index in range(len(upper_indices[0])))
    )
    bins_df = partial_moments_df.groupBy("group", "before", "band").agg(
        summed_moments.alias("moments")
    )
    return bins_df.groupBy("group").applyInArrow(
        update_estimate, f"group long, {_ESTIMATE_COLUMNS}, settled boolean"
    )

"""Best-fit vector bin packing of tokenized document pieces into training sequences.

A sequence has three capacities: token count, piece count, and attention cost (the sum of squared piece lengths). Pieces
are placed in descending length order. Each goes to the sequence that satisfies all three limits and is left with the
smallest weighted norm of residual capacity. If none fits, a new sequence is opened.

Pieces are hash-partitioned into shards, so every shard has the same length distribution regardless of corpus skew. Each
shard is packed by a single task, which wastes about one sequence per shard compared with packing globally.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quotelake.llm.corpus import drop_null_ids, unique_column_name
from quotelake.sources.scratch import materialize_with_metrics

PIECES_PER_SHARD = 8192

_LENGTH_DESC_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits, and the ``weights`` applied to the three residuals when choosing the best fit.

    ``attention_share`` is the attention budget as a fraction of the cost of a single full-length piece. A piece that
    exceeds the budget by itself is not split further; it gets its own sequence.
    """

    tokens: int = 2048
    pieces: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.pieces) < 1
            or self.attention_share <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )

    @property
    def capacities(self) -> np.ndarray:
        """The capacity vector: token count, piece count and attention cost."""
        return np.array(
            [self.tokens, self.pieces, self.attention_share * self.tokens**2]
        )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` and any other columns).

    Offsets within a sequence start at 0 and have no gaps. Every row, including each duplicate, is placed once, and ties
    are broken by ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ``ValueError`` if a length is null or not between 1 and ``limits.tokens``.
    """
    row_id_col = unique_column_name(pieces, "row")
    # Materializing keeps the row ids stable, so only ids and lengths have to be sent to the Python workers.
    pieces_with_ids = (
        drop_null_ids(pieces)
        .drop("sequence_id", "offset")
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    has_invalid_length = ~coalesce(col("length").between(1, limits.tokens), lit(False))
    materialized, metrics = materialize_with_metrics(
        pieces_with_ids, misfits=count_if(has_invalid_length)
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces do not have between 1 and {limits.tokens} tokens"
        )
    n_shards = metrics["rows"] // pieces_per_shard + 1

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([*_LENGTH_DESC_SORT_KEYS, (row_id_col, "ascending")])
        sequence_ids, offsets = pack_best_fit(shard["length"].to_numpy(), limits)
        return pa.table(
            {
                row_id_col: shard[row_id_col],
                "sequence_id": sequence_ids * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    shard_id = pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    sharded_pieces = materialized.select(
        row_id_col, "doc_id", "piece", "length", shard_id.alias("shard")
    )
    # Rows are small but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    n_partitions = min(
        n_shards,
        int(materialized.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = sharded_pieces.repartition(n_partitions, "shard").groupBy("shard")
    return materialized.join(
        shards.applyInArrow(
            pack_shard, f"`{row_id_col}` long, sequence_id long, offset long"
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with the concatenated token ``ids`` and the ordered
    ``doc_ids`` and ``lengths`` of its pieces, which a trainer uses to build the attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the zero-based sequence id and the offset of each."""
    capacities = limits.capacities
    scales = np.array(limits.weights) / capacities**2
    residuals = np.empty((len(capacities), len(lengths)))
    open_sequences = np.empty(len(lengths), np.int64)
    sequence_ids = np.empty_like(open_sequences)
    offsets = np.empty_like(open_sequences)
    n_open = n_sequences = 0
    demands = np.column_stack(
        (lengths, np.ones(len(lengths)), lengths.astype(float) ** 2)
    )
    for index, demand in enumerate(demands):
        candidate_slots = (residuals[0, :n_open] >= demand[0]).nonzero()[0]
        remaining = residuals.take(candidate_slots, axis=1) - demand[:, None]
        norms = np.where(
            remaining.min(axis=0) >= 0, scales @ (remaining * remaining), np.inf
        )
        if len(candidate_slots) and norms[best := norms.argmin()] < np.inf:
            slot = candidate_slots[best]
        else:
            slot = n_open
            residuals[:, slot], open_sequences[slot] = capacities, n_sequences
            n_open, n_sequences = n_open + 1, n_sequences + 1
        sequence_ids[index], offsets[index] = (
            open_sequences[slot],
            limits.tokens - residuals[0, slot],
        )
        residuals[:, slot] -= demand
        if not residuals[0, slot]:
            n_open -= 1
            residuals[:, slot], open_sequences[slot] = (
                residuals[:, n_open],
                open_sequences[n_open],
            )
    return sequence_ids, offsets

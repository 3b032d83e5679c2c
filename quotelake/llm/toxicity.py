"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

A text's terms are the distinct 32-bit hashes of its words and their stems. Each term has a linear weight and a
low-rank factor vector, and each pair of terms contributes the dot product of their vectors. The model can therefore
learn that an insult combined with the name of a group is toxic while neither is on its own, an interaction that a
linear model cannot express.

Training uses every term in the training texts, with no univariate feature selection. Lasso penalties keep
uninformative weights and vectors at exactly zero, so the model stores only the terms with nonzero parameters.

Spark builds the mini-batches. Gradient descent holds only the parameters and one mini-batch in memory at a time.
"""

import io
import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from quotelake.llm.arrays import (
    GOLDEN_GAMMA,
    unique_per_row,
    from_list_array,
    lengths_to_offsets,
    row_sums,
    sigmoid,
    to_list_array,
)
from quotelake.llm.corpus import bounded_sample, select_texts
from quotelake.llm.optimizer import SparseAdaGrad
from quotelake.llm.sparse_joins import KeyFilter, anti_join_documents
from quotelake.llm.words import (
    ALPHANUMERIC,
    Spans,
    TextBlock,
    release_memory,
    reuse_memory,
    text_blocks,
)
from quotelake.sources.scratch import materialize_with_metrics, materialized

TOXICITY_THRESHOLD = 0.7
# Each label takes nine bytes. Above this limit, a shuffle join replaces the broadcast join.
MAX_BROADCAST_LABELS = 2_000_000

# A four-byte prefix is too short to stem a compound word or a word with non-ASCII letters.
_STEM_BYTES = (4, 6)
# A parameter's step size is proportional to its scale and its penalty inversely proportional (adaptive lasso, Zou
# 2006). A weight's scale grows with its term's marginal log odds ratio, and a vector's with its document frequency.
# Both are smoothed with this many pseudo-documents at the base toxicity rate. Scales are never zero.
_PRIOR_TEXTS = 5
_LEAST_SCALE = 0.1
_PAIR_SCALE = 0.25
_FIRST_LENGTH = 0.03
_LEANING_POWER, _RIDGE = 3, 2.0
_BATCHES_PER_FETCH = 3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training limits and hyperparameters.

    ``max_examples`` caps the number of labelled texts used for training. The first half of the ``steps`` trains only
    the linear part, and the second half also trains the factors. A term's penalties grow with the square root of its
    document frequency, as the gradient of a noise term does, so rare and common terms need equally strong evidence.
    """

    max_examples: int = 50_000
    rank: int = 8
    steps: int = 600
    batch_size: int = 512
    learning_rate: float = 2.0
    weight_penalty: float = 0.02
    factor_penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A sparse model: a one-element ``bias`` and the ``weights`` and ``factors`` of ``terms``. Other terms are zero."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self,
        indices: np.ndarray,
        offsets: np.ndarray,
        term_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log odds of each text, given its ``indices`` into ``terms``.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2, then divided by the
        square root of the text's term count. Pass ``term_counts`` if the texts have terms that ``indices`` omits.
        """
        term_counts = np.diff(offsets) if term_counts is None else term_counts
        factor_sums, squared_norm_sums = self._vector_sums(indices, offsets)
        interactions = (_squares(factor_sums) - squared_norm_sums) / 2
        return (
            self.bias
            + row_sums(self.weights[indices], offsets)
            + interactions / np.sqrt(np.maximum(term_counts, 1))
        )

    def gradients(
        self, indices: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        errors = (sigmoid(self.logits(indices, offsets)) - labels) / len(labels)
        term_counts = np.diff(offsets)
        pair_errors = errors / np.sqrt(np.maximum(term_counts, 1))
        weighted_sums = self._vector_sums(indices, offsets)[0] * pair_errors[:, None]
        by_text = (errors, pair_errors, *weighted_sums.T)
        by_term = np.stack(
            [
                np.bincount(indices, values.repeat(term_counts), len(self.terms))
                for values in by_text
            ]
        )
        return [
            errors.sum(keepdims=True),
            by_term[0],
            (by_term[2:] - by_term[1] * self.factors.T).T,
        ]

    def _vector_sums(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum each text's factor vectors and their squared norms. Most vectors are zero and are skipped."""
        squared_norms = _squares(self.factors)
        nonzero = np.flatnonzero((squared_norms > 0)[indices])
        indices = indices[nonzero]
        offsets = np.searchsorted(nonzero, offsets)
        return row_sums(self.factors.take(indices, axis=0), offsets), row_sums(
            squared_norms[indices], offsets
        )


class _Batch(NamedTuple):
    """A mini-batch: its sorted distinct ``terms``, each text's indices into them (``present``), and the labels."""

    terms: np.ndarray
    present: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def packed(self) -> bytes:
        """Serialize the batch in the format that :meth:`read` expects."""
        buffer = io.BytesIO()
        for values in self:
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def read(cls, path: Path) -> "_Batch":
        """Load a serialized batch from a file."""
        with path.open("rb") as stream:
            return cls(*(np.load(stream) for _ in cls._fields))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> FactorizationMachine:
    """Train the model on the documents that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and a document with conflicting labels counts as toxic. Duplicate document rows count as
    separate examples. If no document is labelled, the model scores every text 0.5.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels, metrics = materialize_with_metrics(
        doc_labels.agg(F.max(col("toxic").cast("int") != 0).alias("toxic"))
    )
    if metrics["rows"] <= MAX_BROADCAST_LABELS:
        labelled = select_texts(docs).join(broadcast(doc_labels), "doc_id")
    else:
        labelled = KeyFilter.of(doc_labels, "doc_id", metrics["rows"]).possible(
            select_texts(docs), "doc_id"
        )
        labelled = labelled.join(doc_labels, "doc_id")
    rng = np.random.default_rng(config.seed)
    with (
        materialized(
            labelled.withColumn("row", monotonically_increasing_id())
        ) as examples,
        _spool_batches(_build_mini_batches(examples, config, rng)) as batches,
    ):
        release_memory()
        return _fit(batches, config, rng)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each row's full text. An empty text is scored from the bias alone."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(model.terms)
        for block in text_blocks(batches):
            terms, offsets = _extract_terms(block)
            indices = vocabulary.get_indexer(terms)
            known_terms = indices[indices >= 0], lengths_to_offsets(
                row_sums(indices >= 0, offsets)
            )
            scores = sigmoid(model.logits(*known_terms, np.diff(offsets)))
            yield pa.record_batch({"doc_id": block.rows["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return anti_join_documents(
        docs, score_toxicity(docs, model).where(col("score") >= threshold)
    )


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _extract_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and stem hashes of each text as a ragged array (values, offsets)."""
    words = block.words(ALPHANUMERIC)
    lowercased = block.lower()
    stems = (
        Spans(words.starts, np.minimum(words.ends, words.starts + size), words.offsets)
        for size in _STEM_BYTES
    )
    hashes = [
        lowercased.hashes(words),
        *(lowercased.hashes(spans) + GOLDEN_GAMMA for spans in stems),
    ]
    terms = np.column_stack([column.astype(np.int32) for column in hashes])
    return unique_per_row(terms.ravel(), len(hashes) * words.offsets)


def _encode_examples(examples: DataFrame) -> DataFrame:
    """Replace each example's text with its hashed ``terms``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.rows.select(["batch", "place", "toxic"]).append_column(
                "terms", to_list_array(*_extract_terms(block))
            )

    return examples.mapInArrow(
        encode, "batch long, place long, toxic boolean, terms array<int>"
    )


def _build_mini_batches(
    examples: DataFrame, config: ToxicityTrainingConfig, rng: np.random.Generator
) -> DataFrame:
    """Randomly assign examples to mini-batches by ``row`` id. Return each ``batch`` with its serialized ``content``."""
    sample = bounded_sample(
        examples.select("doc_id", "row"), config.max_examples, examples.count()
    )
    row_ids = rng.permutation(sample.toArrow()["row"].to_numpy().copy())
    sizes = [
        len(chunk)
        for chunk in np.array_split(
            row_ids, max(math.ceil(len(row_ids) / config.batch_size), 1)
        )
    ]
    assignments = pa.table(
        {
            "row": row_ids,
            "batch": np.arange(len(sizes)).repeat(sizes),
            "place": np.arange(len(row_ids)),
        }
    )

    def serialize_batch(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        hashes, offsets = from_list_array(group["terms"])
        terms, indices = np.unique(hashes, return_inverse=True)
        batch = _Batch(
            terms, indices.astype(np.int32), offsets, group["toxic"].to_numpy()
        )
        return pa.table({"batch": group["batch"][:1], "content": [batch.packed()]})

    encoded = _encode_examples(
        examples.join(
            broadcast(examples.sparkSession.createDataFrame(assignments)), "row"
        )
    )
    encoded = encoded.repartition(math.ceil(len(sizes) / _BATCHES_PER_FETCH), "batch")
    return encoded.groupBy("batch").applyInArrow(
        serialize_batch, "batch long, content binary"
    )


@contextmanager
def _spool_batches(batches: DataFrame) -> Iterator[list[Path]]:
    """Spool batches to temporary files and yield the paths in order. Fetches a few at a time, once for all epochs."""
    with tempfile.TemporaryDirectory() as temp_dir:
        paths = {}
        for batch_id, content in batches.toLocalIterator(prefetchPartitions=True):
            paths[batch_id] = Path(temp_dir, str(batch_id))
            paths[batch_id].write_bytes(content)
        yield [paths[batch_id] for batch_id in sorted(paths)]


def _count_terms(
    batches: list[Path],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the sorted vocabulary, its overall and toxic document frequencies, and the smoothed toxicity rate."""
    terms = np.zeros(0, np.int32)
    for batch in map(_Batch.read, batches):
        terms = np.append(terms, batch.terms)
        terms = unique_per_row(terms, np.array([0, len(terms)]))[0]
    doc_freqs, toxic_freqs = np.zeros((2, len(terms)), np.int64)
    class_counts = np.ones(2, np.int64)
    for batch_terms, indices, offsets, labels in map(_Batch.read, batches):
        rows = terms.searchsorted(batch_terms)
        doc_freqs[rows] += np.bincount(indices)
        toxic_freqs[rows] += np.bincount(
            indices[labels.repeat(np.diff(offsets))], minlength=len(rows)
        )
        class_counts += np.bincount(labels, minlength=2)
    return terms, doc_freqs, toxic_freqs, class_counts[1] / class_counts.sum()


def _fit(
    batches: list[Path], config: ToxicityTrainingConfig, rng: np.random.Generator
) -> FactorizationMachine:
    """Run mini-batch gradient descent on the summed loss. Weights train first, so interactions fit the residual."""
    reuse_memory()
    terms, doc_freqs, toxic_freqs, prior = _count_terms(batches)
    log_odds_ratios = _logit(
        (toxic_freqs + _PRIOR_TEXTS * prior) / (doc_freqs + _PRIOR_TEXTS)
    ) - _logit(prior)
    weight_scales = _LEAST_SCALE + np.abs(log_odds_ratios) ** _LEANING_POWER / 4
    factor_scales = doc_freqs / (doc_freqs + _PRIOR_TEXTS)
    bias = SparseAdaGrad(np.array([[_logit(prior)]]), np.ones(1))
    weights = SparseAdaGrad(np.zeros((len(terms), 1)), weight_scales, _RIDGE)
    factors = SparseAdaGrad(
        rng.standard_normal((len(terms), config.rank), "f4"),
        _PAIR_SCALE * factor_scales,
    )
    factors.values *= _FIRST_LENGTH * factor_scales[:, None]
    phase_steps = max(config.steps // 2, len(batches))
    for step in range(-phase_steps, phase_steps) if batches else ():
        batch_terms, indices, offsets, labels = _Batch.read(
            batches[step % len(batches)]
        )
        rows, indices, progress = (
            terms.searchsorted(batch_terms),
            indices.astype(np.intp),
            step / phase_steps,
        )
        vectors = (
            factors.values.take(rows, axis=0) if step >= 0 else np.zeros((len(rows), 0))
        )
        batch_model = FactorizationMachine(
            batch_terms, bias.values[0], weights.values.take(rows), vectors
        )
        grads = [
            len(labels) * mean_grad
            for mean_grad in batch_model.gradients(indices, offsets, labels)
        ]

        # Prorate each term's penalty by the fraction of its documents that are in this batch.
        penalty_scales = np.bincount(indices) / np.sqrt(doc_freqs[rows])
        learning_rate = config.learning_rate * min(1, 2 * (1 - progress))
        bias.step(np.array([0]), grads[0][:, None], np.zeros(1), learning_rate)
        weights.step(
            rows,
            grads[1][:, None],
            config.weight_penalty * penalty_scales,
            learning_rate,
        )
        if step >= 0:
            # Warm up the penalty: small vectors have small gradients, so the full penalty would zero them out
            # before any interaction is learned.
            penalty = config.factor_penalty * min(1, 3 * progress) ** 2
            factors.step(rows, grads[2], penalty * penalty_scales, learning_rate)
    nonzero = weights.values.any(axis=1) | factors.values.any(axis=1)
    return FactorizationMachine(
        terms[nonzero],
        bias.values[0],
        weights.values[nonzero, 0],
        factors.values[nonzero],
    )

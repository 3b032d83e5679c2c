"""A document quality classifier trained with weak supervision, without manual labels.

Heuristic labelling functions vote on each document's statistics, and a label model combines the votes into the
probability that the document is high quality (see ``weak_labels``). These probabilities are the training targets for a
linear model over hashed word and word-shape features. The linear model does not use the votes as features, so it can
also score texts on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from quotelake.llm.arrays import (
    GOLDEN_GAMMA,
    unique_per_row_with_counts,
    from_list_array,
    mix64,
    offsets_to_row_ids,
    row_sums,
    sigmoid,
    take_rows,
    to_list_array,
)
from quotelake.llm.corpus import bounded_sample, select_texts
from quotelake.llm.optimizer import Adam
from quotelake.llm.text_statistics import compute_text_statistics
from quotelake.llm.weak_labels import (
    LabelModel,
    LabellingFunction,
    apply_labelling_functions,
    fit_label_model,
)
from quotelake.llm.words import TextBlock, find_repeated_ngrams, text_blocks
from quotelake.sources.scratch import materialize, materialize_with_metrics

# SQL predicates over the output columns of ``compute_text_statistics``.
LABELLING_FUNCTIONS = {
    "length": LabellingFunction(bad="n_words < 10", good="n_words >= 50"),
    "word_length": LabellingFunction(
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars BETWEEN 4 * n_words + 1 AND 7 * n_words",
    ),
    "symbols": LabellingFunction(
        bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.01 * n_words"
    ),
    "capitals": LabellingFunction(
        bad="n_upper > 0.2 * word_chars", good="n_upper BETWEEN 1 AND 0.06 * word_chars"
    ),
    "sentences": LabellingFunction(
        bad="n_stops > 0.4 * n_words OR 100 * (n_stops + 1) < n_words",
        good="n_words BETWEEN 4 * n_stops + 1 AND 40 * n_stops",
    ),
    "letters": LabellingFunction(
        bad="n_symbols + n_digits + n_stops > 0.1 * word_chars + 20",
        good="n_symbols + n_digits + n_stops < 0.05 * word_chars",
    ),
    "repeated_lines": LabellingFunction(
        bad="n_dup_lines > 0.3 * n_lines", good="n_dup_lines = 0 AND n_lines >= 3"
    ),
    "repeated_phrases": LabellingFunction(
        bad="n_repeat_words > 0.2 * n_words", good="n_repeat_words < 0.02 * n_words"
    ),
    "stutter": LabellingFunction(
        bad="n_echo_words > 0.1 * n_words + 1", good="n_echo_words < 0.03 * n_words"
    ),
    "prose": LabellingFunction(
        bad="n_words - n_repeat_words - n_echo_words - n_symbols - n_stops < greatest(0.5 * n_words, 7)",
        good="n_words - n_repeat_words - n_echo_words - n_symbols - n_stops >= 0.65 * n_words",
    ),
}

# Word shapes preserve punctuation but map lowercase letters and non-ASCII bytes to "a", uppercase to "A", digits to "0".
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[128:] = ord("a")
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Labelling functions and scorer hyperparameters. The scorer is trained on at most ``max_examples`` documents."""

    labellers: Mapping[str, LabellingFunction] = field(
        default_factory=LABELLING_FUNCTIONS.copy
    )
    max_examples: int = 20_000
    feature_bits: int = 16
    steps: int = 400
    batch_size: int = 256
    learning_rate: float = 0.3
    penalty: float = 1e-6
    seed: int = 0


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression model with a single-element ``bias`` and one entry in ``weights`` per hashed feature."""

    bias: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, feature_ids: np.ndarray, feature_values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each text is high quality, given its sparse features in CSR layout."""
        return sigmoid(
            self.bias + row_sums(self.weights[feature_ids] * feature_values, offsets)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted label model and scorer, with their training data: ``votes`` and ``weak_label`` per ``doc_id``."""

    label_model: LabelModel
    scorer: LinearScorer
    weak_labels: DataFrame


def train_quality_classifier(
    docs: DataFrame, config: QualityTrainingConfig = QualityTrainingConfig()
) -> QualityClassifier:
    """Fit the label model on all documents, deduplicated by ``doc_id``, and the scorer on a bounded sample.

    If ``docs`` is empty, the resulting scorer returns 0.5 for every text with at least one word.
    """
    votes_df = compute_text_statistics(docs).select(
        "doc_id", apply_labelling_functions(config.labellers).alias("votes")
    )
    votes_df, metrics = materialize_with_metrics(votes_df.dropDuplicates(["doc_id"]))
    label_model = fit_label_model(votes_df, len(config.labellers))
    weak_labels = votes_df.withColumn("weak_label", label_model.posterior(col("votes")))
    feature_bits = config.feature_bits

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            feature_ids, feature_values, offsets = _extract_features(
                block, feature_bits
            )
            rows = block.rows.select(["doc_id", "weak_label"]).append_column(
                "features", to_list_array(feature_ids, offsets)
            )
            yield rows.append_column("shares", to_list_array(feature_values, offsets))

    targets_df = materialize(
        bounded_sample(weak_labels.drop("votes"), config.max_examples, metrics["rows"])
    )
    examples_df = select_texts(docs).join(broadcast(targets_df), "doc_id")
    features_df = examples_df.mapInArrow(
        featurize_batches,
        "doc_id long, weak_label double, features array<int>, shares array<float>",
    )
    sample = features_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    return QualityClassifier(label_model, _fit_scorer(sample, config), weak_labels)


def score_quality(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Return a quality ``score`` from 0 to 1 for each row's full text. Texts with no words score 0."""
    feature_bits = len(scorer.weights).bit_length() - 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            feature_ids, feature_values, offsets = _extract_features(
                block, feature_bits
            )
            scores = scorer.probabilities(feature_ids, feature_values, offsets) * (
                np.diff(offsets) > 0
            )
            yield pa.record_batch({"doc_id": block.rows["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _extract_features(
    block: TextBlock, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids, their values (``sqrt(count / n_words)``) and the row offsets.

    Each word yields three hashed features: the lowercased word, the shape of its first and last two bytes, and a context
    feature that combines the text's length bucket with whether the trigram starting here occurred earlier in the text.
    """
    words = block.words()
    text_bytes = np.frombuffer(block.data, np.uint8)
    row_ids = offsets_to_row_ids(words.offsets)
    hashes = block.lower().hashes(words)
    shape_positions = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = sum(
        _CHAR_SHAPE_TABLE[text_bytes[positions]] << np.uint64(8 * index + 8)
        for index, positions in enumerate(shape_positions)
    )
    is_repeat = find_repeated_ngrams(hashes, words.offsets, 3)
    contexts = 2 * np.minimum(words.counts // 10, 2)[row_ids] + is_repeat
    hashed_features = np.column_stack(
        (hashes, mix64(shapes), mix64(contexts.view(np.uint64) + GOLDEN_GAMMA))
    ) >> np.uint64(64 - feature_bits)
    feature_ids, counts, offsets = unique_per_row_with_counts(
        hashed_features.astype(np.int32).ravel(), 3 * words.offsets
    )
    return (
        feature_ids,
        np.sqrt(counts / words.counts[offsets_to_row_ids(offsets)]).astype(np.float32),
        offsets,
    )


def _fit_scorer(sample: pa.Table, config: QualityTrainingConfig) -> LinearScorer:
    """Fit the scorer to the weak labels with mini-batch Adam, minimizing L2-regularized cross-entropy."""
    (feature_ids, offsets), (feature_values, _) = from_list_array(
        sample["features"]
    ), from_list_array(sample["shares"])
    targets = sample["weak_label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    scorer = LinearScorer(np.zeros(1), np.zeros(2**config.feature_bits))
    optimizer = Adam([scorer.bias, scorer.weights], config.learning_rate, config.steps)
    for _ in range(config.steps if len(targets) else 0):
        batch = rng.choice(
            len(targets), min(config.batch_size, len(targets)), replace=False
        )
        indices, batch_offsets = take_rows(offsets, batch)
        errors = (
            scorer.probabilities(
                feature_ids[indices], feature_values[indices], batch_offsets
            )
            - targets[batch]
        ) / len(batch)
        gradients = np.bincount(
            feature_ids[indices],
            errors[offsets_to_row_ids(batch_offsets)] * feature_values[indices],
            len(scorer.weights),
        )
        optimizer.step(
            [errors.sum(keepdims=True), gradients + config.penalty * scorer.weights]
        )
    return scorer

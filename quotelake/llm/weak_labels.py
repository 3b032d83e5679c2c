"""Combining the votes of heuristic labellers whose accuracies nobody knows (Dawid and Skene, 1979).

A labeller votes ``GOOD`` or ``BAD``, or abstains. Given the true class, labellers are taken to vote independently.
Expectation-maximisation then finds, from their agreement alone, how often each of them is right on either class.
Abstaining says nothing; otherwise a clean corpus would be split into classes by which labellers stay silent.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit, when

from quotelake.llm.arrays import sigmoid

BAD, ABSTAIN, GOOD = -1, 0, 1
# The distinct patterns of votes are collected, and there are at most three to this power.
MAX_LABELLING_FUNCTIONS = 12

# Imagined votes (bad, good) on each class (bad, good). They keep every chance above zero and say that a labeller is
# right more often than wrong, which also decides which class is the good one.
_PRIOR_VOTES = np.array([[0.5, 0.25], [0.25, 0.5]])
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic as two SQL conditions. ``bad`` goes first, and where neither holds the labeller abstains."""

    bad: str
    good: str

    def vote(self) -> Column:
        """The vote on a row."""
        return (
            when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .cast("tinyint")
        )


@dataclass(frozen=True)
class LabelModel:
    """The share of good rows, and the ``chances`` of a cast vote by labeller, class and vote (both bad, good)."""

    good_share: float
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """How often each labeller is right when it does not abstain."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        return joint[:, 0, 0] + joint[:, 1, 1]

    @property
    def _evidence(self) -> np.ndarray:
        return np.insert(
            np.log(self.chances[:, 1] / self.chances[:, 0]), ABSTAIN - BAD, 0, axis=1
        )

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """The chance that a row is good, for each row of a matrix of votes."""
        return sigmoid(
            self._prior_log_odds
            + self._evidence[np.arange(votes.shape[1]), votes - BAD].sum(axis=1)
        )

    def posterior(self, votes: Column) -> Column:
        """:meth:`posteriors` for an array column."""
        terms = (
            lit(row)[votes[index] - BAD]
            for index, row in enumerate(self._evidence.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self._prior_log_odds))))


def apply_labelling_functions(labellers: Mapping[str, LabellingFunction]) -> Column:
    """The votes of all labellers on a row, as an array."""
    if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"there must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
        )
    return array(*(labeller.vote() for labeller in labellers.values()))


def fit_label_model(voted: DataFrame, n_labellers: int) -> LabelModel:
    """Fit the model to the ``votes`` of all rows. Their counts per pattern of votes are all that it needs.

    It starts by taking a row for bad if any labeller says so, and runs until the posteriors stop moving.
    """
    patterns = sorted(voted.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], np.int64).reshape(
        -1, n_labellers
    )
    counts = np.array([row["count"] for row in patterns], float)
    is_vote = votes[:, :, None] == np.array([BAD, GOOD])
    good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
    while True:
        by_class = np.stack((1 - good, good), axis=1) * counts[:, None]
        tallies = np.einsum("rc,rlv->lcv", by_class, is_vote) + _PRIOR_VOTES
        good_share = (by_class[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(good_share, tallies / tallies.sum(axis=2, keepdims=True))
        before, good = good, model.posteriors(votes)
        if counts @ np.abs(good - before) <= _TOLERANCE * counts.sum():
            return model

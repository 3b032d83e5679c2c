"""Linear models fitted with Spark ML and scored with native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit

from quotelake.sources.scratch import materialize_with_metrics

# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_and_score(
    examples: DataFrame,
    is_training: Column,
    features: Sequence[str],
    estimator: Estimator,
    prior: LinearModel,
) -> DataFrame:
    """Fit ``estimator`` to the ``label`` of the training examples and add a linear ``score`` to every example.

    The model is fitted even on a single example. Falls back to ``prior`` only if the training set is empty.
    """
    examples, training_metrics = materialize_with_metrics(
        examples, size=count_if(is_training)
    )
    model = prior
    if training_metrics["size"]:
        feature_vector = array_to_vector(array(*features)).alias("features")
        fitted = estimator.fit(
            examples.filter(is_training).select("label", feature_vector)
        )
        weights = fitted.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        model = LinearModel(
            round(fitted.intercept, _WEIGHT_DECIMALS),
            dict(zip(features, weights, strict=True)),
        )
    return examples.withColumn("score", model.score())

"""Predict the probability that a symbol's next price is higher."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    signum,
    sqrt,
    try_divide,
    zeroifnull,
)

from quotelake.analytics.returns import with_returns
from quotelake.analytics.vectors import RETURN_LIMIT_PCT
from quotelake.functions.measures import clip
from quotelake.functions.windows import symbol_window, trailing_window
from quotelake.models.linear import LinearModel, fit_and_score

FEATURES = (
    "direction",
    "strength",
    "earlier_strength",
    "persistence",
    "drift",
    "flat",
    "idle",
    "flat_share",
)

# Additive smoothing: shrink per-symbol statistics toward zero with this many neutral pseudo-observations.
_PRIOR_DAYS = 20


def build_direction_examples(silver: DataFrame) -> DataFrame:
    """Build the features and ``went_up`` label for each quote that has a previous and a next quote.

    To avoid look-ahead bias, features use only the symbol's rows up to the quote's own date.
    """
    clipped_return = col("move")
    direction = signum("move")
    smoothed_count = count(clipped_return).over(symbol_window()) + _PRIOR_DAYS
    rms_return = sqrt(avg(clipped_return * clipped_return).over(trailing_window(20)))
    returns = with_returns(silver).withColumn(
        "move", clip(col("return_pct"), RETURN_LIMIT_PCT)
    )
    signals = returns.withColumns(
        {
            "strength": zeroifnull(try_divide(clipped_return, rms_return)),
            "continued": direction * lag(direction).over(symbol_window()),
            "flat": (clipped_return == 0).cast("double"),
            "next_date": lead("date").over(symbol_window()),
            "went_up": lead("price").over(symbol_window()) > col("price"),
        }
    )
    examples = signals.withColumns(
        {
            "direction": direction,
            "earlier_strength": lag("strength").over(symbol_window()),
            "persistence": direction
            * zeroifnull(F.sum("continued").over(symbol_window()))
            / smoothed_count,
            "drift": F.sum(direction).over(symbol_window()) / smoothed_count,
            "idle": (col("volume") == 0).cast("double"),
            "flat_share": avg("flat").over(trailing_window(5)),
        }
    )
    labeled = examples.filter("move IS NOT NULL AND went_up IS NOT NULL")
    return labeled.select("symbol", "date", "next_date", "went_up", *FEATURES)


def backtest_direction(silver: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on data before ``cutoff`` and predict ``probability`` from that date onward."""
    examples = build_direction_examples(silver).withColumn(
        "label", col("went_up").cast("double")
    )
    # The label comes from the next row, so that row must also precede the cutoff to avoid leakage.
    is_training = col("next_date") < cutoff
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    scored = fit_and_score(
        examples, is_training, FEATURES, estimator, prior=LinearModel(0.0, {})
    )
    holdout = scored.filter(col("date") >= cutoff)
    return holdout.selectExpr(
        "symbol", "date", "went_up", "1 / (1 + exp(-score)) AS probability"
    )

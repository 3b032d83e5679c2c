"""Forecast each symbol's next daily volume."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    row_number,
    when,
    zeroifnull,
)

from quotelake.functions.windows import symbol_window, preceding_window
from quotelake.models.linear import LinearModel, fit_and_score

FEATURES = (
    "last_day",
    "day_before",
    "last_week",
    "last_month",
    "idle_level",
    "long_idle_level",
    "idle_share_level",
)
MIN_HISTORY = 20

# Just above the natural logarithm of the largest bigint.
_MAX_LOG_VOLUME = 44.0


def build_volume_examples(silver: DataFrame) -> DataFrame:
    """Build lagged features and a log-volume ``label`` for each quote with enough history.

    Features use earlier rows only. Moving averages of log volume exclude zero-volume (idle) days, which
    occur in streaks and would bias the averages toward zero. Separate features capture those days.
    """
    volume = col("volume")
    baseline = col("last_month")
    labeled = silver.withColumns(
        {
            "label": log1p(volume),
            "traded": when(volume > 0, log1p(volume)),
            "idle": (volume == 0).cast("double"),
        }
    )
    with_baseline = labeled.withColumn(
        "last_month", zeroifnull(avg("traded").over(preceding_window(MIN_HISTORY)))
    )
    examples = with_baseline.withColumns(
        {
            "earlier_rows": row_number().over(symbol_window()) - 1,
            "previous_volume": lag(volume).over(symbol_window()),
            "last_day": coalesce(lag("traded").over(symbol_window()), baseline),
            "day_before": coalesce(lag("traded", 2).over(symbol_window()), baseline),
            "last_week": coalesce(avg("traded").over(preceding_window(5)), baseline),
            "idle_level": baseline * lag("idle").over(symbol_window()),
            "long_idle_level": baseline * F.min("idle").over(preceding_window(2)),
            "idle_share_level": baseline
            * avg("idle").over(preceding_window(MIN_HISTORY)),
        }
    )
    eligible = examples.filter(col("earlier_rows") >= MIN_HISTORY)
    return eligible.select(
        "symbol", "date", "volume", "previous_volume", "label", *FEATURES
    )


def backtest_volume(silver: DataFrame, cutoff: date) -> DataFrame:
    """Fit a ridge regression on quotes before ``cutoff`` and compute ``predicted_volume`` from that date onward."""
    prior = LinearModel(0.0, {"last_day": 0.5, "last_month": 0.5, "idle_level": -0.8})
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    scored = fit_and_score(
        build_volume_examples(silver), col("date") < cutoff, FEATURES, estimator, prior
    )
    predicted = expm1(least(greatest("score", lit(0.0)), lit(_MAX_LOG_VOLUME)))
    holdout = scored.filter(col("date") >= cutoff)
    return holdout.select(
        "symbol",
        "date",
        "volume",
        "previous_volume",
        predicted.alias("predicted_volume"),
    )

"""Anomaly scoring for stored quotes, using baselines estimated from the Silver layer itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    nullif,
    rint,
    sort_array,
    zeroifnull,
)

from quotelake.analytics.returns import filter_priced_quotes
from quotelake.functions.evaluation import evaluate_once
from quotelake.functions.measures import median_of_sorted
from quotelake.functions.windows import symbol_window, unbounded_symbol_window
from quotelake.sources.scratch import materialize

SIGNALS = ("price", "volume")

# Each quote is compared with up to this many preceding rows and this many following rows.
_NEIGHBOR_COUNT = 3
# Weight of the market-wide scale when blended with a symbol's own scale, as a pseudo-count of quotes.
_PRIOR_QUOTES = 20
# The median absolute deviation (MAD) of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def score_quotes(silver: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Add ``price_score``, ``volume_score``, their maximum ``anomaly_score``, and ``is_anomaly`` to each quote.

    A quote's deviation (its "surprise") is its log distance from the median of the preceding rows or of the
    following rows, whichever is closer. An outlier is far from both medians, while its neighbours and the first
    quote after a stock split each match one. A score is this deviation in robust standard deviations. The scale is
    estimated per symbol and shrunk towards the market-wide scale, so symbols with short histories are scored too.
    Zero-volume days are treated as normal and get a volume score of 0.
    """
    quotes = filter_priced_quotes(silver)
    log_values = {"price": ln("price"), "volume": ln(nullif("volume", lit(0)))}
    deviations = materialize(
        quotes.withColumns(
            {f"{name}_surprise": _surprise(log_values[name]) for name in SIGNALS}
        )
    )
    nonzero_deviations = {
        name: nullif(f"{name}_surprise", lit(0.0)) for name in SIGNALS
    }
    # Rounding limits the number of distinct values, which bounds the aggregation state of the exact median.
    median_exprs = [
        exp(F.median(rint(100 * ln(nonzero_deviations[name]))) / 100).alias(name)
        for name in SIGNALS
    ]
    market_scales = deviations.agg(*median_exprs).first()

    def score_signal(name: str) -> Column:
        n_quotes = count(nonzero_deviations[name]).over(unbounded_symbol_window())
        symbol_scale = zeroifnull(
            F.median(nonzero_deviations[name]).over(unbounded_symbol_window())
        )
        scale = (
            n_quotes * symbol_scale + _PRIOR_QUOTES * (market_scales[name] or 1.0)
        ) / (n_quotes + _PRIOR_QUOTES)
        return zeroifnull(col(f"{name}_surprise") * _MAD_SCALE_FACTOR / scale).alias(
            f"{name}_score"
        )

    return (
        deviations.select(*quotes.columns, *map(score_signal, SIGNALS))
        .withColumn("anomaly_score", greatest(*(f"{name}_score" for name in SIGNALS)))
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )


def _surprise(value: Column) -> Column:
    windows = (
        symbol_window().rowsBetween(-_NEIGHBOR_COUNT, -1),
        symbol_window().rowsBetween(1, _NEIGHBOR_COUNT),
    )
    medians = [
        evaluate_once(sort_array(collect_list(value).over(window)), median_of_sorted)
        for window in windows
    ]
    return least(*(F.abs(value - median) for median in medians))

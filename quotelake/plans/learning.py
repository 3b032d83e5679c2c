"""Entry points for model training and scoring on Silver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import anomalies, direction, factor, segments, volume
from quotelake.sources.export import Export

# Default train/test cutoff: backtests train on earlier dates and are evaluated from this date onward.
BACKTEST_START = date(2025, 1, 1)


def market_factor_loadings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor in returns."""
    return factor.compute_factor_loadings(
        Export(spark, export_dir).table("silver_quotes")
    )


def next_move_classifier(
    spark: SparkSession, export_dir: str, cutoff: date = BACKTEST_START
) -> DataFrame:
    """Predict the probability of a price rise after each quote from ``cutoff`` onward, with the actual outcome."""
    return direction.backtest_direction(
        Export(spark, export_dir).table("silver_quotes"), cutoff
    )


def volume_forecast(
    spark: SparkSession, export_dir: str, cutoff: date = BACKTEST_START
) -> DataFrame:
    """Forecast the volume of each quote from ``cutoff`` onward, with the actual and previous volumes."""
    return volume.backtest_volume(
        Export(spark, export_dir).table("silver_quotes"), cutoff
    )


def symbol_segments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cluster symbols into four segments by price level, liquidity and median absolute daily return."""
    return segments.assign_segments(
        segments.build_symbol_features(Export(spark, export_dir).table("silver_quotes"))
    )


def quote_anomaly_scores(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute an anomaly score for each Silver quote's price and volume relative to its symbol."""
    return anomalies.score_quotes(Export(spark, export_dir).table("silver_quotes"))

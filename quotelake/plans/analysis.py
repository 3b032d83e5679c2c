"""Return, risk and correlation analytics for the symbols in Silver."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import (
    alerts,
    aliases,
    indicators,
    market,
    outliers,
    returns,
    similarity,
    splits,
)
from quotelake.sources.export import Export


def daily_returns(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the daily and cumulative percentage change for every quote."""
    return returns.running_changes(Export(spark, export_dir).table("silver_quotes"))


def rolling_indicators(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute moving averages, trading range and volatility for every symbol and day."""
    return indicators.moving_statistics(
        Export(spark, export_dir).table("silver_quotes")
    )


def ema_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the 12- and 26-row exponential moving averages over each symbol's full history."""
    return indicators.exponential_averages(
        Export(spark, export_dir).table("silver_quotes")
    )


def max_drawdown(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return indicators.deepest_drawdowns(
        Export(spark, export_dir).table("silver_quotes")
    )


def price_trend_fit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fit a log-linear price trend to each symbol's full history."""
    return indicators.growth_trends(Export(spark, export_dir).table("silver_quotes"))


def volume_spikes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find the days on which a symbol's volume far exceeded its trailing median."""
    return alerts.unusual_volumes(Export(spark, export_dir).table("silver_quotes"))


def clipped_return_stats(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's mean return and volatility after removing outliers by sigma clipping."""
    return outliers.sigma_clipped_returns(
        Export(spark, export_dir).table("silver_quotes")
    )


def split_adjusted_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Adjust each quote's price and volume for the stock splits inferred after its date."""
    return splits.adjust_for_splits(Export(spark, export_dir).table("silver_quotes"))


def approx_daily_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate each day's 5th percentile, median and 95th percentile of returns across the market."""
    return market.compute_return_quantiles(
        Export(spark, export_dir).table("silver_quotes")
    )


def market_beta(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's beta and alpha against the average market return."""
    return market.compute_betas(Export(spark, export_dir).table("silver_quotes"))


def liquid_correlations(
    spark: SparkSession, export_dir: str, k: int = 200
) -> DataFrame:
    """Compute the correlation matrix of daily returns for the ``k`` most traded symbols."""
    return similarity.compute_most_traded_correlations(
        Export(spark, export_dir).table("silver_quotes"), k
    )


def approx_similar_symbols(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find pairs with highly similar returns across all symbols, such as share classes and tracker funds."""
    return similarity.find_similar_pairs(
        Export(spark, export_dir).table("silver_quotes")
    )


def alias_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group symbols that refer to the same security, such as spelling variants and renamed tickers."""
    return aliases.find_alias_groups(Export(spark, export_dir).table("silver_quotes"))

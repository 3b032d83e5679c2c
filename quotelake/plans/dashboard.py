"""Metrics and chart series for the market dashboard."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import aliases, bars, market, returns, splits
from quotelake.operators import market_days, marts
from quotelake.operators.quotes import get_latest_quotes
from quotelake.sources.export import Export


def price_variation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's percentage price change from its first to its last day, directly from Bronze."""
    quotes = get_latest_quotes(Export(spark, export_dir).table("bronze_quotes"))
    return _compute_price_variation(marts.to_daily_measures(quotes))


def mart_rankings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rank every symbol by average price and by total volume."""
    return marts.rank_symbols(
        marts.summarize_symbols(Export(spark, export_dir).table("gold_quotes"))
    )


def top_bottom_performers(
    spark: SparkSession, export_dir: str, k: int = 5
) -> DataFrame:
    """Return the top and bottom ``k`` symbols by percentage price change."""
    return marts.select_top_and_bottom_k(
        _compute_price_variation(Export(spark, export_dir).table("gold_quotes")), k
    )


def split_adjusted_performers(
    spark: SparkSession, export_dir: str, k: int = 5
) -> DataFrame:
    """Return the top and bottom ``k`` symbols in Silver by split-adjusted percentage price change."""
    adjusted = splits.adjust_for_splits(
        Export(spark, export_dir).table("silver_quotes")
    )
    return marts.select_top_and_bottom_k(
        _compute_price_variation(
            marts.to_daily_measures(splits.to_adjusted_quotes(adjusted))
        ),
        k,
    )


def security_marts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute mart measures per security, so a renamed ticker is counted once with its full history."""
    silver = Export(spark, export_dir).table("silver_quotes")
    return marts.summarize_symbols(
        marts.to_daily_measures(
            aliases.merge_aliases(silver, aliases.find_alias_groups(silver))
        )
    )


def market_average(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the mean percentage price change across all symbols."""
    return marts.compute_average_change(
        _compute_price_variation(Export(spark, export_dir).table("gold_quotes"))
    )


def monthly_performers(spark: SparkSession, export_dir: str, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` symbols for each calendar month."""
    changes = returns.compute_monthly_changes(
        Export(spark, export_dir).table("silver_quotes")
    )
    return marts.select_top_and_bottom_k(changes, k, per=("month_start",))


def trailing_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each symbol's price change over the last week, month, quarter and year to date."""
    return returns.changes_to_date(Export(spark, export_dir).table("silver_quotes"))


def market_daily_index(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute daily advancers, decliners and a compounded equal-weight market index."""
    return market.compute_equal_weight_index(
        Export(spark, export_dir).table("silver_quotes")
    )


def monthly_turnover(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute monthly traded value, volume-weighted price and market share per symbol."""
    return market.compute_monthly_turnover(
        Export(spark, export_dir).table("silver_quotes")
    )


def period_bars(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build weekly and monthly OHLCV bars."""
    return bars.resample_bars(
        bars.build_daily_bars(Export(spark, export_dir).table("bronze_quotes"))
    )


def filled_price_panel(spark: SparkSession, export_dir: str) -> DataFrame:
    """Forward-fill each symbol's price over missing market days to produce a gap-free series."""
    return market_days.forward_fill(Export(spark, export_dir).table("silver_quotes"))


def _compute_price_variation(gold: DataFrame) -> DataFrame:
    return marts.summarize_symbols(gold).select(
        "symbol", *marts.VARIATION_MART.measures
    )

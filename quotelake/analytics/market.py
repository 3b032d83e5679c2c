"""Market-wide statistics and per-symbol metrics relative to the market.

Each date or month contains every symbol, so its statistics use aggregations, never a window partitioned by period.
The aggregates have only one row per date or month, which makes them safe to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    product,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from quotelake.analytics.returns import compute_returns
from quotelake.functions.dates import month_start
from quotelake.functions.measures import checked_sum, safe_corr, is_non_constant


def compute_equal_weight_index(silver: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners and mean return, and compound the mean into an index with base 100."""
    return_pct = col("return_pct")
    daily_stats = (
        compute_returns(silver)
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(return_pct > 0).alias("advancers"),
            count_if(return_pct < 0).alias("decliners"),
            avg(return_pct).alias("mean_return_pct"),
        )
    )
    cumulative_growth = product(1 + col("mean_return_pct") / 100).over(
        Window.orderBy("date")
    )
    return daily_stats.withColumn("index_level", 100 * cumulative_growth)


def compute_return_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate daily return quantiles ``p05``, ``p50`` and ``p95``, with a rank error of at most 0.1%."""
    quantiles = percentile_approx("return_pct", [0.05, 0.5, 0.95], accuracy=1000)
    daily_stats = (
        compute_returns(silver)
        .groupBy("date")
        .agg(count("*").alias("symbols"), quantiles.alias("at"))
    )
    return daily_stats.selectExpr(
        "date", "symbols", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95"
    )


def compute_betas(silver: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each symbol's returns on the mean market return to get ``beta``, ``alpha`` and ``correlation``."""
    returns = compute_returns(silver)
    market_returns = returns.groupBy("date").agg(avg("return_pct").alias("market_pct"))
    regressions = (
        returns.join(broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            when(
                is_non_constant("market_pct"), regr_slope("return_pct", "market_pct")
            ).alias("beta"),
            when(
                is_non_constant("market_pct"),
                regr_intercept("return_pct", "market_pct"),
            ).alias("alpha"),
            safe_corr("return_pct", "market_pct").alias("correlation"),
        )
    )
    return regressions.filter(col("days") >= min_returns)


def compute_monthly_turnover(silver: DataFrame) -> DataFrame:
    """Compute each symbol's monthly volume, turnover (traded value), VWAP and share of market turnover."""
    monthly_stats = silver.groupBy(
        "symbol", month_start("date").alias("month_start")
    ).agg(
        checked_sum("volume").alias("total_volume"),
        F.sum(col("price") * col("volume")).alias("turnover"),
        expr("try_divide(sum(price * volume), sum(double(volume))) AS weighted_price"),
    )
    market_turnover = silver.groupBy(month_start("date").alias("month_start")).agg(
        expr("sum(price * volume) AS market")
    )
    share_pct = try_divide(100 * col("turnover"), "market").alias("share_pct")
    return monthly_stats.join(broadcast(market_turnover), "month_start").select(
        *monthly_stats.columns, share_pct
    )

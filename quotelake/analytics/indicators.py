"""Technical indicators computed over each symbol's price history."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    exp,
    floor,
    lit,
    ln,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from quotelake.analytics.returns import filter_priced_quotes, with_returns
from quotelake.functions.measures import safe_corr, is_non_constant
from quotelake.functions.windows import (
    symbol_window,
    trailing_window,
    unbounded_symbol_window,
)

# Maximum factor by which weights may grow within one block of an exponential moving average.
_MAX_WEIGHT_GROWTH = 1e30


def moving_statistics(silver: DataFrame) -> DataFrame:
    """Compute 20- and 50-row moving averages, the 20-row range and 20-return volatility; null until a window is full."""
    quotes = with_returns(silver).withColumn(
        "row_no", row_number().over(symbol_window())
    )

    def rolling_statistic(min_rows: int, statistic: Column, span: int) -> Column:
        return when(col("row_no") >= min_rows, statistic.over(trailing_window(span)))

    return quotes.select(
        "symbol",
        "date",
        rolling_statistic(20, avg("price"), 20).alias("avg_20"),
        rolling_statistic(50, avg("price"), 50).alias("avg_50"),
        rolling_statistic(20, F.max("price"), 20).alias("high_20"),
        rolling_statistic(20, F.min("price"), 20).alias("low_20"),
        rolling_statistic(21, stddev_samp("return_pct"), 20).alias("volatility_20"),
    )


def exponential_averages(
    silver: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute ``ema_<span>`` for every quote: ``w * price + (1 - w) * previous``, with ``w = 2 / (span + 1)``.

    With ``d = 1 - w`` the recurrence unrolls to ``d**t * sum(w * price[i] / d**i)``, a running sum that
    a window function can compute. As ``1 / d**i`` would overflow on a long history, the sum restarts in blocks
    of a few hundred rows, and each block adds the decayed final values of all preceding blocks.
    """
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    block_rows = int(math.log(_MAX_WEIGHT_GROWTH) / -math.log(min(decays.values())))
    index, price = col("index"), col("price")
    offset = index % block_rows
    block_window = Window.partitionBy("symbol", floor(index / block_rows)).orderBy(
        "date"
    )
    prior_rows_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)

    def compute_block_ema(decay: float) -> Column:
        weighted = when(index == 0, price).otherwise((1 - decay) * price)
        return F.pow(decay, offset) * F.sum(weighted / F.pow(decay, offset)).over(
            block_window
        )

    def add_carryover(name: str, decay: float) -> Column:
        block_end_values = collect_list(when(offset == block_rows - 1, col(name))).over(
            prior_rows_window
        )
        carryover = aggregate(
            block_end_values, lit(0.0), lambda acc, x: acc * decay**block_rows + x
        )
        return col(name) + F.pow(decay, offset + 1) * carryover

    return (
        silver.withColumn("index", row_number().over(symbol_window()) - 1)
        .withColumns({name: compute_block_ema(decay) for name, decay in decays.items()})
        .select(
            "symbol",
            "date",
            *(add_carryover(name, decay).alias(name) for name, decay in decays.items()),
        )
    )


def deepest_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Ties are broken by the earliest date. A symbol whose price never falls has a drawdown of 0 and null dates.
    """
    date = col("date")
    price = col("price")
    peak_price = col("peak.price")
    date_tiebreaker = (-unix_date(date)).alias("age")
    drawdown = struct(
        (100 * (peak_price - price) / peak_price).alias("pct"),
        date_tiebreaker,
        date,
        "peak",
    )
    with_extremes = (
        filter_priced_quotes(silver)
        .withColumn(
            "peak", F.max(struct(price, date_tiebreaker, date)).over(symbol_window())
        )
        .withColumn(
            "trough",
            F.max(when(price < peak_price, drawdown)).over(unbounded_symbol_window()),
        )
    )
    is_recovered = (date > col("trough.date")) & (price >= col("trough.peak.price"))
    return with_extremes.groupBy("symbol").agg(
        zeroifnull(F.max("trough.pct")).alias("drawdown_pct"),
        F.max("trough.peak.date").alias("peak_date"),
        F.max("trough.date").alias("trough_date"),
        F.min(when(is_recovered, date)).alias("recovery_date"),
    )


def growth_trends(silver: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress each symbol's log price on calendar days; return the fit and the fitted price on its last date."""
    points = filter_priced_quotes(silver).withColumns(
        {"x": unix_date("date").cast("double"), "y": ln("price")}
    )
    slope = regr_slope("y", "x")
    fitted_price = exp(avg("y") + slope * (F.max("x") - avg("x")))
    trends = points.groupBy("symbol").agg(
        count("*").alias("days"),
        when(is_non_constant("price"), slope).otherwise(0.0).alias("slope"),
        (safe_corr("x", "y") ** 2).alias("r_squared"),
        when(is_non_constant("price"), fitted_price)
        .otherwise(F.min("price"))
        .alias("trend_price"),
    )
    return trends.filter(col("days") >= min_days)

"""Percentage price changes per symbol: row over row, within months and over trailing periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, first, lag, max_by, trunc, when

from quotelake.functions.dates import month_start
from quotelake.functions.measures import earliest_value, latest_value, percent_change
from quotelake.functions.windows import symbol_window, unbounded_symbol_window

TRAILING_DAYS = (7, 30, 90)


def filter_priced_quotes(silver: DataFrame) -> DataFrame:
    """Keep quotes with a positive price, which can serve as the base of a percentage change."""
    return silver.filter("price > 0").select("symbol", "date", "price", "volume")


def with_returns(silver: DataFrame) -> DataFrame:
    """Return priced quotes with ``return_pct`` against the symbol's previous row, however old; null on its first row."""
    quotes = filter_priced_quotes(silver).withColumn(
        "previous", lag("price").over(symbol_window())
    )
    return quotes.withColumn(
        "return_pct", percent_change(col("previous"), col("price"))
    ).drop("previous")


def compute_returns(silver: DataFrame) -> DataFrame:
    """Compute ``return_pct`` and drop the quotes where it is null."""
    return with_returns(silver).filter("return_pct IS NOT NULL")


def running_changes(silver: DataFrame) -> DataFrame:
    """Compute each quote's return and its cumulative ``change_pct`` since the symbol's first quote."""
    return with_returns(silver).select(
        "symbol",
        "date",
        "price",
        lag("date").over(symbol_window()).alias("previous_date"),
        "return_pct",
        percent_change(first("price").over(symbol_window()), col("price")).alias(
            "change_pct"
        ),
    )


def compute_monthly_changes(silver: DataFrame) -> DataFrame:
    """Compute the change from first to last price for each symbol and month with at least two quotes."""
    by_month = filter_priced_quotes(silver).groupBy(
        month_start("date").alias("month_start"), "symbol"
    )
    change = percent_change(earliest_value("price"), latest_value("price"))
    return (
        by_month.agg(change.alias("change_pct"), count("*").alias("days"))
        .filter("days >= 2")
        .drop("days")
    )


def changes_to_date(silver: DataFrame) -> DataFrame:
    """Compute each symbol's trailing-period and year-to-date changes as of its own last date.

    The base is the latest price on or before the period's start; if there is none, the change is null.
    """
    quotes = filter_priced_quotes(silver).withColumn(
        "last_date", F.max("date").over(unbounded_symbol_window())
    )
    period_starts = {f"{days}d": date_sub("last_date", days) for days in TRAILING_DAYS}
    period_starts["ytd"] = date_sub(trunc("last_date", "year"), 1)
    date = col("date")
    last_price = latest_value("price")
    changes = [
        percent_change(max_by("price", when(date <= start, date)), last_price).alias(
            f"change_{period}_pct"
        )
        for period, start in period_starts.items()
    ]
    return quotes.groupBy("symbol", "last_date").agg(
        last_price.alias("last_price"), *changes
    )

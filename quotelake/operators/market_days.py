"""Trading calendars, and the gap detection, forward fill and freshness reports that apply them to Silver.

A calendar has one row per date. It grows by about 250 rows a year regardless of the number of symbols
or files, so it is small enough to number in a single task and broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from quotelake.functions.windows import symbol_window


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``date`` with its 1-based ``day_no``, adjacent dates and the overall ``last_day_no``."""
    date_window = Window.orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        df.select("date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(date_window).cast("bigint"),
                "day_before": lag("date").over(date_window),
                "day_after": lead("date").over(date_window),
                "last_day_no": count("*").over(unbounded_window),
            }
        )
    )
    return broadcast(calendar)


def find_date_gaps(silver: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each symbol's consecutive quotes."""
    numbered = silver.select("symbol", "date").join(
        build_trading_calendar(silver), "date"
    )
    gaps = numbered.select(
        "symbol",
        lag("day_after").over(symbol_window()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(symbol_window()) - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def forward_fill(silver: DataFrame) -> DataFrame:
    """Return a row per trading day from each symbol's first quote to its last, forward-filling missing prices."""
    calendar = build_trading_calendar(silver).select("date", "day_no")
    quotes = silver.join(calendar, "date").withColumn(
        "next_no", lead("day_no").over(symbol_window())
    )
    day_range = sequence("day_no", coalesce(col("next_no") - 1, "day_no"))
    exploded = quotes.withColumnRenamed("date", "quote_date").withColumn(
        "day_no", explode(day_range)
    )
    is_filled = col("quote_date") < col("date")
    return exploded.join(calendar, "day_no").select(
        "symbol",
        "date",
        "quote_date",
        "price",
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def compute_freshness(universe: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the quote date range and staleness in trading days for every listed or quoted symbol."""
    combined = silver.select("symbol", "date", lit(False).alias("listed")).unionByName(
        universe.select("symbol", lit(True).alias("listed")), allowMissingColumns=True
    )
    symbols = combined.groupBy("symbol").agg(
        bool_or("listed").alias("listed"),
        count("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    staleness = build_trading_calendar(silver).selectExpr(
        "date AS last_date", "last_day_no - day_no AS days_behind"
    )
    return symbols.join(staleness, "last_date", "left").select(
        *symbols.columns, "days_behind"
    )

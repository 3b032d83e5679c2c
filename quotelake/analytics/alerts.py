"""Rule-based alerts for quotes that pass validation but are anomalous given their symbol's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lag,
    lead,
    size,
    sort_array,
    when,
)

from quotelake.analytics.returns import filter_priced_quotes
from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.measures import checked_sum, median_of_sorted
from quotelake.functions.windows import symbol_window, preceding_window


def price_jumps(silver: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return quotes whose price rose or fell by a ratio of at least ``factor``, classified by ``kind`` of jump.

    A ``rebound`` returns to the level before the previous row, a ``spike`` reverts on the next row,
    a ``shift`` persists, and a jump on the last row is ``unconfirmed``.
    """

    def is_jump(col_a: str, col_b: str) -> Column:
        return (col(col_a) >= factor * col(col_b)) | (col(col_b) >= factor * col(col_a))

    quotes = filter_priced_quotes(silver).withColumns(
        {
            "older_price": lag("price", 2).over(symbol_window()),
            "previous_price": lag("price").over(symbol_window()),
            "next_price": lead("price").over(symbol_window()),
        }
    )
    kind = (
        when(~is_jump("older_price", "price"), "rebound")
        .when(isnull("next_price"), "unconfirmed")
        .when(~is_jump("previous_price", "next_price"), "spike")
        .otherwise("shift")
    )
    jumps = quotes.filter(is_jump("previous_price", "price"))
    return jumps.select(
        "symbol", "date", "previous_price", "price", "next_price", kind.alias("kind")
    )


def frozen_runs(silver: DataFrame, min_days: int = 5) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive quotes with an unchanged price."""
    flagged = silver.withColumn(
        "moved", col("price") != lag("price").over(symbol_window())
    )
    runs = (
        flagged.withColumn("run_no", count_if("moved").over(symbol_window()))
        .groupBy("symbol", "run_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.min("price").alias("price"),
            checked_sum("volume").alias("total_volume"),
        )
    )
    return runs.filter(col("days") >= min_days).drop("run_no")


def unusual_volumes(silver: DataFrame, factor: float = 3, span: int = 20) -> DataFrame:
    """Return quotes whose volume exceeds ``factor`` times the median volume of the preceding ``span`` quotes."""
    volume = col("volume")
    median_volume = col("usual_volume")
    recent = silver.select(
        "symbol",
        "date",
        "volume",
        collect_list(volume).over(preceding_window(span)).alias("recent"),
    )
    sorted_volumes = with_pushdown_barrier(
        recent.filter(size("recent") == span), ranked=sort_array("recent")
    )
    quotes = sorted_volumes.select(
        "symbol",
        "date",
        "volume",
        median_of_sorted(col("ranked")).alias("usual_volume"),
    )
    return quotes.filter(
        (median_volume > 0) & (volume > factor * median_volume)
    ).withColumn("ratio", volume / median_volume)

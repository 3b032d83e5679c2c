"""Weekly and monthly OHLCV bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when

from quotelake.functions.dates import month_start, week_start
from quotelake.functions.measures import checked_sum, earliest_value, latest_value
from quotelake.operators.quotes import (
    DELIVERY_PRECEDENCE,
    deduplicate_by_key,
    filter_valid_quotes,
)
from quotelake.schemas import RANGE_COLUMNS


def build_daily_bars(records: DataFrame) -> DataFrame:
    """Deduplicate valid Bronze quotes by symbol and date, setting non-positive open, high and low values to null."""
    positive_or_null = {name: when(col(name) > 0, col(name)) for name in RANGE_COLUMNS}
    quotes = filter_valid_quotes(records, keep_range=True).withColumns(positive_or_null)
    return deduplicate_by_key(quotes, precedence=(*DELIVERY_PRECEDENCE, *RANGE_COLUMNS))


def resample_bars(daily_bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and ``week`` (starting Monday) or ``month``."""
    periods = create_map(
        lit("week"), week_start("date"), lit("month"), month_start("date")
    )
    return (
        daily_bars.select("*", explode(periods).alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            earliest_value("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            latest_value("price").alias("close"),
            checked_sum("volume").alias("volume"),
            count("*").alias("days"),
        )
    )

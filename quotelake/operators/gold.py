"""Gold layer transformations: daily aggregates per symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    isnotnull,
    isnull,
    struct,
)

from quotelake.functions.measures import total
from quotelake.functions.sizing import tasks_for
from quotelake.schemas import QUOTE_KEY

# Even a small table has hundreds of date partitions, so creating their directories is worth parallelizing.
_MIN_WRITE_TASKS = 32


def daily_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean, maximum and minimum price and the mean volume."""
    return [
        avg("price").alias("avg_price"),
        F.max("price").cast("double").alias("max_price"),
        F.min("price").cast("double").alias("min_price"),
        avg("volume").alias("avg_volume"),
    ]


def repartition_by_date_range(scan: DataFrame, rows: int | None = None) -> DataFrame:
    """Range-partition a file scan evenly by date and symbol.

    Each task then writes a few whole dates or part of a large one, which limits file count and skew.
    Grouping by symbol and date needs no further shuffle. The partition count grows with the data, so
    partition size stays bounded. Pass the row count as ``rows``, if known, to avoid an extra scan.
    """
    min_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism, _MIN_WRITE_TASKS
    )
    required_tasks = tasks_for(scan if rows is None else rows)
    return scan.repartitionByRange(
        max(min_partitions, scan.rdd.getNumPartitions(), required_tasks),
        "date",
        "symbol",
    )


def build_daily_gold(silver: DataFrame) -> DataFrame:
    """Aggregate ``silver`` to one Gold row per symbol and date, dropping rows where either is null."""
    keyed = silver.dropna(subset=list(QUOTE_KEY))
    daily = keyed.groupBy(*QUOTE_KEY).agg(
        *daily_aggregates(), F.max("processed_at").alias("last_run_at")
    )
    return with_date_parts(daily)


def with_date_parts(days: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` partition columns."""
    return days.withColumns(
        {"year": F.year("date"), "month": F.month("date"), "day": dayofmonth("date")}
    )


def dates_of(rows: DataFrame) -> list[str]:
    """Collect the distinct dates as ``yyyy-MM-dd`` strings. The result size depends on dates, not row count."""
    return [
        day
        for (day,) in rows.select("date")
        .distinct()
        .select(col("date").cast("string"))
        .collect()
    ]


def filter_by_dates(
    rows: DataFrame, dates: Sequence[str], *, raw: bool = False
) -> DataFrame:
    """Filter to the given ``yyyy-MM-dd`` dates, using literals so the predicate is pushed down to the Parquet scan.

    With ``raw``, dates are compared as unparsed strings, which is safe because only one date format is valid.
    """
    column, template = (
        ("raw_date", "string(DATE '{}')") if raw else ("date", "DATE '{}'")
    )
    literals = ", ".join(map(template.format, dates))
    return rows.filter(f"{column} IN ({literals})" if dates else "false")


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of Silver, counting ``inserted``, ``updated`` and ``removed`` quotes per changed date.

    A quote redelivered with the same price and volume does not count as a change.
    """
    old = before.select(*QUOTE_KEY, struct("price", "volume").alias("old"))
    new = after.select(*QUOTE_KEY, struct("price", "volume").alias("new"))
    changes = new.join(old, list(QUOTE_KEY), "full").filter("old IS DISTINCT FROM new")
    return changes.groupBy("date").agg(
        count_if(isnull("old")).alias("inserted"),
        count_if(isnotnull("old") & isnotnull("new")).alias("updated"),
        count_if(isnull("new")).alias("removed"),
    )


def compute_daily_totals(gold: DataFrame) -> DataFrame:
    """Compute the symbol count, mean price, total volume and latest processing time for each Gold date."""
    return gold.groupBy("date").agg(
        count("*").alias("symbols"),
        avg("avg_price").alias("mean_price"),
        total("avg_volume").alias("total_volume"),
        F.max("last_run_at").alias("last_processed_at"),
    )


def summarize_month(gold: DataFrame, year: int, month: int) -> DataFrame:
    """Aggregate one month of Gold by symbol. Partition pruning avoids reading other months."""
    return (
        gold.filter((col("year") == year) & (col("month") == month))
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            avg("avg_price").alias("avg_price"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
            total("avg_volume").alias("total_volume"),
        )
    )

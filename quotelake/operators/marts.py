"""Per-symbol data marts and the dashboard metrics derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from quotelake.functions.dates import month_start
from quotelake.functions.measures import (
    earliest_value,
    latest_value,
    percent_change,
    total,
)
from quotelake.operators.ordering import with_row_number
from quotelake.sources.scratch import materialize

# Round mean prices before ranking so that floating-point summation order cannot affect a rank.
RANK_DECIMALS = 6


@dataclass(frozen=True)
class Mart:
    """A published subset of the per-symbol summary, sorted by its first measure (descending) or by symbol."""

    name: str
    measures: tuple[str, ...]
    highest_first: bool

    @property
    def schema(self) -> str:
        """The mart's schema as a DDL string."""
        return ", ".join(
            ["symbol string", *(f"{measure} double" for measure in self.measures)]
        )

    def project(self, summary: DataFrame) -> DataFrame:
        """Select the mart's columns from ``summary`` and apply its sort order."""
        sort_keys = [desc(self.measures[0])] if self.highest_first else []
        return summary.select("symbol", *self.measures).orderBy(*sort_keys, "symbol")


PRICE_MART = Mart("avg_price", ("avg_price",), highest_first=True)
VOLUME_MART = Mart("total_volume", ("avg_volume",), highest_first=True)
VARIATION_MART = Mart(
    "price_variation", ("first_price", "last_price", "change_pct"), highest_first=False
)
MARTS = (PRICE_MART, VOLUME_MART, VARIATION_MART)


def to_daily_measures(quotes: DataFrame) -> DataFrame:
    """Map quotes to the Gold measure columns. The input must be unique per symbol and date."""
    return quotes.select(
        "symbol",
        "date",
        col("price").alias("avg_price"),
        expr("double(volume) AS avg_volume"),
    )


def summarize_symbols(gold: DataFrame) -> DataFrame:
    """Compute the measures of all three marts and the number of ``days`` in a single aggregation by symbol.

    Null measures are ignored, and each symbol is aggregated over its own dates. ``avg_volume`` is the
    sum of the daily means; dashboards expect the total under that name.
    """
    return _with_change_pct(
        gold.groupBy("symbol").agg(
            count("*").alias("days"),
            avg("avg_price").alias("avg_price"),
            total("avg_volume").alias("avg_volume"),
            earliest_value("avg_price").alias("first_price"),
            latest_value("avg_price").alias("last_price"),
        )
    )


def compute_monthly_subtotals(gold: DataFrame) -> DataFrame:
    """Compute the summary's partial aggregates per symbol and month. ``date`` is the first day of the month."""
    subtotals = gold.groupBy("symbol", month_start("date").alias("month")).agg(
        count("*").alias("days"),
        count("avg_price").alias("priced_days"),
        F.sum("avg_price").alias("price_sum"),
        total("avg_volume").alias("volume_sum"),
        earliest_value("avg_price").alias("first_price"),
        latest_value("avg_price").alias("last_price"),
    )
    return subtotals.withColumnRenamed("month", "date")


def summarize_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_monthly_subtotals` into the :func:`summarize_symbols` result."""
    return _with_change_pct(
        subtotals.groupBy("symbol").agg(
            F.sum("days").alias("days"),
            try_divide(F.sum("price_sum"), F.sum("priced_days")).alias("avg_price"),
            F.sum("volume_sum").alias("avg_volume"),
            earliest_value("first_price").alias("first_price"),
            latest_value("last_price").alias("last_price"),
        )
    )


def rank_symbols(summary: DataFrame) -> DataFrame:
    """Compute each symbol's 1-based rank in the price and volume marts, breaking ties by ascending symbol."""
    # Materialize first: floating-point sums can differ between task attempts, and sorting needs stable values.
    measures = materialize(
        summary.select("symbol", "avg_price", col("avg_volume").alias("total_volume"))
    )
    scores = create_map(
        lit("price"), F.round("avg_price", RANK_DECIMALS), lit("volume"), "total_volume"
    )
    unpivoted = measures.select("*", explode(scores).alias("mart", "score"))
    ranked = with_row_number(
        unpivoted, "place", [desc("score"), "symbol"], group=["mart"]
    )
    return ranked.groupBy(*measures.columns).agg(
        expr("max(place) FILTER (WHERE mart = 'price') AS price_rank"),
        expr("max(place) FILTER (WHERE mart = 'volume') AS volume_rank"),
    )


def select_top_and_bottom_k(
    changes: DataFrame, k: int = 5, per: tuple[str, ...] = ()
) -> DataFrame:
    """Select the ``top`` and ``bottom`` ``k`` rows by ``change_pct``, overall or grouped by the ``per`` columns.

    Spark applies the rank limit within each task before the shuffle, so a window partition receives
    at most ``k`` rows from any task.
    """
    change = col("change_pct")
    candidates = changes.filter(change.isNotNull()).withColumn(
        "side", explode(lit(["top", "bottom"]))
    )
    sort_key = when(col("side") == "top", -change).otherwise(change)
    rank_window = Window.partitionBy(*per, "side").orderBy(sort_key, "symbol")
    ranked = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
    return ranked.select(
        *per, "side", "place", *(name for name in changes.columns if name not in per)
    )


def compute_average_change(changes: DataFrame) -> DataFrame:
    """Return one row with the count of ``symbols`` that have a ``change_pct`` and its unweighted mean."""
    return changes.agg(
        count("change_pct").alias("symbols"), avg("change_pct").alias("avg_change_pct")
    )


def _with_change_pct(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "change_pct", percent_change(col("first_price"), col("last_price"))
    )

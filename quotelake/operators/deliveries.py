"""Quote revision history and arrival times, which Bronze retains but Silver drops on deduplication.

Each fetch repeats months of history, so a symbol and date can appear in any number of files. To handle
this, every step either aggregates before shuffling or uses :mod:`quotelake.operators.ordering`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lead,
    median,
    sequence,
    struct,
    when,
)

from quotelake.functions.dates import utc_day, week_start
from quotelake.functions.windows import symbol_window
from quotelake.operators.gold import daily_aggregates
from quotelake.operators.market_days import build_trading_calendar
from quotelake.operators.ordering import (
    OrderedGroups,
    OrderingStrategy,
    apply_with_skew_handling,
)
from quotelake.operators.quotes import (
    deduplicate_by_key,
    clean_records,
    filter_valid_quotes,
)
from quotelake.schemas import QUOTE_KEY


def aggregate_quote_versions(records: DataFrame) -> DataFrame:
    """Compute the Gold measures over all ``versions`` of each quote, counting a value once per source file."""
    return (
        clean_records(records)
        .groupBy(*QUOTE_KEY)
        .agg(count("*").alias("versions"), *daily_aggregates())
    )


def count_changes_per_file(records: DataFrame) -> DataFrame:
    """Count each file's new, changed and repeated quotes, relative to the previous file containing each quote."""
    deliveries = _apply_per_symbol(
        records, lambda quotes, ordering: _with_previous_quote(quotes, ordering).rows
    )
    return deliveries.groupBy("source_file").agg(
        count_if(isnull("previous")).alias("new_quotes"),
        count_if(col("previous.quote") != col("quote")).alias("changed_quotes"),
        count_if(col("previous.quote") == col("quote")).alias("repeated_quotes"),
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build each quote's version history. Consecutive files with the same price and volume form one version."""
    return _apply_per_symbol(records, _build_versions)


def build_weekly_snapshots(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each symbol's latest known price as of the Monday after every week in which a file landed."""
    arrivals = files.select(
        "source_file",
        "landed_at",
        date_add(week_start(utc_day("landed_at")), 7).alias("as_of"),
    )
    mondays = build_trading_calendar(
        arrivals.select(col("as_of").alias("date"))
    ).select("date", "day_no", "last_day_no")
    # Only a symbol's latest quote in each file matters, so deduplicate first to keep the join small.
    quotes = filter_valid_quotes(records).select("source_file", *QUOTE_KEY, "price")
    weekly_updates = (
        deduplicate_by_key(
            quotes, key=("source_file", "symbol"), precedence=("date", "price")
        )
        .join(arrivals, "source_file")
        .groupBy("symbol", "as_of")
        .agg(F.max(struct("date", "landed_at", "source_file", "price")).alias("quote"))
        .withColumnRenamed("as_of", "date")
    )
    intervals = weekly_updates.join(mondays, "date").withColumns(
        {
            "quote": F.max("quote").over(symbol_window()),
            "until_no": coalesce(
                lead("day_no").over(symbol_window()) - 1, "last_day_no"
            ),
        }
    )
    snapshots = intervals.select(
        "symbol", "quote", explode(sequence("day_no", "until_no")).alias("day_no")
    )
    return snapshots.join(mondays, "day_no").select(
        col("date").alias("as_of"), "symbol", "quote.date", "quote.price"
    )


def arrival_lags(files: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize, per trading date, the lag in calendar days until each quote first arrived in the lake."""
    landed = filter_valid_quotes(records).join(
        files.select("source_file", utc_day("landed_at").alias("day")), "source_file"
    )
    lags = landed.groupBy(*QUOTE_KEY).agg(datediff(F.min("day"), "date").alias("lag"))
    # The exact median keeps one counter per distinct lag, so its state is bounded by the date range.
    return lags.groupBy("date").agg(
        count("*").alias("symbols"),
        count_if(col("lag") <= 0).alias("same_day"),
        median("lag").alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def _apply_per_symbol(
    records: DataFrame, transform: Callable[[DataFrame, OrderingStrategy], DataFrame]
) -> DataFrame:
    """Apply ``transform``, shuffling only typed, valid quotes. Skew detection uses raw symbols to avoid parsing."""
    return apply_with_skew_handling(
        filter_valid_quotes(records), records.select("symbol"), transform
    )


def _with_previous_quote(valid: DataFrame, ordering: OrderingStrategy) -> OrderedGroups:
    """Return one ``quote`` per symbol, date and file, with the preceding file's quote in ``previous``."""
    deduplicated = deduplicate_by_key(
        valid, key=(*QUOTE_KEY, "source_file"), precedence=("price", "volume")
    )
    quotes = deduplicated.select(
        *QUOTE_KEY, "source_file", struct("price", "volume").alias("quote")
    )
    return ordering(quotes, QUOTE_KEY, ["source_file"]).with_preceding_max(
        "previous", struct("source_file", "quote")
    )


def _build_versions(valid: DataFrame, ordering: OrderingStrategy) -> DataFrame:
    is_new_version = ~col("previous.quote").eqNullSafe(col("quote"))
    numbered = (
        _with_previous_quote(valid, ordering)
        .with_running_count("own_version", is_new_version)
        .rows
    )
    version = col("own_version")
    # Also emit the first row of each version under the previous version number, to populate replaced_by.
    versions = when(
        is_new_version & (version > 1), array(version, version - 1)
    ).otherwise(array(version))
    exploded = numbered.withColumn("version_no", explode(versions.cast("array<int>")))
    is_own_version = col("version_no") == version
    aggregated = exploded.groupBy(*QUOTE_KEY, "version_no").agg(
        F.min(when(is_own_version, struct("source_file", "quote"))).alias("first"),
        count_if(is_own_version).alias("files"),
        F.min(when(~is_own_version, col("source_file"))).alias("replaced_by"),
    )
    first_file = col("first.source_file").alias("first_file")
    return aggregated.select(
        *QUOTE_KEY, "version_no", "first.quote.*", first_file, "files", "replaced_by"
    )

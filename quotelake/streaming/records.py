"""Streaming jobs that consume raw Bronze records."""

from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from quotelake.jobs.marts import write_marts
from quotelake.operators.marts import (
    to_daily_measures,
    compute_monthly_subtotals,
    summarize_subtotals,
)
from quotelake.operators.quotes import keep_best, filter_valid_quotes
from quotelake.schemas import MONTHLY_SUBTOTALS, QUOTE_KEY
from quotelake.sources.batch_log import BatchLog
from quotelake.sources.lake import DISTINCT_QUOTES, STREAMS, Lake
from quotelake.sources.scratch import cached
from quotelake.sources.snapshots import MonthlyTable, collect_months
from quotelake.streaming.runner import run_available_now


def merge_batch(lake: Lake, quotes_df: DataFrame) -> None:
    """Upsert a micro-batch of quotes into Silver, replacing only quotes from lower-ranked source files."""
    lake.silver.merge(
        quotes_df.withColumn("processed_at", lit(datetime.now(UTC))), keep_best
    )


def upsert_stream(
    spark: SparkSession,
    lake_root: str,
    records_stream: DataFrame,
    name: str = "records",
) -> None:
    """Validate a stream of records and upsert it into Silver.

    Progress is tracked by the checkpoint instead of the ledger, so each source needs a unique ``name``.
    """
    lake = Lake(spark, lake_root)
    run_available_now(
        lake,
        name,
        filter_valid_quotes(records_stream, lake.keeps_range()),
        lambda batch_df, _: _cache_and_merge_batch(lake, batch_df),
    )


def maintain_marts(
    spark: SparkSession, lake_root: str, records_stream: DataFrame
) -> None:
    """Upsert a stream of records into Silver and refresh the marts after each micro-batch.

    A correction must replace a value that a running sum would already include. Per-symbol subtotals are
    therefore stored by month, recomputed from Silver for the affected months, and rolled up into the marts.
    """
    lake = Lake(spark, lake_root)
    subtotals_table = MonthlyTable(
        spark, lake.path(STREAMS, "marts", "subtotals"), MONTHLY_SUBTOTALS
    )

    def update_marts(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_before = lake.silver.current()
        _cache_and_merge_batch(lake, batch_df)
        snapshot_after = lake.silver.current()
        # The first batch also backfills any Silver data that predates the stream.
        to_recompute = (
            snapshot_after.without(snapshot_before) if batch_id else snapshot_after
        )
        subtotals_table.merge(
            compute_monthly_subtotals(
                to_daily_measures(lake.silver.read(to_recompute))
            ),
            lambda _, incoming_df: incoming_df,
        )
        write_marts(lake, summarize_subtotals(subtotals_table.read()))

    run_available_now(
        lake,
        "marts",
        filter_valid_quotes(records_stream, lake.keeps_range()),
        update_marts,
    )


def deduplicate_quote_stream(
    spark: SparkSession, lake_root: str, records_stream: DataFrame
) -> DataFrame:
    """Append the first occurrence of each valid quote to a table and return that table.

    Duplicates may arrive years later, so deduplication state can never expire. The output table serves as
    that state, avoiding a second copy in a state store, and each batch reads only the months it contains.
    """
    lake = Lake(spark, lake_root)
    quotes_df = filter_valid_quotes(records_stream).select(
        *QUOTE_KEY, "price", "volume"
    )
    table = BatchLog(spark, lake.path(DISTINCT_QUOTES), quotes_df.schema.toDDL())

    def append_new_quotes(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = table.read(
                months=collect_months(batch_df), before_batch=batch_id
            )
            # Use an aggregation instead of an anti join so duplicates are combined before the shuffle.
            combined_df = batch_df.withColumn("seen", lit(False)).unionByName(
                existing_df.withColumn("seen", lit(True))
            )
            deduplicated_df = combined_df.groupBy(*batch_df.columns).agg(
                bool_or("seen").alias("seen")
            )
            table.write(deduplicated_df.filter("NOT seen").drop("seen"), batch_id)

    run_available_now(lake, "distinct_quotes", quotes_df, append_new_quotes)
    return table.read()


def _cache_and_merge_batch(lake: Lake, batch_df: DataFrame) -> None:
    """Merge a batch, caching it because it is scanned twice.

    The initial merge, often the largest, scans its input only once and skips the cache.
    """
    with cached(batch_df) if lake.silver.current().has_own_parts else nullcontext():
        merge_batch(lake, batch_df)

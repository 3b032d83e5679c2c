"""Operational reports on API requests, ingestion backlog, freshness and data volume."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import ledger, market_days, responses, run_logs, sketches
from quotelake.sources.export import Export


def response_status(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the status (``loaded``, ``no_series`` or ``failed``) and quote count of each API response."""
    classified = responses.classify_responses(
        Export(spark, export_dir).table("api_responses")
    )
    return classified.select("response_id", "symbol", "status", "quote_count")


def refetch_list(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the symbols in the universe that need to be refetched."""
    export = Export(spark, export_dir)
    return responses.find_symbols_to_refetch(
        export.table("symbol_universe"), export.table("api_responses")
    )


def ledger_reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Classify Bronze files as pending, processed or missing, with a queue position for pending files."""
    export = Export(spark, export_dir)
    return ledger.classify_file_states(
        export.table("bronze_files"), export.table("processed_files")
    )


def symbol_freshness(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report which symbols are missing from Silver, unlisted or stale, with their lag in market days."""
    export = Export(spark, export_dir)
    return market_days.compute_freshness(
        export.table("symbol_universe"), export.table("silver_quotes")
    )


def run_log_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse the text logs into one row per ingestion run, with status, record counts and duration."""
    return run_logs.summarize_runs(Export(spark, export_dir).table("run_logs"))


def approx_distinct_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate distinct symbol and quote counts in Bronze, per landing week and overall."""
    export = Export(spark, export_dir)
    return sketches.distinct_per_week(
        export.table("bronze_files"), export.table("bronze_quotes")
    )


def approx_frequent_symbols(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find the symbols that account for approximately 1% or more of Bronze records."""
    return sketches.find_frequent_symbols(
        Export(spark, export_dir).table("bronze_quotes")
    )

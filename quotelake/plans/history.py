"""Reports on quote delivery and revision history."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import deliveries
from quotelake.sources.export import Export


def daily_version_aggregate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute Gold's daily measures over all versions of each quote to show how much the source files differ."""
    return deliveries.aggregate_quote_versions(
        Export(spark, export_dir).table("bronze_quotes")
    )


def quote_revision_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the successive versions of each quote with source file lineage."""
    return deliveries.build_revision_history(
        Export(spark, export_dir).table("bronze_quotes")
    )


def file_novelty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the new, corrected and duplicate quotes in each Bronze file."""
    return deliveries.count_changes_per_file(
        Export(spark, export_dir).table("bronze_quotes")
    )


def prices_as_known(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build weekly point-in-time snapshots of each symbol's latest price, excluding later corrections."""
    export = Export(spark, export_dir)
    return deliveries.build_weekly_snapshots(
        export.table("bronze_files"), export.table("bronze_quotes")
    )


def arrival_lag_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Summarize the lag between each trading day and the first arrival of its quotes in the lake."""
    export = Export(spark, export_dir)
    return deliveries.arrival_lags(
        export.table("bronze_files"), export.table("bronze_quotes")
    )

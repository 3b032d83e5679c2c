"""Data quality reports for Bronze and Silver, and reconciliation between layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.analytics import alerts
from quotelake.jobs.housekeeping import quarantine
from quotelake.operators import market_days, quality, reconcile
from quotelake.operators.quotes import standardize
from quotelake.operators.uploads import parse_uploads
from quotelake.sources.export import Export


def upload_preflight(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate Bronze files and report which would fail a strict ingestion run, and why."""
    uploads = Export(spark, export_dir).table("bronze_uploads")
    return quality.validate_files(
        quality.with_format_flags(parse_uploads(uploads)), uploads
    )


def file_quality_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count total, valid and discarded records per Bronze file."""
    export = Export(spark, export_dir)
    typed_records = standardize(export.table("bronze_quotes")).withColumn(
        "readable", lit(True)
    )
    return quality.file_quality(typed_records, export.table("bronze_files")).drop(
        "readable"
    )


def quarantine_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quarantine invalid Bronze records with the quality rules they violate and read them back."""
    export = Export(spark, export_dir)
    return quarantine(spark, export.restore().root, bronze=export.bronze())


def bronze_field_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile each Bronze field: null, empty, unparsable and distinct value counts, and maximum length."""
    return quality.profile_fields(Export(spark, export_dir).table("bronze_quotes"))


def ohlc_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find Bronze quotes with inconsistent open, high, low and close prices."""
    return quality.find_range_violations(
        Export(spark, export_dir).table("bronze_quotes")
    )


def bronze_silver_reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile Silver against the processed Bronze files and return missing, mismatched and orphaned quotes."""
    export = Export(spark, export_dir)
    records = export.table("bronze_quotes")
    return reconcile.reconcile_silver(
        records, export.table("processed_files"), export.table("silver_quotes")
    )


def silver_gold_reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile Gold against Silver and classify each date partition as current, stale, missing or orphaned."""
    export = Export(spark, export_dir)
    return reconcile.reconcile_gold_days(
        export.table("silver_quotes"), export.table("gold_quotes")
    )


def missing_day_gaps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find ranges of missing market days in each symbol's history."""
    return market_days.find_date_gaps(Export(spark, export_dir).table("silver_quotes"))


def price_jump_alerts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Detect price jumps, distinguishing one-day spikes from level shifts."""
    return alerts.price_jumps(Export(spark, export_dir).table("silver_quotes"))


def frozen_price_runs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Detect stale prices: runs of consecutive quotes in which a symbol's price is unchanged."""
    return alerts.frozen_runs(Export(spark, export_dir).table("silver_quotes"))

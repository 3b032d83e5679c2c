"""Entry points for the streaming jobs, using an export's tables as sources."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.gold import compute_daily_totals
from quotelake.sources.export import Export
from quotelake.streaming import gold, records, responses, uploads


def stream_responses_to_bronze(spark: SparkSession, export_dir: str) -> DataFrame:
    """Flatten the API response stream into Bronze with exactly-once semantics and read the batches back."""
    export = Export(spark, export_dir)
    lake = export.restore()
    responses.extract_continuously(spark, lake.root, export.stream("api_responses"))
    return lake.bronze.read_batches()


def stream_extraction_health(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count loaded, rate-limited and failed responses per hour with a streaming aggregation."""
    export = Export(spark, export_dir)
    return responses.monitor_extraction(
        spark, export.restore().root, export.stream("api_responses")
    )


def stream_json_files_to_silver(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run a streaming upsert of all JSON array files in the Bronze directory and return Silver."""
    lake = Export(spark, export_dir).restore("bronze_uploads", "silver_quotes")
    uploads.ingest_uploads(spark, lake.root)
    return lake.silver.read().drop("processed_at")


def stream_quality_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count total, valid and discarded records per JSON file as files arrive."""
    lake = Export(spark, export_dir).restore("bronze_uploads")
    return uploads.count_uploads(spark, lake.root)


def stream_bronze_to_silver(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run a streaming upsert of all Bronze records and return Silver."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes")
    records.upsert_stream(spark, lake.root, export.stream("bronze_quotes"))
    return lake.silver.read().drop("processed_at")


def stream_distinct_quotes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate the Bronze stream, emitting each new or corrected quote once."""
    export = Export(spark, export_dir)
    return records.deduplicate_quote_stream(
        spark, export.restore().root, export.stream("bronze_quotes")
    )


def stream_symbol_marts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Update the three marts from the Bronze stream and return them joined."""
    export = Export(spark, export_dir)
    lake = export.restore()
    records.maintain_marts(spark, lake.root, export.stream("bronze_quotes"))
    return lake.read_marts()


def stream_silver_to_gold(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build Gold from a stream of Silver rows and return its daily totals."""
    export = Export(spark, export_dir)
    lake = export.restore()
    gold.maintain_gold(spark, lake.root, export.stream("silver_quotes"))
    return compute_daily_totals(lake.read_gold())

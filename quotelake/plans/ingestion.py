"""Entry points for the Bronze and Silver ingestion jobs."""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.errors import FatalFileError
from quotelake.functions.dates import utc_day
from quotelake.jobs.audit import count_rows, read_runs
from quotelake.jobs.extract import extract
from quotelake.jobs.housekeeping import compact_bronze
from quotelake.jobs.silver import IngestionStep, ingest, rebuild
from quotelake.operators.ledger import find_pending_files
from quotelake.operators.quotes import (
    build_change_feed,
    clean_records,
    get_latest_quotes,
    to_ohlcv,
)
from quotelake.sources.export import Export

# Default run timestamp for jobs on an export, fixed to keep results reproducible.
RUN_TIME = datetime(2025, 4, 5, tzinfo=UTC)

AUDITED_COUNTS = (
    "files_listed",
    "ledger_entries",
    "files_new",
    "records_read",
    "records_valid",
    "silver_before",
    "silver_after",
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


def extract_to_bronze(spark: SparkSession, export_dir: str) -> DataFrame:
    """Flatten the API responses into one Bronze JSON batch per extraction day and read the batches back."""
    export = Export(spark, export_dir)
    lake = export.restore()
    extract(spark, lake.root, export.table("api_responses"))
    return lake.bronze.read_batches().drop("response_id")


def bronze_json_scan(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read raw records from a directory of JSON array files, with one flagged row per unreadable file."""
    return Export(spark, export_dir).restore("bronze_uploads").bronze.read()


def bronze_compaction(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compact all Bronze records into a columnar archive partitioned by landing month and read it back."""
    export = Export(spark, export_dir)
    return compact_bronze(spark, export.restore().root, bronze=export.bronze())


def typed_ohlcv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse every Bronze record into typed date, open, high, low, close and volume columns."""
    return to_ohlcv(Export(spark, export_dir).table("bronze_quotes"))


def clean_bronze_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cast, validate and deduplicate the records within each Bronze file."""
    return clean_records(Export(spark, export_dir).table("bronze_quotes"))


def json_files_to_silver(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load, creating Silver and its ledger from a directory of JSON array files."""
    lake = Export(spark, export_dir).restore("bronze_uploads")
    ingest(spark, lake.root, run_time)
    return lake.silver.read()


def bronze_to_silver(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally upsert the pending Bronze files and return Silver."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    ingest(spark, lake.root, run_time, bronze=export.bronze())
    return lake.silver.read().drop("source_file")


def silver_widen_to_ohlcv(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert into Silver, evolving its schema to add open, high and low (null for older rows)."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    ingest(spark, lake.root, run_time, bronze=export.bronze(), keep_range=True)
    return lake.silver.read().to(StructType.fromDDL(schemas.OHLCV_QUOTES))


def silver_change_feed(spark: SparkSession, export_dir: str) -> DataFrame:
    """Preview the next Silver upsert as a change feed with old and new values per key."""
    export = Export(spark, export_dir)
    bronze = export.bronze()
    pending_records = bronze.read(
        find_pending_files(bronze.listing(), export.table("processed_files"))
    )
    return build_change_feed(
        export.table("silver_quotes"), get_latest_quotes(pending_records)
    )


def silver_rebuild(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild Silver from all of Bronze in a single run and return each quote with its source file."""
    export = Export(spark, export_dir)
    lake = export.restore()
    rebuild(spark, lake.root, run_time, bronze=export.bronze())
    return lake.silver.read().drop("processed_at")


def silver_arrival_replay(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild Silver as if ingestion ran once per landing day and return each quote with its merge date."""
    export = Export(spark, export_dir)
    lake = export.restore()
    rebuild(spark, lake.root, run_time, bronze=export.bronze(), as_landed=True)
    return (
        lake.silver.read()
        .withColumn("run_day", utc_day("processed_at"))
        .drop("processed_at")
    )


def ingest_run_audit(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run ingestion twice and return the audit rows. The second run is a no-op."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    for day in range(2):
        ingest(spark, lake.root, run_time + timedelta(days=day), bronze=export.bronze())
    count_cols = [col("counts")[name].alias(name) for name in AUDITED_COUNTS]
    return read_runs(lake, "ingest").select(
        "run_no", "status", *count_cols, "duration_seconds"
    )


def strict_ingest_abort(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run ingestion in strict mode and return its audit row, with Silver and ledger row counts on failure."""
    lake = Export(spark, export_dir).restore(
        "bronze_uploads", "silver_quotes", "processed_files"
    )
    row_counts = dict.fromkeys(("silver_rows", "ledger_entries"))
    try:
        ingest(spark, lake.root, run_time, strict=True)
    except FatalFileError:
        row_counts |= count_rows(
            silver_rows=lake.silver.read(), ledger_entries=lake.ledger.read()
        )
    return read_runs(lake, "ingest").select(
        when(col("status") == "failed", "failed").otherwise("ok").alias("status"),
        col("counts")["files_new"].alias("files_new"),
        "failed_file",
        "reason",
        *(lit(count).cast("bigint").alias(name) for name, count in row_counts.items()),
    )


def silver_restart_after_stop(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate crash recovery over four daily runs and return the resulting Silver table.

    The first run crashes before publishing Silver and the second before publishing the ledger. The third
    recovers from persisted state alone, and the fourth finds no pending files.
    """
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    for day, crash_step in enumerate(
        (IngestionStep.SILVER_STAGED, IngestionStep.SILVER_PUBLISHED, None, None)
    ):
        with suppress(SimulatedCrash):
            ingest(
                spark,
                lake.root,
                run_time + timedelta(days=day),
                bronze=export.bronze(),
                on_step=crash_at_step(crash_step),
            )
    return lake.silver.read().drop("source_file")


def crash_at_step(crash_step: IngestionStep | None) -> Callable[[IngestionStep], None]:
    """Return an ``on_step`` callback that raises :class:`SimulatedCrash` at ``crash_step``."""

    def on_step(step: IngestionStep) -> None:
        if step is crash_step:
            raise SimulatedCrash(step.value)

    return on_step

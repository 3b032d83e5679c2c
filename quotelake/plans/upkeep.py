"""Lake maintenance scenarios: incremental ingestion, extraction reruns, file retraction and snapshot retention."""

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotelake.errors import MissingLayerError
from quotelake.functions.dates import month_label, utc_day
from quotelake.jobs.extract import extract
from quotelake.jobs.housekeeping import vacuum_silver
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.retraction import retract_files
from quotelake.jobs.silver import ingest
from quotelake.operators.ledger import find_pending_files
from quotelake.operators.responses import batch_day
from quotelake.plans.ingestion import RUN_TIME
from quotelake.schemas import QUOTE_KEY
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.export import Export
from quotelake.sources.snapshots import collect_months

EARLY_UPLOADS = ("01-bronze/quotes_20250221", "01-bronze/quotes_20250324")
FAULTY_WEEK = (date(2025, 3, 17), date(2025, 3, 23))


def silver_second_increment(
    spark: SparkSession,
    export_dir: str,
    early: tuple[str, str] = EARLY_UPLOADS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return Silver after two incremental ingestion runs over the JSON folder, one day apart.

    The first run sees uploads with names in the half-open range ``early``; the second sees all uploads.
    """
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    is_early = (col("source_file") >= early[0]) & (col("source_file") < early[1])
    for day_offset, upload_filter in enumerate((is_early, ~is_early)):
        lake.bronze.write_uploads(export.table("bronze_uploads").filter(upload_filter))
        # A run on an empty Bronze layer is audited as failed, but must not block the next run.
        with suppress(MissingLayerError):
            ingest(spark, lake.root, run_time + timedelta(days=day_offset))
    return lake.silver.read().drop("source_file")


def extraction_rerun_to_silver(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return Silver built from uploads and extraction batches in day order, after re-extracting the first day."""
    export = Export(spark, export_dir)
    lake = export.restore("bronze_uploads")
    responses = export.table("api_responses")
    (first_day,) = responses.agg(F.min(batch_day())).first()
    for day_offset, run_responses in enumerate(
        (responses, responses.filter(batch_day() == first_day))
    ):
        extract(spark, lake.root, run_responses)
        ingest(spark, lake.root, run_time + timedelta(days=day_offset))
    return lake.silver.read().drop("processed_at")


def bronze_delivery_retraction(
    spark: SparkSession,
    export_dir: str,
    days: tuple[date, date] = FAULTY_WEEK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the lake, retract the files that landed within ``days`` (inclusive) and return the change log."""
    export = Export(spark, export_dir)
    lake, bronze = export.restore(), export.bronze()
    refresh_lake(spark, lake.root, run_time, bronze=bronze)
    faulty_files = bronze.listing().filter(utc_day("landed_at").between(*days))
    return retract_files(
        spark, lake.root, faulty_files, run_time + timedelta(days=1), bronze=bronze
    )


def silver_version_retention(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest each pending landing month, vacuum Silver and return its ``current`` and ``previous`` snapshots."""
    export = Export(spark, export_dir)
    lake = export.restore("processed_files")
    bronze = export.bronze()
    lake.silver.replace(export.table("silver_quotes"))
    pending = find_pending_files(bronze.listing(), lake.ledger.read()).withColumn(
        "date", utc_day("landed_at")
    )
    version_by_state = {}
    for day_offset, month in enumerate(sorted(collect_months(pending))):
        version_by_state["previous"] = lake.silver.latest_version()
        monthly_bronze = BronzeTables(
            pending.filter(month_label(col("date")) == month), bronze.records
        )
        ingest(
            spark,
            lake.root,
            run_time + timedelta(days=day_offset),
            bronze=monthly_bronze,
        )
    version_by_state["current"] = lake.silver.latest_version()
    vacuum_silver(spark, lake.root, keep=2)
    retained_snapshots = (
        lake.silver.read(lake.silver.version(version)).select(
            lit(state).alias("state"), *QUOTE_KEY, "price", "volume"
        )
        for state, version in version_by_state.items()
    )
    return reduce(lambda acc, df: acc.union(df), retained_snapshots)

"""Bronze to Silver ingestion jobs.

Every job commits Silver first and the ledger second, each atomically. A failure before the first commit
changes nothing. After a failure between the two, the next run merges the same files again, which is
idempotent and yields the same quotes.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from quotelake import schemas
from quotelake.errors import FatalFileError, MissingLayerError
from quotelake.functions.dates import utc_day, utc_midnight
from quotelake.functions.measures import total
from quotelake.jobs.audit import AuditRecord, audited, count_rows
from quotelake.jobs.concurrency import concurrently
from quotelake.operators.columns import conform_silver
from quotelake.operators.ledger import find_pending_files
from quotelake.operators.quality import (
    FATAL_FILE_STATUSES,
    file_quality,
    validate_files,
    with_format_flags,
)
from quotelake.operators.quotes import (
    DELIVERY_PRECEDENCE,
    deduplicate_by_key,
    is_valid,
    standardize,
    upsert,
)
from quotelake.sources.archive import combine_with_archive
from quotelake.sources.bronze import Bronze
from quotelake.sources.lake import FILE_QUALITY_LOG, Lake
from quotelake.sources.scratch import cached, materialize_with_metrics
from quotelake.sources.snapshots import Snapshot, collect_months

log = logging.getLogger(__name__)


class IngestionStep(Enum):
    """The stages of an ingestion run at which new data has been persisted."""

    SILVER_STAGED = "the new Silver files are written but not yet visible"
    SILVER_PUBLISHED = "the new Silver is visible, the ledger is still the old one"


def ingest(
    spark: SparkSession,
    lake_root: str,
    run_time: datetime,
    *,
    bronze: Bronze | None = None,
    strict: bool = False,
    keep_range: bool = False,
    on_step: Callable[[IngestionStep], None] = lambda step: None,
) -> AuditRecord:
    """Validate the Bronze files not yet in the ledger and upsert their quotes into Silver.

    Unreadable files are reported but not added to the ledger, so a later run picks them up once fixed.
    A run with no readable new files publishes nothing. Withdrawn files are always skipped.

    Args:
        run_time: the ``processed_at`` value of every quote written.
        bronze: the file source; defaults to the lake's own Bronze folder.
        strict: raise :class:`FatalFileError` without merging anything if any file fails validation fatally.
        keep_range: also store open, high and low. Always enabled if Silver already has those columns.
        on_step: callback invoked at each :class:`IngestionStep`; raising from it aborts the run at that step.
    """
    lake = Lake(spark, lake_root)
    bronze = bronze or lake.bronze
    with audited(lake, "ingest", run_time) as run:
        listing = bronze.listing()
        ledger = lake.ledger.read()
        silver = lake.silver.read()
        pending = find_pending_files(listing, ledger.union(lake.withdrawn.read()))
        run.counts |= count_rows(
            files_listed=listing,
            ledger_entries=ledger,
            files_new=pending,
            silver_before=silver,
        )
        _require_files(run)
        run.counts |= {
            "records_read": 0,
            "records_valid": 0,
            "silver_after": run.counts["silver_before"],
        }
        if not run.counts["files_new"]:
            run.status = "idle"
            return run

        records = (
            with_format_flags(bronze.read(pending)) if strict else bronze.read(pending)
        )
        keep_range = keep_range or set(schemas.RANGE_COLUMNS) <= set(silver.columns)
        with cached(standardize(records, keep_range)) as typed:
            if strict:
                _raise_on_fatal_files(typed, pending)
            quotes = select_valid_quotes(
                typed.withColumn("processed_at", lit(run.run_time)), bronze
            )
            # This action warms the cache. Otherwise both concurrent writes would read and parse the records.
            months = collect_months(quotes)
            write_report = partial(_write_quality_report, lake, run, typed, pending)
            readable_files, (staged, rows_written) = concurrently(
                spark, write_report, partial(_stage_upsert, lake, quotes, months)
            )
        if run.counts["files_unreadable"] == run.counts["files_new"]:
            return run
        on_step(IngestionStep.SILVER_STAGED)
        if staged or not lake.silver.exists():
            snapshot = staged or Snapshot(1, quotes.schema.toNullable().toDDL(), {})
            run.counts["silver_after"] = _publish_silver(lake, snapshot, rows_written)
        on_step(IngestionStep.SILVER_PUBLISHED)
        lake.ledger.append(readable_files)
        return run


def rebuild(
    spark: SparkSession,
    lake_root: str,
    run_time: datetime,
    *,
    bronze: Bronze | None = None,
    as_landed: bool = False,
    keep_range: bool = False,
) -> AuditRecord:
    """Rebuild Silver and the ledger from the full Bronze history: the archive plus any unarchived files.

    The existing Silver stays readable until the new one is complete, and keeps open, high and low if it has them.
    By default all files are treated as a single run. ``as_landed`` reproduces the result of daily runs instead:
    each quote is stamped with its file's landing date, and later dates take precedence regardless of file name.
    Both modes use a single aggregation rather than a merge per day. See :func:`ingest` for the other arguments.
    """
    lake = Lake(spark, lake_root)
    with audited(lake, "rebuild", run_time) as run:
        bronze = combine_with_archive(bronze or lake.bronze, lake.archive)
        files, metrics = materialize_with_metrics(
            bronze.listing().join(lake.withdrawn.read(), "source_file", "left_anti")
        )
        run.counts["files_listed"] = metrics["rows"]
        _require_files(run)
        with cached(
            standardize(bronze.read(files), keep_range or lake.keeps_range())
        ) as typed:
            with_run_time = typed.withColumn("processed_at", lit(run.run_time))
            timestamped = (
                with_processed_at(typed, files) if as_landed else with_run_time
            )
            quotes = deduplicate_by_key(
                select_valid_quotes(timestamped, bronze),
                precedence=("processed_at", *DELIVERY_PRECEDENCE),
            )
            readable_files, staged = concurrently(
                spark,
                lambda: _write_quality_report(lake, run, typed, files),
                lambda: lake.silver.stage_replacement(quotes),
            )
        lake.silver.publish(staged)
        run.counts["silver_after"] = lake.silver.read(staged).count()
        lake.ledger.replace(readable_files)
        return run


def with_processed_at(records: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``processed_at``, set to UTC midnight of the day each record's file landed."""
    landing_times = files.select(
        "source_file", utc_midnight(utc_day("landed_at")).alias("processed_at")
    )
    return records.join(landing_times, "source_file")


def select_valid_quotes(typed: DataFrame, bronze: Bronze) -> DataFrame:
    """Select valid quotes in the Silver schema, with ``source_file`` set to the delivery name used for precedence."""
    delivery = bronze.delivery(col("source_file")).alias("source_file")
    range_columns = [name for name in schemas.RANGE_COLUMNS if name in typed.columns]
    return typed.filter(is_valid()).select(
        *schemas.QUOTE_KEY, "price", "volume", "processed_at", delivery, *range_columns
    )


def _stage_upsert(
    lake: Lake, quotes: DataFrame, months: set[str]
) -> tuple[Snapshot | None, int]:
    """Stage the next Silver snapshot and return it with the number of rows written, or ``(None, 0)`` if no quotes."""
    if not months:
        return None, 0
    write_metrics = Observation()
    staged = lake.silver.stage_merge(
        quotes,
        lambda existing, updates: upsert(conform_silver(existing), updates),
        months,
        write_metrics,
    )
    return staged, write_metrics.get["rows"]


def _publish_silver(lake: Lake, staged: Snapshot, rows_written: int) -> int:
    """Publish a Silver snapshot and return its row count, without re-reading the newly written data."""
    rewritten = staged.without(lake.silver.current())
    unchanged = staged.without(rewritten)
    lake.silver.publish(staged)
    return rows_written + (
        lake.silver.read(unchanged).count() if unchanged.parts else 0
    )


def _require_files(run: AuditRecord) -> None:
    if not run.counts["files_listed"]:
        raise MissingLayerError("Bronze holds no files")


def _raise_on_fatal_files(records: DataFrame, files: DataFrame) -> None:
    fatal_files = validate_files(records, files).filter(
        col("verdict").isin(*FATAL_FILE_STATUSES)
    )
    if first_failure := fatal_files.orderBy("source_file").first():
        raise FatalFileError(first_failure.source_file, first_failure.verdict)


def _write_quality_report(
    lake: Lake, run: AuditRecord, typed: DataFrame, files: DataFrame
) -> DataFrame:
    """Write per-file record counts, add their totals to the audit record, and return the readable files."""
    report_path = (
        f"{FILE_QUALITY_LOG}/run_date={run.run_time.date()}/run_id={run.run_id}"
    )
    totals = Observation()
    file_quality(typed, files).observe(
        totals,
        count_if(~col("readable")).alias("files_unreadable"),
        total("total_records").alias("records_read"),
        total("valid_records").alias("records_valid"),
    ).write.parquet(lake.path(report_path))
    run.counts |= totals.get
    if run.counts["files_unreadable"]:
        log.warning(
            "%d Bronze files are unreadable; see %s",
            run.counts["files_unreadable"],
            lake.path(report_path),
        )
    return (
        lake.read(report_path, schemas.FILE_QUALITY)
        .filter("readable")
        .select("source_file")
    )

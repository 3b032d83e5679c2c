"""Audit log with one row per job run, whether it succeeds or fails."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, create_map, lit, row_number
from pyspark.sql.types import StructType

from quotelake.errors import FatalFileError
from quotelake.functions.dates import as_utc
from quotelake.sources.lake import RUN_LOG, Lake

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, job string, run_time timestamp, started_at timestamp, status string, duration_seconds double, "
    "counts map<string, bigint>, error string, failed_file string, reason string, run_date date"
)


@dataclass
class AuditRecord:
    """Metadata and metrics for one job run. ``status`` is ``ok``, ``idle`` or ``failed``."""

    job: str
    run_time: datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    status: str = "ok"
    duration_seconds: float = 0.0
    counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None
    failed_file: str | None = None
    reason: str | None = None


@contextmanager
def audited(lake: Lake, job: str, run_time: datetime) -> Iterator[AuditRecord]:
    """Time the block and append its :class:`AuditRecord` to the audit log. Exceptions are recorded and re-raised."""
    record = AuditRecord(job, as_utc(run_time))
    start_time = time.monotonic()
    try:
        yield record
    except BaseException as error:
        record.status, record.error = "failed", f"{type(error).__name__}: {error}"
        if isinstance(error, FatalFileError):
            record.failed_file, record.reason = error.source_file, error.reason
        raise
    finally:
        record.duration_seconds = time.monotonic() - start_time
        log.info(
            "%s %s after %.1f s: %s",
            job,
            record.status,
            record.duration_seconds,
            record.error or record.counts,
        )
        try:
            _append_audit_record(lake, record)
        except Exception:
            if record.status != "failed":
                raise
            log.exception("the failure of %s could not be audited", job)


def read_runs(lake: Lake, job: str) -> DataFrame:
    """Return a job's audit records, numbered by ``run_no`` in order of start time."""
    runs = lake.read(RUN_LOG, RUN_SCHEMA).filter(col("job") == job)
    return runs.withColumn(
        "run_no",
        row_number().over(Window.partitionBy("job").orderBy("started_at", "run_time")),
    )


def count_rows(**tables: DataFrame) -> dict[str, int]:
    """Return the row count of each table, computed in a single Spark action."""
    counts = [df.agg(lit(name), count("*")) for name, df in tables.items()]
    return dict(reduce(lambda left, right: left.union(right), counts).collect())


def _append_audit_record(lake: Lake, record: AuditRecord) -> None:
    columns = {
        name: lit(value) for name, value in vars(record).items() if name != "counts"
    }
    columns["counts"] = create_map(
        *(lit(item) for pair in record.counts.items() for item in pair)
    )
    columns["run_date"] = lit(record.run_time.date())
    record_df = (
        lake.spark.range(1, numPartitions=1)
        .withColumns(columns)
        .to(StructType.fromDDL(RUN_SCHEMA))
    )
    record_df.write.mode("append").partitionBy("run_date").parquet(lake.path(RUN_LOG))

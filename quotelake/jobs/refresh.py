"""The scheduled end-to-end pipeline, which runs every stage in order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.audit import AuditRecord, audited
from quotelake.jobs.extract import extract
from quotelake.jobs.gold import build_gold
from quotelake.jobs.marts import publish_marts
from quotelake.jobs.silver import ingest
from quotelake.sources.bronze import Bronze
from quotelake.sources.lake import Lake


def refresh_lake(
    spark: SparkSession,
    lake_root: str,
    run_time: datetime,
    *,
    responses: DataFrame | None = None,
    bronze: Bronze | None = None,
    strict: bool = False,
    full: bool = False,
) -> AuditRecord:
    """Extract ``responses``, if any are given, then ingest pending files, rewrite Gold and publish the marts.

    Each stage reads the previous stage's persisted output. A failure skips the remaining stages and is audited
    with the counts collected so far. Every stage is idempotent, so a failed run can safely be retried.
    Only months that are new in Silver or were modified in Gold are rewritten, unless ``full`` is set.
    """
    with audited(Lake(spark, lake_root), "refresh", run_time) as audit_record:
        if responses is not None:
            audit_record.counts |= extract(spark, lake_root, responses)
        audit_record.counts |= ingest(
            spark, lake_root, run_time, bronze=bronze, strict=strict
        ).counts
        audit_record.counts |= build_gold(spark, lake_root, incremental=not full)
        audit_record.counts |= publish_marts(spark, lake_root, incremental=not full)
        return audit_record

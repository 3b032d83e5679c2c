"""Extract API responses into Bronze."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from quotelake.jobs.concurrency import concurrently
from quotelake.operators.responses import (
    STATUSES,
    batch_day,
    classify_responses,
    flatten_series,
    status_counts,
)
from quotelake.sources.lake import RESPONSE_LOG, Lake
from quotelake.sources.partitions import overwrite_partitions

log = logging.getLogger(__name__)


def extract(
    spark: SparkSession, lake_root: str, responses: DataFrame, feed: str = "daily"
) -> dict[str, int]:
    """Flatten ``responses`` into one Bronze batch per extraction day and return the extraction counts.

    Responses that failed or have no time series are recorded in the response log and do not fail the job.
    Each day's batch overwrites the previous one for the same ``feed``, even if no records loaded, so
    pass complete days. A day whose records are unchanged keeps its files, so its ledger entries stay valid.
    """
    lake = Lake(spark, lake_root)
    # The payloads are parsed once for each output, which is cheaper than caching the parsed series.
    classified = classify_responses(responses)
    statuses = (
        classified.drop("series")
        .withColumn("feed", lit(feed))
        .hint("rebalance", "batch_day")
    )
    batch_days = responses.select(batch_day())
    observation = Observation()
    status_writer = overwrite_partitions(
        statuses.observe(observation, *status_counts()), "batch_day", "feed"
    )
    concurrently(
        responses.sparkSession,
        lambda: lake.bronze.write_batches(flatten_series(classified), batch_days, feed),
        lambda: status_writer.parquet(lake.path(RESPONSE_LOG)),
    )

    counts = {f"responses_{status}": observation.get[status] for status in STATUSES}
    counts["records_extracted"] = observation.get["quotes"]
    has_failures = counts["responses_failed"] or counts["responses_no_series"]
    log.log(logging.WARNING if has_failures else logging.INFO, "extraction: %s", counts)
    return counts

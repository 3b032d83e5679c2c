"""Streaming jobs that consume quote responses."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.extract import extract
from quotelake.operators.responses import compute_hourly_health
from quotelake.sources.lake import EXTRACTION_HEALTH, Lake
from quotelake.sources.snapshots import SnapshotTable
from quotelake.streaming.runner import run_available_now

# Each state partition commits files on every micro-batch, and hourly counts need only a few partitions.
_STATE_PARTITIONS = 8


def extract_continuously(
    spark: SparkSession, lake_root: str, responses_stream: DataFrame
) -> None:
    """Append a stream of responses to Bronze exactly once, partitioned by extraction date.

    Each micro-batch is written as a separate feed, so a replay overwrites only its own output.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        extract(spark, lake_root, batch_df, feed=f"stream-{batch_id}")

    run_available_now(
        Lake(spark, lake_root), "responses", responses_stream, append_batch
    )


def monitor_extraction(
    spark: SparkSession, lake_root: str, responses_stream: DataFrame
) -> DataFrame:
    """Update the hourly counts of loaded, rate-limited and failed responses and return the stored table.

    State is only one row per hour, so it is never evicted and late responses are counted in the correct hour.
    """
    lake = Lake(spark, lake_root)
    hourly_health_df = compute_hourly_health(responses_stream)
    table = SnapshotTable(
        spark, lake.path(EXTRACTION_HEALTH), hourly_health_df.schema.toDDL()
    )

    def publish_counts(counts_df: DataFrame, _: int) -> None:
        table.replace(counts_df)

    run_available_now(
        lake,
        "extraction_health",
        hourly_health_df,
        publish_counts,
        output_mode="complete",
        state_partitions=_STATE_PARTITIONS,
    )
    return table.read()

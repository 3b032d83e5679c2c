"""Runs streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from quotelake.session import temporary_setting
from quotelake.sources.lake import STREAMS, Lake

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_available_now(
    lake: Lake,
    stream_name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all input since the last checkpoint of ``stream_name`` with ``on_batch``, then stop."""
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    # By default, a file stream launches one task per file just to fetch its metadata.
    with temporary_setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        partitions_override = temporary_setting(
            spark, _SHUFFLE_PARTITIONS_KEY, str(state_partitions)
        )
        with partitions_override if state_partitions else nullcontext():
            query = writer.option(
                "checkpointLocation", lake.path(STREAMS, stream_name, "checkpoint")
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

"""Streaming aggregation from Silver to Gold."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.columns import REQUIRED_SILVER_COLUMNS, conform_silver
from quotelake.operators.gold import (
    repartition_by_date_range,
    build_daily_gold,
    dates_of,
    filter_by_dates,
)
from quotelake.sources.batch_log import BatchLog
from quotelake.sources.lake import STREAMS, Lake
from quotelake.streaming.runner import run_available_now


def maintain_gold(
    spark: SparkSession, lake_root: str, silver_stream: DataFrame
) -> None:
    """Rebuild the daily Gold partitions affected by each micro-batch.

    A day's rows may span many batches. Rows are logged on arrival and each day is always aggregated
    from that log, never from Gold itself, so a failure during an overwrite cannot lose data.
    """
    lake = Lake(spark, lake_root)
    conformed_df = (
        conform_silver(silver_stream)
        .select(*REQUIRED_SILVER_COLUMNS)
        .filter("date IS NOT NULL")
    )
    batch_log = BatchLog(
        spark, lake.path(STREAMS, "gold", "arrivals"), conformed_df.schema.toDDL()
    )

    def rebuild_partitions(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.write(batch_df, batch_id)
        dates = dates_of(batch_df)
        logged_df = batch_log.read(months={date.rpartition("-")[0] for date in dates})
        lake.write_gold(
            build_daily_gold(
                repartition_by_date_range(filter_by_dates(logged_df, dates))
            )
        )

    run_available_now(lake, "gold", conformed_df, rebuild_partitions)

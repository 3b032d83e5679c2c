"""An append-only table with idempotent writes for streaming micro-batches."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.functions.dates import month_label
from quotelake.sources.partitions import overwrite_partitions, read_if_present


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by month and batch ID. A replayed batch overwrites its partitions, avoiding duplicates."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        batch_df = df.withColumns(
            {"part_month": month_label(col("date")), "batch_id": lit(batch_id)}
        )
        overwrite_partitions(
            batch_df.hint("rebalance", "part_month"), "part_month", "batch_id"
        ).parquet(self.path)

    def read(
        self, months: Collection[str] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the log, optionally pruning partitions to ``months`` (``yyyy-MM``) and IDs below ``before_batch``."""
        df = read_if_present(
            self.spark, self.path, f"{self.schema}, part_month string, batch_id bigint"
        )
        if months is not None:
            df = df.filter(col("part_month").isin(list(months)))
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        return df.drop("part_month", "batch_id")

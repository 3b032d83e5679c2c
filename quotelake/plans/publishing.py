"""Entry points for the Gold and mart jobs, run standalone or as stages of an end-to-end refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.jobs.gold import build_gold, refresh_changed_days
from quotelake.jobs.marts import publish_marts
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.silver import ingest
from quotelake.operators.gold import compute_daily_totals, summarize_month
from quotelake.plans.ingestion import RUN_TIME
from quotelake.sources.export import Export


def silver_to_gold(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate Silver into a new date-partitioned Gold table and read it back."""
    lake = Export(spark, export_dir).restore("silver_quotes")
    build_gold(spark, lake.root)
    return lake.read_gold()


def gold_partition_overwrite(spark: SparkSession, export_dir: str) -> DataFrame:
    """Overwrite only the Gold partitions for dates present in Silver and return the full Gold table."""
    lake = Export(spark, export_dir).restore("silver_quotes", "gold_quotes")
    build_gold(spark, lake.root)
    return lake.read_gold()


def gold_changed_days_refresh(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the Gold partitions affected by an upsert and return their change counts and new totals."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files")
    build_gold(spark, lake.root)
    ingest(spark, lake.root, run_time, bronze=export.bronze())
    change_counts = refresh_changed_days(spark, lake.root)
    return change_counts.join(compute_daily_totals(lake.read_gold()), "date").select(
        "date", "inserted", "updated", col("symbols").alias("gold_rows"), "mean_price"
    )


def gold_month_scan(
    spark: SparkSession, export_dir: str, year: int = 2024, month: int = 7
) -> DataFrame:
    """Summarize one month of Gold per symbol, using partition pruning to read only that month."""
    lake = Export(spark, export_dir).restore("gold_quotes")
    return summarize_month(lake.read_gold(), year, month)


def gold_to_marts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the price, volume and variation marts from the stored Gold and read them back side by side."""
    lake = Export(spark, export_dir).restore("gold_quotes")
    publish_marts(spark, lake.root)
    return lake.read_marts()


def responses_to_marts(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the API responses through Bronze, Silver and Gold in an empty lake and return the marts."""
    export = Export(spark, export_dir)
    lake = export.restore()
    refresh_lake(spark, lake.root, run_time, responses=export.table("api_responses"))
    return lake.read_marts()


def scheduled_lake_refresh(
    spark: SparkSession, export_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Process an existing lake's pending files through Silver and Gold and return the marts."""
    export = Export(spark, export_dir)
    lake = export.restore("silver_quotes", "processed_files", "gold_quotes")
    refresh_lake(spark, lake.root, run_time, bronze=export.bronze())
    return lake.read_marts()

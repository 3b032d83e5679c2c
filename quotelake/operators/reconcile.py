"""Reconcile each layer against its upstream layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from quotelake.functions.sizing import tasks_for
from quotelake.operators.quotes import filter_valid_quotes
from quotelake.schemas import QUOTE_KEY


def reconcile_silver(
    records: DataFrame, processed_files: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the keys that do not match between Silver and the processed Bronze files.

    A Silver quote matches if any Bronze record, even a superseded one, has the same price and volume. The
    two sides are unioned and aggregated instead of joined. To avoid skew on heavily duplicated quotes, rows
    are salted by source file and aggregated in two stages. Rows are repartitioned before grouping, and the
    partition count scales with input size to keep per-task memory bounded.
    """
    quote_columns = (*QUOTE_KEY, "price", "volume")
    bronze_quotes = filter_valid_quotes(
        records.join(processed_files, "source_file", "left_semi")
    ).select(*quote_columns, "source_file")
    combined = bronze_quotes.unionByName(
        silver.select(*quote_columns, lit(True).alias("stored")),
        allowMissingColumns=True,
    )
    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism, tasks_for(records, silver)
    )
    salted = combined.withColumn(
        "lane", pmod(xxhash64("source_file"), lit(num_partitions))
    )
    # Flag only one record per key and file, so that summing the flags gives a distinct file count.
    is_first = (
        row_number().over(
            Window.partitionBy(*QUOTE_KEY, "lane", "source_file").orderBy("price")
        )
        == 1
    )
    flagged = salted.repartition(num_partitions, *QUOTE_KEY, "lane").withColumns(
        {
            "files": (is_first & isnull("stored")).cast("long"),
            "delivered": isnull("stored"),
        }
    )
    aggregations = (
        F.sum("files").alias("files"),
        *(bool_or(flag).alias(flag) for flag in ("stored", "delivered")),
    )
    aggregated = (
        flagged.fillna({"stored": False})
        .groupBy(*quote_columns, "lane")
        .agg(*aggregations)
    )
    aggregated = (
        aggregated.repartition(num_partitions, *QUOTE_KEY)
        .groupBy(*quote_columns)
        .agg(*aggregations)
    )
    per_key = aggregated.groupBy(*QUOTE_KEY).agg(
        F.sum("files").alias("bronze_file_count"),
        expr("max(price) FILTER (WHERE stored) AS silver_price"),
        expr("max(volume) FILTER (WHERE stored) AS silver_volume"),
        expr("bool_or(stored AND delivered) AS supported"),
    )
    mismatch_type = (
        when(isnull("silver_price"), "missing_in_silver")
        .when(col("bronze_file_count") == 0, "not_in_bronze")
        .otherwise("differs")
    )
    return per_key.filter("NOT supported").select(
        *QUOTE_KEY,
        mismatch_type.alias("finding"),
        "bronze_file_count",
        "silver_price",
        "silver_volume"
    )


def reconcile_gold_days(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Classify each date as ``current``, ``stale``, ``missing`` (only in Silver) or ``orphan`` (only in Gold)."""
    silver_quotes = silver.select(
        *QUOTE_KEY, "price", "volume", lit(True).alias("in_silver")
    )
    gold_quotes = gold.select(
        *QUOTE_KEY, "avg_price", "avg_volume", lit(True).alias("in_gold")
    )
    counts = (
        silver_quotes.join(gold_quotes, list(QUOTE_KEY), "full")
        .groupBy("date")
        .agg(
            count_if(isnull("in_gold")).alias("only_silver"),
            count_if(isnull("in_silver")).alias("only_gold"),
            expr("count_if(in_silver AND in_gold) AS matched"),
            expr("count_if(avg_price = price AND avg_volume = volume) AS equal_rows"),
        )
    )
    return counts.selectExpr(
        "date",
        """CASE WHEN matched + only_gold = 0 THEN 'missing'
                WHEN matched + only_silver = 0 THEN 'orphan'
                WHEN matched + only_silver + only_gold = equal_rows THEN 'current'
                ELSE 'stale' END AS state""",
        "only_silver",
        "only_gold",
        "equal_rows",
        "matched - equal_rows AS different_rows",
    )

"""Single-pass Bronze cardinality and frequency statistics. Tasks shuffle sketches or counts, not raw records."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from quotelake.functions.dates import utc_day, week_start
from quotelake.functions.measures import total
from quotelake.sources.scratch import materialize_with_metrics

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def distinct_per_week(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count records and estimate distinct symbols and quotes, per landing week and overall (period ``all``)."""
    file_weeks = files.select(
        "source_file", week_start(utc_day("landed_at")).alias("week")
    )
    # Hash the values first, because the HLL sketch would ignore an empty-string symbol.
    weekly_sketches = (
        records.dropna(subset=["symbol", "raw_date"])
        .join(file_weeks, "source_file")
        .groupBy("week")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("symbol"), _HLL_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "raw_date"), _HLL_BITS).alias("quotes"),
        )
    )
    period_sketches = weekly_sketches.withColumn(
        "period", explode(array(col("week").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("records").alias("records"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("symbols", "quotes")
        ),
    )


def find_frequent_symbols(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of the records, with exact counts.

    Counts are partially aggregated before the shuffle and merged in parallel. A frequent-items
    sketch would be smaller, but Spark merges all partial sketches in a single task.
    """
    counts = (
        records.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(count("*").alias("records"))
    )
    counts, metrics = materialize_with_metrics(counts, records=total("records"))
    min_count = math.ceil(Fraction(str(min_share)) * metrics["records"])
    return counts.filter(col("records") >= min_count).withColumn(
        "total_records", lit(metrics["records"]).cast("long")
    )

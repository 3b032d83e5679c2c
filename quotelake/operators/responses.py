"""Classify quote API responses and extract their records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    window,
    xxhash64,
)

from quotelake.functions.dates import day_label, utc_day
from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.json_text import parse_strict_json
from quotelake.functions.measures import total
from quotelake.schemas import QUOTE_JSON_KEYS, SERIES_JSON_KEY, string_columns_ddl
from quotelake.sources.scratch import materialize

STATUSES = ("loaded", "no_series", "failed")

_SERIES_PAYLOAD_SCHEMA = f"struct<`{SERIES_JSON_KEY}` map<string, struct<{string_columns_ddl(QUOTE_JSON_KEYS.values())}>>>"
_UNTYPED_PAYLOAD_SCHEMA = f"struct<`{SERIES_JSON_KEY}` string>"
_SALT_BUCKETS = 1024


def batch_day() -> Column:
    """Return a response's extraction date: the UTC date of ``fetched_at``, formatted as ``yyyyMMdd``."""
    return day_label(utc_day("fetched_at")).alias("batch_day")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``series``, ``status``, ``quote_count`` and the extraction's ``batch_day``.

    The status is ``loaded`` if the payload contains a series, even an empty one; ``no_series`` for any other
    JSON object, such as a rate limit message; and ``failed`` otherwise. Malformed payloads never raise.
    """
    payload = col("payload")
    series = col("series")
    parsed = with_pushdown_barrier(
        responses,
        series=parse_strict_json(payload, _SERIES_PAYLOAD_SCHEMA)[SERIES_JSON_KEY],
    )
    status = (
        when(series.isNotNull(), "loaded")
        .when(
            parse_strict_json(payload, _UNTYPED_PAYLOAD_SCHEMA).isNotNull(), "no_series"
        )
        .otherwise("failed")
    )
    return parsed.withColumns(
        {
            "status": status,
            "quote_count": when(series.isNotNull(), size(series))
            .otherwise(0)
            .cast("bigint"),
            "batch_day": batch_day(),
        }
    ).drop("payload")


def flatten_series(classified: DataFrame) -> DataFrame:
    """Explode each series into one raw record per entry, with the requested symbol. Values stay unparsed."""
    entries = classified.select(
        "response_id",
        "batch_day",
        "symbol",
        explode("series").alias("raw_date", "quote"),
    )
    fields = [
        col("quote")[json_key].alias(name) for name, json_key in QUOTE_JSON_KEYS.items()
    ]
    return entries.select("response_id", "batch_day", "symbol", "raw_date", *fields)


def status_counts() -> list[Column]:
    """Return aggregate expressions for classified responses: a count per status and the total ``quotes``."""
    per_status = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    return [*per_status, total("quote_count").alias("quotes")]


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses by status for each UTC hour. Supports both batch and streaming DataFrames."""
    hourly_counts = (
        classify_responses(responses)
        .groupBy(window("fetched_at", "1 hour"))
        .agg(*status_counts())
    )
    return hourly_counts.select(
        col("window.start").alias("hour_start"), *STATUSES, "quotes"
    )


def find_symbols_to_refetch(universe: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the symbols in ``universe`` that were never requested or whose latest response had no series.

    ``misses`` counts the responses since the last successful load. A heavily retried symbol would
    cause skew, so responses are joined to their last success with a salted join key.
    """
    attempts = materialize(
        classify_responses(responses).select(
            "symbol",
            pmod(xxhash64("response_id"), lit(_SALT_BUCKETS)).alias("salt"),
            struct("fetched_at", "response_id").alias("attempt"),
            (col("status") == "loaded").alias("loaded"),
        )
    )
    last_successes = (
        attempts.groupBy("symbol", "salt")
        .agg(F.max(when(col("loaded"), col("attempt"))).alias("success"))
        .withColumn("success", F.max("success").over(Window.partitionBy("symbol")))
    )
    failed_attempts = attempts.filter("NOT loaded").join(
        last_successes, ["symbol", "salt"]
    )
    events = (
        failed_attempts.filter("success IS NULL OR attempt > success")
        .select("symbol", "attempt")
        .unionByName(
            last_successes.select("symbol", "success"), allowMissingColumns=True
        )
        .unionByName(
            universe.select("symbol", lit(True).alias("listed")),
            allowMissingColumns=True,
        )
    )
    per_symbol = events.groupBy("symbol").agg(
        count("attempt").alias("misses"),
        F.max("success.fetched_at").alias("last_loaded_at"),
        F.max("attempt.fetched_at").alias("last_tried_at"),
        bool_or("listed").alias("listed"),
    )
    return per_symbol.filter("listed AND (misses > 0 OR last_loaded_at IS NULL)").drop(
        "listed"
    )

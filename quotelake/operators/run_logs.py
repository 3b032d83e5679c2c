"""Parse ingestion text logs into one summary row per run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    nullif,
    regexp_extract,
    split,
    translate,
    unix_millis,
    when,
)

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.measures import total
from quotelake.operators.ordering import OrderingStrategy, apply_with_skew_handling

# Matches the log entry prefix: "yyyy-MM-dd HH:mm:ss,SSS - LEVEL - ".
_ENTRY_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} - (INFO|WARNING|ERROR) - "
_COUNTERS = ("read", "kept", "dropped")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse log entries into ``logged_at``, ``level`` and ``message``, dropping continuation lines."""
    entries = lines.filter(col("log_line").rlike(_ENTRY_PREFIX_PATTERN))
    parts = split("log_line", " - ", 3)
    logged_at = concat(translate(parts[0], ",", "."), lit("Z")).try_cast("timestamp")
    parsed = with_pushdown_barrier(
        entries, logged_at=logged_at, level=parts[1], message=parts[2]
    )
    return parsed.filter("logged_at IS NOT NULL").drop("log_line")


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Return each run's status, record counts and duration.

    A run spans from "run started" to the next such entry or the end of the log file. Its status is ``failed``
    if it logged an error, else ``ok`` if it logged "run ended", else ``killed``. Handles logs of any length.
    """
    return apply_with_skew_handling(
        _extract_events(lines), lines.select("log_file"), _aggregate_runs
    )


def _extract_events(lines: DataFrame) -> DataFrame:
    """Extract start, end, error and counter events. Message text is dropped to avoid shuffling it."""
    message = col("message")
    return parse_log_entries(lines).select(
        "log_file",
        "line_no",
        "logged_at",
        when(message == "run started", col("line_no")).alias("starts"),
        when(message == "run ended", col("line_no")).alias("ends"),
        (col("level") == "ERROR").alias("error"),
        *(_extract_counter(message, name) for name in _COUNTERS),
    )


def _aggregate_runs(events: DataFrame, ordering: OrderingStrategy) -> DataFrame:
    with_previous_start = (
        ordering(events, ["log_file"], ["line_no"])
        .with_preceding_max("earlier_start", col("starts"))
        .rows
    )
    run_events = with_previous_start.withColumn(
        "start_line", coalesce("starts", "earlier_start")
    ).filter("start_line IS NOT NULL")
    started_at = min_by("logged_at", "starts")
    ended_at = min_by("logged_at", "ends")
    return run_events.groupBy("log_file", "start_line").agg(
        started_at.alias("started_at"),
        when(bool_or("error"), "failed")
        .when(ended_at.isNotNull(), "ok")
        .otherwise("killed")
        .alias("status"),
        *(total(name).alias(f"records_{name}") for name in _COUNTERS),
        (unix_millis(ended_at) - unix_millis(started_at)).alias("duration_ms"),
    )


def _extract_counter(message: Column, name: str) -> Column:
    digits = regexp_extract(message, rf"\Arecords {name}: (\d+)\z", 1)
    return nullif(digits, lit("")).try_cast("bigint").alias(name)

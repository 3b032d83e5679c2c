"""Build the data marts from Gold."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, format_string

from quotelake import schemas
from quotelake.errors import MissingLayerError
from quotelake.functions.measures import total
from quotelake.jobs.concurrency import concurrently
from quotelake.operators.marts import (
    MARTS,
    compute_monthly_subtotals,
    summarize_subtotals,
    summarize_symbols,
)
from quotelake.sources.lake import GOLD, MART_SUBTOTALS, Lake
from quotelake.sources.scratch import materialized
from quotelake.sources.snapshots import MonthlyTable

log = logging.getLogger(__name__)


def publish_marts(
    spark: SparkSession, lake_root: str, *, incremental: bool = False
) -> dict[str, int]:
    """Overwrite the three marts from all of Gold; return the counts of Gold rows covered and symbols published.

    Use ``incremental`` directly after a Gold build. It maintains subtotals per symbol and month, and scans only the
    months whose file fingerprints, as recorded by that build, have changed since the subtotals were computed.
    """
    lake = Lake(spark, lake_root)
    gold = lake.read_gold()
    if gold.isEmpty():
        raise MissingLayerError(f"there is no Parquet data in {lake.path(GOLD)}")
    observation = Observation()
    metric_exprs = total("days").alias("gold_rows_read"), count("symbol").alias(
        "symbols"
    )
    summary = (
        summarize_subtotals(_refresh_subtotals(lake, gold))
        if incremental
        else summarize_symbols(gold)
    )
    write_marts(lake, summary.observe(observation, *metric_exprs))
    log.info("marts published: %s", observation.get)
    return observation.get


def write_marts(lake: Lake, summary: DataFrame) -> None:
    """Materialize the per-symbol summary once, then overwrite the marts from it concurrently."""
    with materialized(summary.filter("symbol IS NOT NULL")) as materialized_summary:
        concurrently(
            lake.spark,
            *(partial(lake.write_mart, mart, materialized_summary) for mart in MARTS),
        )


def _refresh_subtotals(lake: Lake, gold: DataFrame) -> DataFrame:
    table = MonthlyTable(
        lake.spark, lake.path(MART_SUBTOTALS), schemas.MONTHLY_SUBTOTALS
    )
    last_build = lake.gold_sources.read(lake.gold_sources.latest_version())
    if stale_months := table.current().notes_unlike(last_build.notes):
        subtotals = compute_monthly_subtotals(
            gold.filter(format_string("%04d-%02d", "year", "month").isin(stale_months))
        )
        table.publish(
            replace(
                table.stage_merge(subtotals, lambda _, updates: updates, stale_months),
                notes=last_build.notes,
            )
        )
    return table.read()

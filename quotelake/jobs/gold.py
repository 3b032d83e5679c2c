"""Build Gold from Silver.

As its last step, each build records the Silver snapshot it read and a fingerprint of each Gold month's files.
Later builds use these to find new Silver data, no matter how many ingestions ran in between, and to detect
Gold files that were modified or deleted. An interrupted job can safely be rerun.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from quotelake.errors import MissingLayerError
from quotelake.functions.dates import month_label
from quotelake.functions.measures import total
from quotelake.operators.columns import conform_silver
from quotelake.operators.gold import (
    changed_days,
    repartition_by_date_range,
    build_daily_gold,
    dates_of,
    filter_by_dates,
)
from quotelake.sources.lake import Lake
from quotelake.sources.scratch import materialize, materialize_with_metrics
from quotelake.sources.snapshots import EXTERNAL, Snapshot

log = logging.getLogger(__name__)


def build_gold(
    spark: SparkSession, lake_root: str, *, incremental: bool = False
) -> dict[str, int]:
    """Overwrite the Gold partition of every day in Silver, keeping other days; return the number of rows written.

    ``incremental`` produces the same result, but skips months whose Silver and Gold files are both unchanged
    since the last build.
    """
    lake = Lake(spark, lake_root)
    snapshot = _require_silver_snapshot(lake)
    pending = (
        snapshot.without(_validate_source_snapshot(lake, snapshot)[0])
        if incremental
        else snapshot
    )
    rows_written = _overwrite_day_partitions(
        lake, conform_silver(lake.silver.read(pending))
    )
    _record_source_snapshot(lake, snapshot)
    return {"gold_rows_written": rows_written}


def refresh_changed_days(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rewrite only the days whose prices or volumes differ from the Silver snapshot that Gold was last built from.

    Returns those days with their change counts. Months shared by both snapshots are not read. A month is treated as
    new if it was modified in Gold or its previous Silver data has been vacuumed.
    """
    lake = Lake(spark, lake_root)
    snapshot = _require_silver_snapshot(lake)
    baseline, modified_months = _validate_source_snapshot(lake, snapshot)
    old_quotes = conform_silver(
        lake.silver.read(lake.silver.still_stored(baseline.without(snapshot)))
    )
    new_quotes = conform_silver(lake.silver.read(snapshot.without(baseline)))
    changes = materialize(
        changed_days(
            old_quotes.filter(~month_label(col("date")).isin(modified_months)),
            new_quotes,
        )
    )
    rewrite_days(spark, lake_root, dates_of(changes))
    _record_source_snapshot(lake, snapshot)
    return changes


def rewrite_days(
    spark: SparkSession, lake_root: str, dates: Sequence[str]
) -> dict[str, int]:
    """Overwrite the Gold partitions for ``dates`` (``yyyy-MM-dd``) from Silver, emptying those with no Silver rows."""
    if not dates:
        return {"gold_rows_written": 0}
    lake = Lake(spark, lake_root)
    pruned_snapshot = _require_silver_snapshot(lake).only(
        {date.rpartition("-")[0] for date in dates}
    )
    quotes = filter_by_dates(conform_silver(lake.silver.read(pruned_snapshot)), dates)
    daily_counts, metrics = materialize_with_metrics(
        quotes.groupBy("date").count(), quotes=total("count")
    )
    rows_written = _overwrite_day_partitions(lake, quotes, metrics["quotes"])
    lake.write_empty_gold_days(set(dates) - set(dates_of(daily_counts)))
    return {"gold_rows_written": rows_written}


def _require_silver_snapshot(lake: Lake) -> Snapshot:
    if not lake.silver.exists():
        raise MissingLayerError(f"there is no Silver at {lake.silver.path}")
    return lake.silver.current()


def _overwrite_day_partitions(
    lake: Lake, silver: DataFrame, rows: int | None = None
) -> int:
    observation = Observation()
    lake.write_gold(
        build_daily_gold(repartition_by_date_range(silver, rows)).observe(
            observation, count("*").alias("rows")
        )
    )
    log.info("Gold rows written: %d", observation.get["rows"])
    return observation.get["rows"]


def _validate_source_snapshot(
    lake: Lake, snapshot: Snapshot
) -> tuple[Snapshot, list[str]]:
    """Return the parts of the last build's source snapshot that Gold still reflects, and the modified Gold months.

    An externally written part may have been overwritten under the same name, so it is always treated as changed.
    """
    version = lake.gold_sources.latest_version()
    if not version:
        return replace(snapshot, parts={}), []
    previous = lake.gold_sources.read(version)
    modified_months = previous.notes_unlike(lake.gold_fingerprints())
    invalidated = {*modified_months, *({EXTERNAL} & snapshot.parts.keys())}
    return (
        replace(
            previous,
            parts={
                name: path
                for name, path in previous.parts.items()
                if name not in invalidated
            },
        ),
        modified_months,
    )


def _record_source_snapshot(lake: Lake, snapshot: Snapshot) -> None:
    version = lake.gold_sources.latest_version() + 1
    lake.gold_sources.add(
        replace(snapshot, version=version, notes=lake.gold_fingerprints())
    )

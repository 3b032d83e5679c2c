"""Retract bad source files from a live lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from quotelake.jobs.audit import audited
from quotelake.jobs.gold import rewrite_days
from quotelake.jobs.marts import write_marts
from quotelake.jobs.silver import select_valid_quotes
from quotelake.operators.gold import dates_of, filter_by_dates
from quotelake.operators.marts import summarize_symbols
from quotelake.operators.quotes import (
    deduplicate_by_key,
    build_retraction_log,
    standardize,
)
from quotelake.schemas import QUOTE_KEY
from quotelake.sources.archive import combine_with_archive
from quotelake.sources.bronze import Bronze
from quotelake.sources.lake import Lake
from quotelake.sources.scratch import materialize, materialize_with_metrics

# Symbols are broadcast as hash buckets, which caps the broadcast size no matter how many symbols are affected.
_SYMBOL_BUCKETS = 2**18


def retract_files(
    spark: SparkSession,
    lake_root: str,
    files: DataFrame,
    run_time: datetime,
    *,
    bronze: Bronze | None = None,
) -> DataFrame:
    """Remove the quotes sourced from ``files`` (``source_file``) from Silver, Gold and the marts; return the change log.

    Each affected quote is ``restored`` from the highest-precedence remaining ingested file, including archived files,
    or else ``removed``. Passing a part file of an extraction batch, or the name the batch is ranked by, retracts the
    whole batch. Bronze is not modified, but later ingestions and rebuilds skip these files.

    The log is written before Silver is updated and determines which Gold days to rewrite. The job can therefore be
    retried after a failure at any point, and rerunning it after a successful run does not change the result.
    """
    lake = Lake(spark, lake_root)
    with audited(lake, "withdraw", run_time) as audit_record:
        history = combine_with_archive(bronze or lake.bronze, lake.archive)
        delivery_key = history.delivery(col("source_file"))
        retracted_files = materialize(
            files.select(delivery_key.alias("old_file")).distinct()
        )
        matched_files = history.listing().join(
            retracted_files, delivery_key == col("old_file"), "left_semi"
        )
        file_names = matched_files.select("source_file").union(
            files.select("source_file")
        )
        lake.withdrawn.append(file_names.subtract(lake.withdrawn.read()))

        _replace_retracted_quotes(lake, history, retracted_files, audit_record.run_time)
        changes = lake.retractions.read().alias("log")
        changes = changes.join(
            retracted_files,
            changes["old_file"] == retracted_files["old_file"],
            "left_semi",
        )
        audit_record.counts |= {
            f"quotes_{action}": count
            for action, count in changes.groupBy("action").count().collect()
        }
        audit_record.counts |= rewrite_days(spark, lake_root, dates_of(changes))
        write_marts(lake, summarize_symbols(lake.read_gold()))
        return changes


def _replace_retracted_quotes(
    lake: Lake, history: Bronze, retracted_files: DataFrame, run_time: datetime
) -> None:
    silver = lake.silver.read()
    join_keys = list(QUOTE_KEY)
    if "source_file" not in silver.columns:
        return
    retracted_quotes, metrics = materialize_with_metrics(
        silver.join(retracted_files.toDF("source_file"), "source_file", "left_semi")
    )
    if not metrics["rows"]:
        return
    ingested_files = history.listing().join(
        lake.ledger.read(), "source_file", "left_semi"
    )
    remaining_files = materialize(
        ingested_files.join(lake.withdrawn.read(), "source_file", "left_anti")
    )
    dates = dates_of(retracted_quotes)
    candidates = _prefilter_by_symbols(
        filter_by_dates(history.read(remaining_files), dates, raw=True),
        retracted_quotes,
    )
    standardized = standardize(candidates, lake.keeps_range()).withColumn(
        "processed_at", lit(run_time)
    )
    deduplicated = deduplicate_by_key(select_valid_quotes(standardized, history))
    restored = materialize(deduplicated.join(retracted_quotes, join_keys, "left_semi"))
    lake.retractions.append(
        build_retraction_log(retracted_quotes, restored).subtract(
            lake.retractions.read()
        )
    )
    lake.silver.merge(
        retracted_quotes,
        lambda existing, deletes: existing.join(
            deletes, join_keys, "left_anti"
        ).unionByName(restored, allowMissingColumns=True),
        months={date.rpartition("-")[0] for date in dates},
    )


def _prefilter_by_symbols(records: DataFrame, quotes: DataFrame) -> DataFrame:
    """Filter ``records`` to the symbols in ``quotes`` without shuffling them. Hash collisions may keep extra symbols."""
    bucket = pmod(xxhash64("symbol"), lit(_SYMBOL_BUCKETS))
    target_buckets = quotes.select(bucket.alias("bucket")).distinct()
    return records.join(broadcast(target_buckets), bucket == col("bucket"), "left_semi")

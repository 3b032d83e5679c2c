"""Lake maintenance jobs. All are idempotent and none modifies Bronze."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.operators.quality import find_rejected_records
from quotelake.sources.archive import ARCHIVED, REPLACED, UNREADABLE
from quotelake.sources.bronze import Bronze
from quotelake.sources.lake import Lake
from quotelake.sources.scratch import cached, materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def compact_bronze(
    spark: SparkSession, lake_root: str, *, bronze: Bronze | None = None
) -> DataFrame:
    """Append the raw records of unarchived files to the archive, partitioned by ``landing_month``; return the archive.

    No other files are read. Records of files missing from the listing go to the ``unlisted`` partition. Archived
    records are retained after their file is deleted from Bronze, unless a changed extraction superseded that file.
    """
    lake = Lake(spark, lake_root)
    bronze = bronze or lake.bronze
    archive = lake.archive
    new_files, metrics = materialize_with_metrics(archive.lacking(bronze.known_files()))
    replaced = bronze.replaced(archive.files()).withColumn("entry", lit(REPLACED))
    if metrics["rows"]:
        landing_times = new_files.select("source_file", "landed_at")
        with cached(bronze.read(new_files)) as records:
            unreadable = records.filter("NOT readable").select(
                "source_file", lit(UNREADABLE).alias("entry")
            )
            file_entries = landing_times.join(
                materialize(unreadable), "source_file", "left"
            ).fillna({"entry": ARCHIVED})
            archive.add(
                records.filter("readable").join(landing_times, "source_file"),
                file_entries.unionByName(replaced),
            )
    return archive.records()


def quarantine(
    spark: SparkSession, lake_root: str, *, bronze: Bronze | None = None
) -> DataFrame:
    """Overwrite and return the quarantine table: raw records that fail quality checks, with the rules they violate."""
    lake = Lake(spark, lake_root)
    lake.quarantine.replace(
        find_rejected_records((bronze or lake.bronze).read().filter("readable"))
    )
    return lake.quarantine.read()


def vacuum_silver(spark: SparkSession, lake_root: str, keep: int) -> DataFrame:
    """Find Silver folders not referenced by the latest ``keep`` versions, then store and return a report of them.

    Each row has a ``folder``, its size in ``bytes`` and whether it was ``removed``. Only folders written by the current
    application are deleted, e.g. after a backfill or a streaming run. Folders from earlier applications are only
    reported, and storage tooling may delete them at any time. Do not run this concurrently with another Silver writer.
    """
    lake = Lake(spark, lake_root)
    folders = lake.silver.unneeded_folders(keep)
    report = [(folder.uri, folder.size(), folder.remove_if_own()) for folder in folders]
    log.info(
        "unneeded Silver folders: %d, removed: %d",
        len(report),
        sum(removed for *_, removed in report),
    )
    lake.reclaimable.replace(
        spark.createDataFrame(report, lake.reclaimable.read().schema)
    )
    return lake.reclaimable.read()

"""Streaming ingestion of JSON array files uploaded to Bronze. Each file name is processed once.

Only file names are streamed. As in a batch run, each file is read once, in splits if it is large.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from quotelake import schemas
from quotelake.operators.quality import file_quality
from quotelake.operators.quotes import is_valid, standardize
from quotelake.sources.lake import STREAM_QUALITY_LOG, Lake
from quotelake.sources.scratch import cached, materialized
from quotelake.streaming.records import merge_batch, upsert_stream
from quotelake.streaming.runner import run_available_now

log = logging.getLogger(__name__)

FILES_PER_BATCH = 100_000


def ingest_uploads(
    spark: SparkSession, lake_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert new uploads into Silver and return the per-file quality table, which flags unreadable files.

    Progress is tracked by the checkpoint instead of the ledger, so do not mix this with batch ingestion on one lake.
    """
    lake = Lake(spark, lake_root)

    def upsert_valid_quotes(standardized_df: DataFrame) -> None:
        if not (
            valid_df := standardized_df.filter(is_valid()).drop("readable")
        ).isEmpty():
            merge_batch(lake, valid_df)

    return _watch(lake, "uploads", files_per_batch, upsert_valid_quotes)


def ingest_folder(
    spark: SparkSession, lake_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert all new Bronze data: extraction batch part files first, then uploads via :func:`ingest_uploads`."""
    upsert_stream(
        spark,
        lake_root,
        Lake(spark, lake_root).bronze.watch_batches(files_per_batch),
        name="batches",
    )
    return ingest_uploads(spark, lake_root, files_per_batch)


def count_uploads(
    spark: SparkSession, lake_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append each new upload's total, valid and discarded record counts to a quality table and return that table."""
    return _watch(
        Lake(spark, lake_root),
        "upload_quality",
        files_per_batch,
        on_records=lambda _: None,
    )


def _watch(
    lake: Lake,
    stream_name: str,
    files_per_batch: int,
    on_records: Callable[[DataFrame], None],
) -> DataFrame:
    """Pass standardized records from new uploads to ``on_records``, log file quality and return the full report."""
    report_dataset = f"{STREAM_QUALITY_LOG}/{stream_name}"

    def read_report() -> DataFrame:
        return lake.read(report_dataset, f"{schemas.FILE_QUALITY}, batch string").drop(
            "batch"
        )

    def process_batch(
        files_df: DataFrame, batch_id: int | str, mode: str = "overwrite"
    ) -> None:
        # Micro-batches run in a separate SparkSession.
        batch_lake = Lake(files_df.sparkSession, lake.root)
        with materialized(
            files_df.join(batch_lake.withdrawn.read(), "source_file", "left_anti")
        ) as eligible_files_df:
            if eligible_files_df.isEmpty():
                return
            with cached(
                standardize(
                    batch_lake.bronze.read(eligible_files_df), batch_lake.keeps_range()
                )
            ) as standardized_df:
                on_records(standardized_df)
                _write_file_quality(
                    file_quality(standardized_df, eligible_files_df),
                    lake.path(report_dataset, f"batch={batch_id}"),
                    mode,
                )

    run_available_now(
        lake, stream_name, lake.bronze.watch_uploads(files_per_batch), process_batch
    )
    # For files the streaming source cannot discover, the report acts as the checkpoint because it is written last.
    process_batch(
        lake.bronze.unwatched().join(read_report(), "source_file", "left_anti"),
        "unwatched",
        "append",
    )
    return read_report()


def _write_file_quality(quality_df: DataFrame, path: str, mode: str) -> None:
    observation = Observation()
    quality_df.observe(
        observation, count_if(~col("readable")).alias("unreadable")
    ).write.parquet(path, mode)
    if observation.get["unreadable"]:
        log.warning(
            "%d Bronze files are unreadable; see %s",
            observation.get["unreadable"],
            path,
        )

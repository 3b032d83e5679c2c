"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quotelake.errors import LakeError
from quotelake.session import temporary_setting
from quotelake.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise LakeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's checkpoint subdirectory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        _app_scratch_dirs[checkpoint_dir] = Folder(
            spark, checkpoint_dir
        ).create_child_until_exit()
    return f"{_app_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage and prevents recomputation from changing the data. It also gives the
    optimizer accurate size statistics, so a later join broadcasts the result only if it is actually small.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the ``rows`` count and any ``metrics``, observed during the write."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running jobs do not accumulate them."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child() as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/table")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each write instead of waiting for garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

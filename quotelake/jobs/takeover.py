"""In-place migration of a legacy lake written by single-machine pandas scripts.

A legacy lake has one Silver file, one Gold file per daily partition and a JSON list of ingested files. Its dates and
times are timezone-naive timestamps in UTC, often with nanosecond precision, which Spark cannot read by default.
"""

from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    nanvl,
    raise_error,
    when,
)
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from quotelake import schemas
from quotelake.errors import MissingLayerError, UnreadableLayerError
from quotelake.functions.dates import utc_day, utc_midnight
from quotelake.functions.json_text import parse_strict_json
from quotelake.jobs.audit import AuditRecord, audited, count_rows
from quotelake.operators.columns import normalize_column_names
from quotelake.operators.gold import repartition_by_date_range, with_date_parts
from quotelake.session import temporary_setting
from quotelake.sources import json_arrays
from quotelake.sources.folder import Folder
from quotelake.sources.lake import GOLD, LEDGER, SILVER, Lake
from quotelake.sources.scratch import materialize
from quotelake.sources.snapshots import SnapshotTable

LEGACY_SILVER_PATH = f"{SILVER}/stock_data.parquet"
LEGACY_LEDGER_PATH = f"{LEDGER}.json"

_MIGRATION_STATE_PATH = "metadata/takeover"
_DONE_MARKER = "done"


def take_over(spark: SparkSession, lake_root: str, run_time: datetime) -> AuditRecord:
    """Migrate the legacy Silver, Gold and ledger to the format the other jobs use. Bronze is not required.

    All three are read in full before anything is written; :class:`UnreadableLayerError` names the one that fails.
    The legacy Silver and ledger files are left in place. Gold partitions are overwritten, so a converted copy of
    Gold is saved first, from which an interrupted migration resumes. Rerunning a completed migration is a no-op.
    """
    lake = Lake(spark, lake_root)
    state_folder = Folder(spark, lake.path(_MIGRATION_STATE_PATH))
    gold_copy = SnapshotTable(
        spark, lake.path(_MIGRATION_STATE_PATH, "gold"), schemas.GOLD
    )
    with audited(lake, "take-over", run_time) as run:
        if state_folder.has(_DONE_MARKER):
            run.status = "idle"
            return run
        with temporary_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
            silver = _convert_legacy_layer(lake, LEGACY_SILVER_PATH)
            ingested_files = _convert_legacy_layer(lake, LEGACY_LEDGER_PATH)
            if not gold_copy.exists() and Folder(spark, lake.path(GOLD)).has(
                "year=*/month=*/day=*/*.parquet"
            ):
                gold_copy.replace(_convert_legacy_layer(lake, GOLD))
        if not lake.silver.latest_version():
            lake.silver.replace(silver)
        lake.write_gold(repartition_by_date_range(gold_copy.read()))
        lake.ledger.append(ingested_files.subtract(lake.ledger.read()))
        state_folder.create_text(_DONE_MARKER, run.run_id)
        run.counts |= count_rows(
            silver_rows=silver,
            gold_rows=gold_copy.read(),
            ledger_entries=lake.ledger.read(),
        )
        return run


def import_ledger(
    spark: SparkSession, lake_root: str, legacy_ledger_path: str
) -> DataFrame:
    """Append the file names in a JSON list to the ledger, skipping duplicates, and return the ledger."""
    lake = Lake(spark, lake_root)
    lake.ledger.append(
        _read_legacy_ledger(spark, legacy_ledger_path).subtract(lake.ledger.read())
    )
    return lake.ledger.read()


def _convert_legacy_layer(lake: Lake, layer: str) -> DataFrame:
    """Convert a legacy layer to the current schema, materializing it so that read errors surface here."""
    path = lake.path(layer)
    if not Folder(lake.spark, path).exists():
        raise MissingLayerError(f"the old lake has no {path}")
    reader = {
        LEGACY_SILVER_PATH: _read_legacy_silver,
        GOLD: _read_legacy_gold,
        LEGACY_LEDGER_PATH: _read_legacy_ledger,
    }[layer]
    try:
        return materialize(reader(lake.spark, path))
    except (Py4JJavaError, PySparkException) as error:
        raise UnreadableLayerError(
            f"{path} cannot be read or converted; nothing was changed"
        ) from error


def _read_legacy_silver(spark: SparkSession, path: str) -> DataFrame:
    legacy_df = normalize_column_names(spark.read.parquet(path))
    volume = nanvl("volume", lit(None))
    int_volume = col("volume").try_cast("bigint")
    validated_volume = when(
        volume.isNull() | (int_volume == volume), int_volume
    ).otherwise(raise_error("a volume is not whole"))
    time_columns = {
        "date": utc_day(_to_utc_timestamp(legacy_df, "date")),
        "processed_at": _to_utc_timestamp(legacy_df, "processed_at"),
    }
    silver = legacy_df.withColumns(
        {
            **time_columns,
            "price": col("price").cast("double"),
            "volume": validated_volume,
        }
    )
    return (
        silver
        if "source_file" in silver.columns
        else silver.withColumn("source_file", lit(None).cast("string"))
    )


def _read_legacy_gold(spark: SparkSession, path: str) -> DataFrame:
    # The files already contain the partition columns, so disable partition discovery.
    legacy_df = spark.read.parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    time_columns = {
        "date": utc_day(_to_utc_timestamp(legacy_df, "date")),
        "last_run_at": _to_utc_timestamp(legacy_df, "last_pipeline_run"),
    }
    return with_date_parts(legacy_df.withColumns(time_columns)).to(
        StructType.fromDDL(schemas.GOLD)
    )


def _read_legacy_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the file names from a JSON list of any size, split across parallel tasks."""
    ledger_file = Folder(spark, path)
    root, _, file_name = ledger_file.uri.rpartition("/")
    listing_columns = {
        "source_file": lit(file_name),
        "stored_as": lit(file_name),
        "length": lit(ledger_file.size()).cast("bigint"),
    }
    listing = spark.range(1, numPartitions=1).withColumns(listing_columns)
    num_tasks = json_arrays.tasks_for(listing, ledger_file.size())
    splits = json_arrays.read_splits(
        json_arrays.plan_file_splits(listing, root, num_tasks), root, num_tasks
    )
    source_files = coalesce(
        parse_strict_json(col("body"), "array<string>"),
        raise_error(f"{path} is not a JSON list"),
    )
    return splits.select(explode(source_files).alias("source_file"))


def _to_utc_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a UTC time column to a timestamp, whatever its Parquet type. Nanoseconds are floored to microseconds."""
    match df.schema[col_name].dataType:
        case LongType():
            return expr(
                f"timestamp_micros({col_name} div 1000 - int({col_name} % 1000 < 0))"
            )
        case TimestampNTZType():
            return concat(col(col_name).cast("string"), lit("Z")).cast("timestamp")
        case DateType():
            return utc_midnight(col_name)
    return col(col_name)

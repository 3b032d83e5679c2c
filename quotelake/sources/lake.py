"""Directory layout of the data lake, relative to its root.

::

    01-bronze/                   raw JSON
    02-silver/                   one validated row per symbol and date
    03-gold/year=/month=/day=/   daily metrics
    04-analytics/<mart>/         per-symbol marts
    archive/, quarantine/        compacted and rejected Bronze records
    metadata/                    ingested and withdrawn files, mart subtotals and streaming state
    logs/                        run audit, per-file quality, response status, retractions and retention
"""

from collections.abc import Collection
from contextlib import suppress
from functools import cached_property, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    lpad,
    regexp_replace,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.operators.marts import MARTS, Mart
from quotelake.sources.archive import Archive
from quotelake.sources.bronze_folder import BronzeFolder
from quotelake.sources.folder import Folder
from quotelake.sources.partitions import overwrite_partitions, read_if_present
from quotelake.sources.snapshots import MonthlyTable, SnapshotLog, SnapshotTable

SILVER = "02-silver"
GOLD = "03-gold"
ANALYTICS = "04-analytics"
DISTINCT_QUOTES = "distinct_quotes"
ARCHIVE = "archive"
QUARANTINE = "quarantine"
LEDGER = "metadata/processed_files"
WITHDRAWN = "metadata/withdrawn_files"
MART_SUBTOTALS = "metadata/mart_subtotals"
STREAMS = "metadata/streams"
RUN_LOG = "logs/runs"
FILE_QUALITY_LOG = "logs/file_quality"
STREAM_QUALITY_LOG = "logs/stream_quality"
RESPONSE_LOG = "logs/responses"
EXTRACTION_HEALTH = "logs/extraction_health"
RETRACTION_LOG = "logs/retractions"
RETENTION_LOG = "logs/reclaimable"


class Lake:
    """Provides access to a data lake's datasets. ``root`` is any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def read(self, dataset: str, schema: str) -> DataFrame:
        """Read a plain Parquet dataset, returning an empty DataFrame if it does not exist."""
        return read_if_present(
            self.spark, self.path(dataset), schema, pathGlobFilter="*.parquet"
        )

    @property
    def bronze(self) -> BronzeFolder:
        """The raw JSON directory. Not cached, so each access reflects its current state."""
        return BronzeFolder(self.spark, self.root)

    @cached_property
    def ledger(self) -> SnapshotTable:
        """Names of the Bronze files already ingested into Silver."""
        return SnapshotTable(self.spark, self.path(LEDGER), schemas.LEDGER)

    @cached_property
    def withdrawn(self) -> SnapshotTable:
        """Names of the Bronze files excluded from all ingestion jobs."""
        return SnapshotTable(self.spark, self.path(WITHDRAWN), schemas.LEDGER)

    @cached_property
    def retractions(self) -> SnapshotTable:
        """Audit log of how file withdrawals affected each quote."""
        return SnapshotTable(self.spark, self.path(RETRACTION_LOG), schemas.RETRACTIONS)

    @cached_property
    def reclaimable(self) -> SnapshotTable:
        """Silver directories that the last retention run found to be unreferenced."""
        return SnapshotTable(
            self.spark,
            self.path(RETENTION_LOG),
            "folder string, bytes bigint, removed boolean",
        )

    @cached_property
    def silver(self) -> MonthlyTable:
        """The current quote for each symbol and date."""
        return MonthlyTable(
            self.spark, self.path(SILVER), schemas.SILVER_WITH_SOURCE_FILE
        )

    @cached_property
    def gold_sources(self) -> SnapshotLog:
        """Log of the Silver versions Gold was built from. Stored under Gold, so deleting Gold also deletes it."""
        return SnapshotLog(self.spark, self.path(GOLD, "_sources"))

    @cached_property
    def archive(self) -> Archive:
        """Raw Bronze records in columnar format."""
        return Archive(self.spark, self.path(ARCHIVE))

    @cached_property
    def quarantine(self) -> SnapshotTable:
        """Raw Bronze records that violate a data quality rule."""
        return SnapshotTable(
            self.spark,
            self.path(QUARANTINE),
            f"{schemas.BRONZE_RECORDS}, broken_rules string",
        )

    def keeps_range(self) -> bool:
        """Return whether Silver has the open, high and low columns, skipping versions with corrupt metadata."""
        for version in reversed(range(1, self.silver.latest_version() + 1)):
            with suppress(Py4JJavaError, ValueError):
                columns = StructType.fromDDL(self.silver.version(version).schema).names
                return set(schemas.RANGE_COLUMNS) <= set(columns)
        return False

    def read_gold(self) -> DataFrame:
        """Read all Gold Parquet files. Filters on ``year``, ``month`` and ``day`` use partition pruning."""
        return self.read(GOLD, schemas.GOLD)

    def write_gold(self, gold_df: DataFrame) -> None:
        """Overwrite only the daily partitions present in ``gold_df``, zero-padding the partition values."""
        partition_widths = {"year": 4, "month": 2, "day": 2}
        padded_df = gold_df.withColumns(
            {name: lpad(name, width, "0") for name, width in partition_widths.items()}
        )
        overwrite_partitions(padded_df, *partition_widths).parquet(self.path(GOLD))

    def write_empty_gold_days(self, dates: Collection[str]) -> None:
        """Overwrite the existing Gold partitions for the given ``yyyy-MM-dd`` dates with an empty DataFrame."""
        empty_df = (
            self.spark.createDataFrame([], schemas.GOLD)
            .drop("year", "month", "day")
            .coalesce(1)
        )
        for partition_dir in (
            self.path(GOLD, "year={}/month={}/day={}".format(*date.split("-")))
            for date in dates
        ):
            if Folder(self.spark, partition_dir).exists():
                empty_df.write.mode("overwrite").parquet(partition_dir)

    def gold_fingerprints(self) -> dict[str, str]:
        """Hash Gold's file metadata per ``yyyy-MM`` month, to detect changes without opening any files."""
        options = {
            "format": "binaryFile",
            "recursiveFileLookup": "true",
            "pathGlobFilter": "*.parquet",
        }
        files_df = read_if_present(
            self.spark, self.path(GOLD), schemas.BINARY_FILES, **options
        )
        relative_path = substring_index("path", "/", -4)
        month = regexp_replace(
            relative_path, r"\Ayear=(\d+)/month=(\d+)/.*|.+", "$1-$2"
        )
        digest = bit_xor(xxhash64(relative_path, "modificationTime", "length"))
        return dict(files_df.groupBy(month).agg(F.hex(digest)).collect())

    def write_mart(self, mart: Mart, summary_df: DataFrame) -> None:
        """Overwrite a mart from the per-symbol summary. Reading its files in name order preserves its sort order."""
        mart.project(summary_df).write.mode("overwrite").parquet(
            self.path(ANALYTICS, mart.name)
        )

    def read_mart(self, mart: Mart) -> DataFrame:
        """Read a stored mart."""
        return self.read(f"{ANALYTICS}/{mart.name}", mart.schema)

    def read_marts(self) -> DataFrame:
        """Join all stored marts into one row per symbol."""
        return reduce(
            lambda left, right: left.join(right, "symbol"), map(self.read_mart, MARTS)
        )

"""The columnar Bronze archive, and a full-history view that combines it with unarchived files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quotelake import schemas
from quotelake.functions.dates import month_label, utc_day
from quotelake.sources.bronze import Bronze, filter_by_files
from quotelake.sources.scratch import materialize
from quotelake.sources.snapshots import SnapshotTable

# Values of the ``entry`` column: a raw record, or a file status (archived, unreadable or replaced).
RECORD = "record"
ARCHIVED = "archived"
UNREADABLE = "unreadable"
REPLACED = "replaced"

_SCHEMA = (
    f"{schemas.BRONZE_RECORDS}, landed_at timestamp, entry string, landing_month string"
)


class Archive:
    """Raw records and file status entries, partitioned by entry type and landing month.

    Sharing one table lets both be committed atomically; separate partitions keep the statuses cheap to read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(
            spark, path, _SCHEMA, partition_by=("entry", "landing_month")
        )

    def files(self) -> DataFrame:
        """Return ``source_file`` and ``landed_at`` for each archived file, including files with no records."""
        return self._current(ARCHIVED).select("source_file", "landed_at")

    def records(self) -> DataFrame:
        """Return the raw records with their ``landing_month``."""
        return self._current(RECORD).select(
            "landing_month", "source_file", *schemas.RAW_FIELDS
        )

    def lacking(self, files: DataFrame) -> DataFrame:
        """Return the unarchived ``files``, excluding those marked unreadable and unmodified since."""
        unarchived = files.join(self._entries(ARCHIVED), "source_file", "left_anti")
        return unarchived.join(
            self._entries(UNREADABLE), ["source_file", "landed_at"], "left_anti"
        )

    def add(self, records: DataFrame, file_statuses: DataFrame) -> None:
        """Append ``records`` and ``file_statuses``; the latter must have an ``entry`` column.

        Rows with a null ``landed_at`` go to the ``unlisted`` landing month partition.
        """
        entries = records.withColumn("entry", lit(RECORD)).unionByName(
            file_statuses, allowMissingColumns=True
        )
        month = coalesce(month_label(utc_day("landed_at")), lit("unlisted"))
        self.table.append(
            entries.withColumn("landing_month", month).select(self.table.read().columns)
        )

    def _entries(self, entry_type: str) -> DataFrame:
        return self.table.read().filter(col("entry") == entry_type)

    def _current(self, entry_type: str) -> DataFrame:
        entries = self._entries(entry_type)
        replaced = self._entries(REPLACED).select("source_file")
        # Materialize the short file list so the optimizer does not estimate it to be as large as the archive.
        return (
            entries
            if replaced.isEmpty()
            else entries.join(materialize(replaced), "source_file", "left_anti")
        )


class _BronzeWithArchive(Bronze):
    """Bronze view that reads archived files from the archive, which is cheaper, even if they are still in Bronze."""

    def __init__(self, live: Bronze, archive: Archive) -> None:
        self._live, self._archive = live, archive
        archive_listing = archive.files()
        archived = archive_listing.join(
            live.replaced(archive_listing), "source_file", "left_anti"
        )
        unarchived = (
            live.listing()
            .join(archived, "source_file", "left_anti")
            .withColumn("archived", lit(False))
        )
        all_files = unarchived.unionByName(
            archived.withColumn("archived", lit(True)), allowMissingColumns=True
        )
        self._files = materialize(all_files)

    def listing(self) -> DataFrame:
        return self._files

    def read(self, files: DataFrame | None = None) -> DataFrame:
        files = self._files if files is None else files
        archived = filter_by_files(
            self._archive.records(), files.filter("archived")
        ).withColumn("readable", lit(True))
        return self._live.read(files.filter("NOT archived")).unionByName(
            archived.drop("landing_month")
        )

    def delivery(self, source_file: Column) -> Column:
        return self._live.delivery(source_file)


def combine_with_archive(live: Bronze, archive: Archive) -> Bronze:
    """Return a view of all live and archived Bronze files, excluding those that have been replaced."""
    return _BronzeWithArchive(live, archive) if archive.table.exists() else live

"""The Bronze layer interface used by jobs: a file listing and the files' unmodified raw records."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from quotelake.schemas import RAW_FIELDS


class Bronze(Protocol):
    """Read interface for Bronze, backed by either a folder of JSON files or a pair of tables."""

    def listing(self) -> DataFrame:
        """Return one row per file, with ``source_file`` and ``landed_at``."""

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read raw records with ``source_file`` and ``readable``, optionally for a subset of the listing.

        A file that cannot be parsed yields a single row with ``readable`` set to false.
        """

    def delivery(self, source_file: Column) -> Column:
        """Return the sort key that determines a file's precedence when deduplicating quotes."""
        return source_file

    def known_files(self) -> DataFrame:
        """Return the listing, plus a row with a null ``landed_at`` for each unlisted file that has records."""
        return self.listing()

    def replaced(self, files: DataFrame) -> DataFrame:
        """Return the previously listed ``files`` that have since been superseded."""
        return files.limit(0)


@dataclass(frozen=True)
class BronzeTables(Bronze):
    """Bronze layer backed by a file listing table and a records table."""

    files: DataFrame
    records: DataFrame

    def listing(self) -> DataFrame:
        return self.files.select("source_file", "landed_at")

    def read(self, files: DataFrame | None = None) -> DataFrame:
        return filter_by_files(self.records, files).select(
            "source_file", lit(True).alias("readable"), *RAW_FIELDS
        )

    def known_files(self) -> DataFrame:
        return self.listing().join(
            self.records.select("source_file").distinct(), "source_file", "full"
        )


def filter_by_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    """Return the rows whose ``source_file`` is in ``files``, or all rows if ``files`` is None."""
    return df if files is None else df.join(files, "source_file", "left_semi")

"""Versioned Parquet tables with atomic commits.

A job cannot overwrite a table in place while reading from it: Spark deletes the input first, and a
failure mid-write would leave a partial table. Each write therefore goes to a new directory, and a
small numbered snapshot file, written last, lists the directories that make up the table::

    <table>/data/<write id>/[part_month=2024-07/]part-*.parquet
    <table>/_snapshots/0000000002.json

Superseded directories are retained so that active readers and earlier versions remain valid.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from quotelake.errors import ConcurrentWriteError, UnreadableLayerError
from quotelake.functions.dates import month_label, month_start
from quotelake.sources.folder import Folder

# Part name for externally written data, which may contain rows from any partition.
EXTERNAL = "external"
# An append compacts the small parts into one once there are this many. Larger parts are never compacted.
MAX_SMALL_PARTS = 32
SMALL_PART_BYTES = 128 * 2**20

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """A table version: its DDL schema, the path of each named part, and optional user metadata (``notes``)."""

    version: int
    schema: str
    parts: dict[str, str]
    notes: dict[str, str] = field(default_factory=dict)

    @property
    def has_own_parts(self) -> bool:
        """Whether the snapshot has any managed (non-external) parts."""
        return bool(self.parts.keys() - {EXTERNAL})

    def only(self, names: Collection[str]) -> "Snapshot":
        """Return a copy restricted to the named parts and the external part, which may also contain their rows."""
        selected = {EXTERNAL, *names}
        return replace(
            self,
            parts={name: path for name, path in self.parts.items() if name in selected},
        )

    def notes_unlike(self, notes: dict[str, str]) -> list[str]:
        """Return the keys that differ between this snapshot's notes and ``notes``, or exist in only one of them."""
        return [
            key
            for key in {*self.notes, *notes}
            if self.notes.get(key) != notes.get(key)
        ]

    def without(self, other: "Snapshot") -> "Snapshot":
        """Return a copy excluding the parts shared with ``other``."""
        return replace(
            self,
            parts={
                name: path
                for name, path in self.parts.items()
                if other.parts.get(name) != path
            },
        )


class SnapshotLog:
    """A commit log stored as one immutable snapshot file per version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        filename = self._folder.last_name("[0-9]*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def read(self, version: int) -> Snapshot:
        """Read the snapshot for the given version."""
        return Snapshot(**json.loads(self._folder.read_text(f"{version:010d}.json")))

    def add(self, snapshot: Snapshot) -> None:
        """Commit a snapshot, raising ``ConcurrentWriteError`` if another writer already committed that version."""
        try:
            self._folder.create_text(
                f"{snapshot.version:010d}.json", json.dumps(asdict(snapshot), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{error} was written by another run") from error


class SnapshotTable:
    """A table that supports atomic overwrites and appends. Assumes a single writer at a time.

    If ``partition_by`` is set, each write is partitioned by those columns to enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._empty_schema = schema
        self._partition_columns = partition_by
        self._log = SnapshotLog(spark, f"{path}/_snapshots")

    def exists(self) -> bool:
        """Return whether the table has any data or any published version, even an empty one."""
        snapshot = self.current()
        return bool(snapshot.version or snapshot.parts)

    def current(self) -> Snapshot:
        """Return the latest published snapshot, falling back to any plain Parquet files in the table directory."""
        if version := self._log.latest_version():
            return self._log.read(version)
        if Folder(self.spark, self.path).has("*.parquet"):
            return Snapshot(
                0, self._schema_of(f"{self.path}/*.parquet"), {EXTERNAL: "*.parquet"}
            )
        return Snapshot(0, self._empty_schema, {})

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none. Versions are consecutive from 1."""
        return self._log.latest_version()

    def version(self, version: int) -> Snapshot:
        """Return the snapshot for a published version."""
        return self._log.read(version)

    def still_stored(self, snapshot: Snapshot) -> Snapshot:
        """Return a copy of ``snapshot`` excluding the parts deleted by retention."""
        deleted = [
            name
            for name in snapshot.parts.keys() - {EXTERNAL}
            if not self._folder(snapshot.parts[name]).exists()
        ]
        return replace(
            snapshot,
            parts={
                name: path
                for name, path in snapshot.parts.items()
                if name not in deleted
            },
        )

    def unneeded_folders(self, keep: int) -> list[Folder]:
        """List the data directories not referenced by the latest ``keep`` versions, including unpublished writes."""
        if keep < 1:
            raise ValueError("at least one version must be kept")
        retained_versions = range(1, self.latest_version() + 1)[-keep:]
        referenced_paths = {
            path
            for version in retained_versions
            for path in self.version(version).parts.values()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidate_paths = []
        for write_dir in (f"data/{name}" for name in self._folder("data").names("*")):
            has_live_partitions = write_dir in referenced_parents
            candidate_paths += (
                [f"{write_dir}/{name}" for name in self._folder(write_dir).names("*=*")]
                if has_live_partitions
                else [write_dir]
            )
        return [
            self._folder(path)
            for path in candidate_paths
            if path not in referenced_paths
        ]

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. A missing table reads as empty; a corrupt one raises an error."""
        snapshot = snapshot or self.current()
        reader = self.spark.read.schema(snapshot.schema)
        paths = [
            path if urlparse(path).scheme else f"{self.path}/{path}"
            for path in snapshot.parts.values()
        ]
        if self._partition_columns and paths:
            # Spark's partition discovery supports only one base path per read.
            return reduce(
                lambda left, right: left.unionByName(right), map(reader.parquet, paths)
            )
        return reader.parquet(*paths)

    def attach(self, parquet_path: str, schema: str | None = None) -> None:
        """Register external Parquet data as the table's contents. The source files are never copied or modified."""
        parts = {EXTERNAL: Folder(self.spark, parquet_path).uri}
        self.publish(
            Snapshot(
                self._log.latest_version() + 1,
                schema or self._schema_of(parquet_path),
                parts,
            )
        )

    def stage_replacement(self, rows: DataFrame) -> Snapshot:
        """Stage ``rows`` as a full overwrite. The current version is not read, so this works even if it is corrupt."""
        return Snapshot(
            self._log.latest_version() + 1, _nullable_ddl(rows), self._write(rows)
        )

    def replace(self, rows: DataFrame) -> None:
        """Stage and publish a full overwrite."""
        self.publish(self.stage_replacement(rows))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically. No version is published if the input is empty."""
        base, observation = self.current(), Observation()
        to_compact = self._parts_to_fold(base)
        rows = rows.observe(observation, count("*").alias("rows"))
        new_parts = self._write(
            rows.unionByName(self.read(to_compact)) if to_compact.parts else rows
        )
        if observation.get["rows"]:
            self.publish(
                Snapshot(
                    base.version + 1,
                    base.schema,
                    base.without(to_compact).parts | new_parts,
                )
            )
        else:
            self._folder(*new_parts).remove_if_own()

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged snapshot, making it visible to readers."""
        self._log.add(snapshot)

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{path}")

    def _parts_to_fold(self, base: Snapshot) -> Snapshot:
        """Select the small managed parts for compaction, or none if there are fewer than ``MAX_SMALL_PARTS``."""
        candidates = (
            base.parts.keys() - {EXTERNAL} if len(base.parts) >= MAX_SMALL_PARTS else ()
        )
        small_parts = [
            name
            for name in candidates
            if self._folder(base.parts[name]).size() < SMALL_PART_BYTES
        ]
        return replace(
            base,
            parts=(
                {name: base.parts[name] for name in small_parts}
                if len(small_parts) >= MAX_SMALL_PARTS
                else {}
            ),
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        write_dir = self._write_folder(rows, *self._partition_columns)
        return {write_dir: write_dir}

    def _write_folder(
        self, rows: DataFrame, *partition_by: str, counted: Observation | None = None
    ) -> str:
        """Write a new data directory, rebalancing to coalesce small partitions and split skewed ones."""
        write_dir = f"data/{self._folder('data').create_own_child()}"
        rows = rows.hint("rebalance", *partition_by)
        if counted:
            # Observe after the shuffle; otherwise rows recomputed after executor loss would be counted twice.
            rows = rows.observe(counted, count("*").alias("rows"))
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{write_dir}")
        return write_dir

    def _schema_of(self, parquet_path: str) -> str:
        try:
            return _nullable_ddl(self.spark.read.parquet(parquet_path))
        except AnalysisException as error:
            if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
                raise
            raise UnreadableLayerError(
                f"{parquet_path} has types that Spark cannot read; run take-over"
            ) from error


class MonthlyTable(SnapshotTable):
    """A snapshot table partitioned by the month of its ``date`` column, with one part per month.

    A merge rewrites only the affected partitions, so its cost scales with the new data rather than the full history.
    """

    def stage_merge(
        self,
        incoming_df: DataFrame,
        merge: MergeFunction,
        months: Collection[str] | None = None,
        counted: Observation | None = None,
    ) -> Snapshot:
        """Stage ``merge(existing_df, incoming_df)`` for the affected months. Readers see it only once published.

        The merge result determines the schema; new columns read as null in partitions that lack them. Pass
        ``months``, if known, to avoid an extra scan of ``incoming_df``. ``counted`` receives the number of rows
        written as its ``rows`` metric.
        """
        base = self.current()
        affected = (
            base.only(collect_months(incoming_df) if months is None else months)
            if base.has_own_parts
            else base
        )
        merged_df = merge(self.read(affected), incoming_df)
        return Snapshot(
            base.version + 1,
            _nullable_ddl(merged_df),
            base.without(affected).parts | self._write(merged_df, counted),
        )

    def merge(
        self,
        incoming_df: DataFrame,
        merge: MergeFunction,
        months: Collection[str] | None = None,
    ) -> None:
        """Stage and publish a merge."""
        self.publish(self.stage_merge(incoming_df, merge, months))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their monthly partitions."""
        self.merge(
            rows, lambda existing_df, incoming_df: existing_df.unionByName(incoming_df)
        )

    def _write(
        self, rows: DataFrame, counted: Observation | None = None
    ) -> dict[str, str]:
        with_month_df = rows.withColumn("part_month", month_label(col("date")))
        write_dir = self._write_folder(with_month_df, "part_month", counted=counted)
        partition_dirs = Folder(self.spark, f"{self.path}/{write_dir}").names(
            "part_month=*"
        )
        return {
            name.removeprefix("part_month="): f"{write_dir}/{name}"
            for name in partition_dirs
        }


def collect_months(rows: DataFrame) -> set[str]:
    """Collect the distinct ``yyyy-MM`` months in ``date``: at most twelve values per year, regardless of row count."""
    month_starts_df = rows.select(month_start("date").alias("first_day")).distinct()
    return {
        month
        for (month,) in month_starts_df.select(month_label(col("first_day"))).collect()
    }


def _nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()

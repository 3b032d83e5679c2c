"""File-based Bronze layer. Each file is identified by ``source_file``, its path relative to the lake root.

The folder holds two kinds of file:

* *uploads*, each a single JSON array of records, with any name, extension and size;
* part files of extraction *batches*, ``batch_day=yyyyMMdd/feed=<name>/part-*``. These use JSON Lines so a batch
  can be written and read in parallel. All parts of a day share one precedence key, ``quotes_yyyyMMdd.json``.

Executors list the folder and open only the requested files. Only batch days are collected to the driver.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    try_url_decode,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from quotelake import schemas
from quotelake.functions.measures import total
from quotelake.operators.uploads import parse_uploads, collapse_unreadable_files
from quotelake.sources import json_arrays
from quotelake.sources.bronze import Bronze, filter_by_files
from quotelake.sources.folder import Folder
from quotelake.sources.partitions import overwrite_partitions
from quotelake.sources.scratch import materialize
from quotelake.sources.store import list_files, resolve_filesystem

BRONZE = "01-bronze"

_LISTING_READ_OPTIONS = {"format": "binaryFile", "recursiveFileLookup": "true"}
_BATCH_PART_READ_OPTIONS = {
    "format": "json",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "part-*",
    "mode": "FAILFAST",
}
_BATCH_PART_SCHEMA = f"response_id bigint, {schemas.BRONZE_JSON}"

_BATCH_PREFIX = f"{BRONZE}/batch_day="
_FEED_NAME_PATTERN = "[A-Za-z0-9_-]+"
_BATCH_PART_PATTERN = rf"\A{_BATCH_PREFIX}\d+/feed={_FEED_NAME_PATTERN}/part-[\w.-]+\z"

# Upload names that are unsafe for the file system are stored percent-encoded under this prefix.
_ESCAPED_PREFIX = f"{BRONZE}/escaped="
_PLAIN_UPLOAD_PATTERN = rf"\A{BRONZE}/(?!_SUCCESS\z)\w([\w.-]*[A-Za-z0-9])?\z"
_HIDDEN_PATH_PATTERN = r"/_[^/=]*(/|\z)"


class BronzeFolder(Bronze):
    """Reader and writer for the Bronze folder. Each instance caches its listing to keep reads consistent with it."""

    def __init__(self, spark: SparkSession, lake_root: str) -> None:
        self.spark = spark
        self.path = f"{lake_root}/{BRONZE}"
        self._root = Folder(spark, lake_root)

    def listing(self) -> DataFrame:
        """Return one row per file, including its ``length`` and ``stored_as`` path, without reading contents."""
        return self._files

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read all records, or those of a subset of the listing. Other uploads and batch days are not opened."""
        files = self._files if files is None else files
        upload_length = when(~_is_batch_part(), col("length"))
        total_upload_bytes, max_upload_bytes, batch_days = files.agg(
            total(upload_length),
            F.max(upload_length),
            collect_set(when(_is_batch_part(), _extract_batch_day())),
        ).first()
        batches = filter_by_files(self._batch_records(batch_days), files).withColumn(
            "readable", lit(True)
        )
        batches = batches.select("source_file", "readable", *schemas.RAW_FIELDS)
        if max_upload_bytes is None:
            return batches
        uploads = self._upload_records(
            files.filter(~_is_batch_part()), total_upload_bytes, max_upload_bytes
        )
        return uploads.union(batches) if batch_days else uploads

    def delivery(self, source_file: Column) -> Column:
        """Return the precedence key: an upload's own name, or for a batch part, an upload-style name for its day."""
        batch_key = concat(
            lit(f"{BRONZE}/quotes_"), _extract_batch_day(source_file), lit(".json")
        )
        return when(source_file.startswith(_BATCH_PREFIX), batch_key).otherwise(
            source_file
        )

    def replaced(self, files: DataFrame) -> DataFrame:
        """Return the part files in ``files`` whose batch has since been overwritten with new parts."""
        current_parts = self._files.filter(_is_batch_part())
        feed_folders = current_parts.select(
            substring_index("source_file", "/", 3).alias("feed_folder")
        ).distinct()
        missing_parts = files.filter(_is_batch_part()).join(
            current_parts, "source_file", "left_anti"
        )
        return missing_parts.join(
            feed_folders,
            substring_index("source_file", "/", 3) == col("feed_folder"),
            "left_semi",
        )

    def read_batches(self) -> DataFrame:
        """Read the records of all extraction batches, with ``response_id`` and ``batch_day``."""
        records = self._batch_records(["*"] if self._has_batch("*", "*") else [])
        return records.select(
            "response_id", _extract_batch_day().alias("batch_day"), *schemas.RAW_FIELDS
        )

    def watch_uploads(self, files_per_batch: int) -> DataFrame:
        """Stream one listing row per upload, excluding those returned by :meth:`unwatched`."""
        entries = self._watch(
            self.path, schemas.BINARY_FILES, _LISTING_READ_OPTIONS, files_per_batch
        )
        path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
        decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
        stored_as = substr(
            decoded_path, lit(len(self._root.absolute_path.rstrip("/")) + 2)
        )
        return _to_listing(
            entries.withColumnRenamed("modificationTime", "landed_at"), stored_as
        ).filter(~_is_batch_part())

    def unwatched(self) -> DataFrame:
        """Return the uploads that Spark's file stream skips: empty files and hidden (``_``-prefixed) paths."""
        return self._files.filter(
            ~_is_batch_part()
            & ((col("length") == 0) | col("stored_as").rlike(_HIDDEN_PATH_PATTERN))
        )

    def watch_batches(self, files_per_batch: int) -> DataFrame:
        """Stream extraction batch records, with ``source_file`` set to the batch's precedence key."""
        parts = self._watch(
            self._feed_folder("*", "*"),
            _BATCH_PART_SCHEMA,
            _BATCH_PART_READ_OPTIONS,
            files_per_batch,
        )
        batch_key = self.delivery(col("source_file"))
        return _extract_part_records(parts).select(
            batch_key.alias("source_file"), *schemas.RAW_FIELDS
        )

    def write_batches(self, records: DataFrame, days: DataFrame, feed: str) -> None:
        """Overwrite the ``feed`` partition of each ``batch_day`` in ``days`` with ``records``; preserve other days.

        Days whose records are unchanged (ignoring order) are not rewritten, so their files are not picked up as a
        new delivery. Raw fields are renamed back to the quote API's JSON keys; other columns keep their names.
        """
        if not re.fullmatch(_FEED_NAME_PATTERN, feed):
            raise ValueError(f"a feed's name must match {_FEED_NAME_PATTERN}: {feed!r}")
        if self._has_batch("*", feed):
            existing_days = [
                day
                for (day,) in days.select("batch_day").distinct().collect()
                if self._has_batch(day, feed)
            ]
            records = (
                self._without_unchanged_days(records, existing_days, feed)
                if existing_days
                else records
            )
        json_records = records.withColumnsRenamed(schemas.RECORD_JSON_KEYS).withColumn(
            "feed", lit(feed)
        )
        overwrite_partitions(
            json_records.hint("rebalance", "batch_day"), "batch_day", "feed"
        ).json(self.path)

    def write_uploads(self, uploads: DataFrame) -> None:
        """Write each ``body`` to the file named by ``source_file``.

        Spark's writers cannot set output file names, so each task writes its rows directly. Each file is
        written atomically, and a retried task overwrites it.
        """
        root_uri = self._root.uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_filesystem(root_uri)
            fs.create_dir(f"{root}/{BRONZE}")
            for batch in batches:
                for name, body in zip(
                    batch["stored_as"].to_pylist(), batch["body"], strict=True
                ):
                    temp_path = f"{root}/{BRONZE}/.draft-{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(body.as_buffer())
                    fs.move(temp_path, f"{root}/{name}")
                yield batch.select(["stored_as"])

        name = col("source_file")
        escaped_name = concat(
            lit(_ESCAPED_PREFIX), replace(url_encode(name), lit("_"), lit("%5F"))
        )
        stored_as = when(name.rlike(_PLAIN_UPLOAD_PATTERN), name).otherwise(
            escaped_name
        )
        files = uploads.select(stored_as.alias("stored_as"), "body")
        files.mapInArrow(write_files, "stored_as string").write.format("noop").mode(
            "append"
        ).save()

    @cached_property
    def _files(self) -> DataFrame:
        entries = list_files(self.spark, f"{self._root.uri}/{BRONZE}")
        return materialize(_to_listing(entries, concat(lit(f"{BRONZE}/"), "name")))

    def _upload_records(
        self, uploads: DataFrame, total_bytes: int, max_file_bytes: int
    ) -> DataFrame:
        root_uri = self._root.uri
        num_tasks = json_arrays.tasks_for(uploads, total_bytes)
        is_single_split = col("length") <= json_arrays.STRETCH_BYTES
        small_file_splits = json_arrays.plan_whole_file_splits(
            uploads.filter(is_single_split)
        )
        records = parse_uploads(
            json_arrays.read_splits(small_file_splits, root_uri, num_tasks)
        )
        if max_file_bytes <= json_arrays.STRETCH_BYTES:
            return records
        large_file_splits = json_arrays.plan_file_splits(
            uploads.filter(~is_single_split), root_uri, num_tasks
        )
        return records.union(
            collapse_unreadable_files(
                parse_uploads(
                    json_arrays.read_splits(large_file_splits, root_uri, num_tasks)
                )
            )
        )

    def _without_unchanged_days(
        self, records: DataFrame, existing_days: list[str], feed: str
    ) -> DataFrame:
        """Drop days that match the stored data, and add a placeholder row for each day that has become empty."""
        old_checksums = _compute_batch_checksums(
            self._batch_records(existing_days, feed).withColumn(
                "batch_day", _extract_batch_day()
            )
        )
        new_checksums = _compute_batch_checksums(
            records.filter(col("batch_day").isin(existing_days))
        )
        unchanged_days = [
            day
            for day in existing_days
            if old_checksums.get(day) == new_checksums.get(day)
        ]
        placeholders = self.spark.tvf.explode(
            lit([*old_checksums.keys() - new_checksums.keys()]).cast("array<string>")
        ).toDF("batch_day")
        return records.filter(~col("batch_day").isin(unchanged_days)).unionByName(
            placeholders, allowMissingColumns=True
        )

    def _feed_folder(self, day: str, feed: str) -> str:
        return f"{self.path}/batch_day={day}/feed={feed}"

    def _has_batch(self, day: str, feed: str) -> bool:
        return self._root.has(f"{_BATCH_PREFIX}{day}/feed={feed}")

    def _batch_records(self, days: Sequence[str], feed: str = "*") -> DataFrame:
        folders = [self._feed_folder(day, feed) for day in days]
        return _extract_part_records(
            self.spark.read.load(
                folders, schema=_BATCH_PART_SCHEMA, **_BATCH_PART_READ_OPTIONS
            )
        )

    def _watch(
        self, path: str, schema: str, options: dict[str, str], files_per_batch: int
    ) -> DataFrame:
        # Raise maxFileAge: by default, a file stream ignores files over a week older than the newest one seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
        )
        return reader.load(path, schema=schema, **options)


def _to_listing(entries: DataFrame, stored_as: Column) -> DataFrame:
    unescaped_name = try_url_decode(substr(stored_as, lit(len(_ESCAPED_PREFIX) + 1)))
    source_file = coalesce(
        when(stored_as.startswith(_ESCAPED_PREFIX), unescaped_name), stored_as
    )
    return entries.select(
        source_file.alias("source_file"),
        "landed_at",
        "length",
        stored_as.alias("stored_as"),
    )


def _is_batch_part() -> Column:
    return col("source_file").rlike(_BATCH_PART_PATTERN)


def _extract_batch_day(source_file: Column | str = "source_file") -> Column:
    return substring(source_file, len(_BATCH_PREFIX) + 1, len("yyyyMMdd"))


def _extract_part_records(parts: DataFrame) -> DataFrame:
    """Extract records from a scan of part files. Rows without a date are empty-batch placeholders and are dropped."""
    source_file = substring_index("_metadata.file_path", "/", -4).alias("source_file")
    fields = [
        col(f"`{json_key}`").alias(name)
        for name, json_key in schemas.RECORD_JSON_KEYS.items()
    ]
    return parts.select(source_file, "response_id", *fields).filter(
        "raw_date IS NOT NULL"
    )


def _compute_batch_checksums(records: DataFrame) -> dict[str, tuple]:
    """Return an order-independent checksum (record count, sum of row hashes) for each ``batch_day``."""
    row_hash = xxhash64(to_json(struct(*schemas.RAW_FIELDS))).cast("decimal(28)")
    return {
        day: tuple(checksum)
        for day, *checksum in records.groupBy("batch_day")
        .agg(count("*"), F.sum(row_hash))
        .collect()
    }

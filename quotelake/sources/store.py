"""Executor-side file system access through Arrow.

Spark's built-in readers hold a directory listing in a single process, skip some file names, and cannot read files or
byte ranges listed in a DataFrame. Arrow supports local paths, HDFS, S3, Google Cloud Storage and Azure using the
executors' credentials.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Metadata and incomplete files: dotfiles, commit markers, temporary output and in-progress copies.
_NON_DATA_FILE_PATTERN = re.compile(r"(^|/)(\.|_temporary/|_SUCCESS$)|\._COPYING_$")
_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, separator, rest = uri.partition(":/")
    if not separator or scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else uri
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, '/:@')}"
    )


def list_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """Recursively list data files with their relative ``name``, ``landed_at`` and ``length``.

    One task lists the top level, then subdirectories are listed in parallel. A missing directory yields no rows.
    """

    def list_entries(subdir: str, recursive: bool) -> pa.RecordBatch:
        filesystem, root = resolve_filesystem(folder_uri)
        file_infos = filesystem.get_file_info(
            FileSelector(f"{root}/{subdir}", allow_not_found=True, recursive=recursive)
        )
        entries = ((info.path[len(root) :].lstrip("/"), info) for info in file_infos)
        rows = [
            (name, info.mtime, info.size, info.type == FileType.Directory)
            for name, info in entries
            if not _NON_DATA_FILE_PATTERN.search(name)
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LISTING_SCHEMA))
        )

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield list_entries("", recursive=False)

    def expand_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(_LISTING_SCHEMA)
            for name in batch["name"].filter(batch["is_folder"]).to_pylist():
                yield list_entries(name, recursive=True)

    schema = from_arrow_schema(_LISTING_SCHEMA)
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(list_top_level, schema)
    listing_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(expand_subdirs, schema)
    return listing_df.where("NOT is_folder").drop("is_folder")

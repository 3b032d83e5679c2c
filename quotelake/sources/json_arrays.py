"""Splittable reader for arbitrarily large files that each contain a single JSON array.

An array can be split at any top-level comma. To find these commas, a file is scanned in fixed-size *blocks*, each by
one task and for both possible initial states: outside and inside a string literal. Prefix sums over the file's blocks
then resolve the actual state. The resulting *splits* are wrapped in brackets and passed to Spark's JSON parser. A file
is well formed if and only if all its splits are, so the scan does not need to validate the JSON.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    lead,
    lit,
    sequence,
    try_validate_utf8,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.sources.store import resolve_filesystem

STRETCH_BYTES = 16 * 2**20
# Larger splits have too few top-level commas to be an array of records, and are rejected without being read.
MAX_PIECE_BYTES = 256 * 2**20

_EMPTY_ARRAY = re.compile(rb"\s*\[\s*\]\s*")
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.array([byte in b'[]{},"' for byte in range(256)])

_SCAN_RESULT_TYPE = pa.struct(
    {"depth_change": pa.int64(), "comma_depth": pa.int64(), "comma": pa.int64()}
)
_BLOCK_SUMMARY_TYPE = pa.struct(
    {"quotes": pa.int64(), "outlooks": pa.list_(_SCAN_RESULT_TYPE)}
)


def plan_whole_file_splits(files: DataFrame) -> DataFrame:
    """Plan one ``start``-to-``end`` split per row of ``files`` (``source_file``, ``stored_as``, ``length``)."""
    return files.selectExpr(
        "source_file", "stored_as", "length", "0L AS start", "length AS end"
    )


def plan_file_splits(files: DataFrame, root_uri: str, tasks: int) -> DataFrame:
    """Divide ``files`` at top-level commas into splits of about ``STRETCH_BYTES``."""
    block_size = STRETCH_BYTES

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(root_uri)
        for batch in batches:
            summaries = []
            for block in batch.to_pylist():
                with fs.open_input_file(f"{root}/{block['stored_as']}") as file:
                    summaries.append(_summarize_block(file, block["start"], block_size))
            yield batch.append_column(
                "outline", pa.array(summaries, _BLOCK_SUMMARY_TYPE)
            )

    def sum_preceding(value: Column) -> Column:
        return zeroifnull(
            F.sum(value).over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    file_window = Window.partitionBy("stored_as").orderBy("start")
    first_splits = plan_whole_file_splits(files).drop("end")
    last_byte = greatest(col("length") - 1, lit(0))
    blocks = first_splits.withColumn(
        "start", explode(sequence("start", last_byte, lit(block_size)))
    )
    schema = blocks.withColumn(
        "outline", lit(None).cast(from_arrow_type(_BLOCK_SUMMARY_TYPE))
    ).schema
    block_summaries = blocks.repartition(tasks).mapInArrow(summarize_blocks, schema)
    resolved_blocks = block_summaries.withColumn(
        "seen",
        get("outline.outlooks", (sum_preceding(col("outline.quotes")) % 2).cast("int")),
    )
    commas = resolved_blocks.withColumn(
        "depth", sum_preceding(col("seen.depth_change")) + col("seen.comma_depth")
    )
    split_points = (
        commas.where("depth = 1")
        .withColumn("start", col("seen.comma") + 1)
        .select(first_splits.columns)
    )
    return first_splits.union(split_points).withColumn(
        "end", coalesce(lead("start").over(file_window) - 1, "length")
    )


def read_splits(pieces: DataFrame, root_uri: str, tasks: int) -> DataFrame:
    """Read each split as a standalone JSON array, returning ``source_file`` and ``body``.

    ``body`` is null if the file is missing or inaccessible, or if the split is invalid or not UTF-8.
    """

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(root_uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for row_number, split in enumerate(batch.to_pylist(), 1):
                try:
                    with fs.open_input_file(f"{root}/{split['stored_as']}") as file:
                        bodies.append(
                            _read_split_body(
                                file, split["start"], split["end"], split["length"]
                            )
                        )
                except (FileNotFoundError, PermissionError):
                    bodies.append(None)
                buffered_bytes += split["end"] - split["start"]
                if buffered_bytes >= STRETCH_BYTES or row_number == len(batch):
                    source_files = batch["source_file"][
                        row_number - len(bodies) : row_number
                    ]
                    yield pa.record_batch(
                        {
                            "source_file": source_files,
                            "body": pa.array(bodies, pa.binary()),
                        }
                    )
                    bodies, buffered_bytes = [], 0

    bodies_df = pieces.repartition(tasks).mapInArrow(
        read_bodies, "source_file string, body binary"
    )
    return bodies_df.withColumn("body", try_validate_utf8(col("body").cast("string")))


def tasks_for(files: DataFrame, total_bytes: int) -> int:
    """Return the task count: one per block, and at least the cluster's default parallelism."""
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // STRETCH_BYTES + 1,
    )


def _read_split_body(
    file: pa.NativeFile, start: int, end: int, listed_length: int
) -> bytes | None:
    is_first = start == 0
    is_last = end == listed_length
    size = (file.size() if is_last else end) - start
    if not 0 <= size <= MAX_PIECE_BYTES:
        return None
    body = b"[" * (not is_first) + file.read_at(size, start) + b"]" * (not is_last)
    # A split next to a comma must contain an element; otherwise the original array is malformed.
    return body if (is_first and is_last) or not _EMPTY_ARRAY.fullmatch(body) else None


def _summarize_block(file: pa.NativeFile, start: int, size: int) -> dict:
    """Return a block's double-quote count and, per initial state, its net depth change and first outermost comma."""
    escape_prefix = b"\\" * _is_escaped(file, start)
    block_bytes = np.frombuffer(
        re.sub(rb"(?s)\\.", b"__", escape_prefix + file.read_at(size, start)), np.uint8
    )[len(escape_prefix) :]
    token_offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[block_bytes])
    tokens = block_bytes[token_offsets]
    quote_counts = np.cumsum(tokens == ord('"'), dtype=np.int32)
    scan_results = []
    for begins_in_string in (0, 1):
        outside_string = quote_counts % 2 == begins_in_string
        depth_deltas = _DEPTH_DELTAS[tokens] * outside_string
        depths = np.cumsum(depth_deltas, dtype=np.int32)
        comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
        scan_results.append({"depth_change": int(depth_deltas.sum())})
        if len(comma_indices):
            outermost_index = comma_indices[depths[comma_indices].argmin()]
            scan_results[-1] |= {
                "comma_depth": int(depths[outermost_index]),
                "comma": start + int(token_offsets[outermost_index]),
            }
    return {
        "quotes": int(quote_counts[-1]) if len(quote_counts) else 0,
        "outlooks": scan_results,
    }


def _is_escaped(file: pa.NativeFile, position: int) -> bool:
    """Return whether ``position`` is immediately preceded by an odd number of backslashes."""
    backslash_count = 0
    while backslash_count < position:
        size = min(position - backslash_count, 2 * backslash_count + 64, STRETCH_BYTES)
        stripped_length = len(
            file.read_at(size, position - backslash_count - size).rstrip(b"\\")
        )
        backslash_count += size - stripped_length
        if stripped_length:
            break
    return backslash_count % 2 == 1

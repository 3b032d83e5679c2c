"""Build a globally sorted index of the captures in many archives, using an external merge sort.

The key space is partitioned into ranges of bounded size. Each task sorts its captures into runs, one per range, and
the runs of each range are then merged with a loser tree. Partitioning on the full sort key rather than the URL alone
avoids skew: a URL with a third of all captures is spread across many ranges.
"""

from collections.abc import Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.loser_tree import merge_runs
from quotelake.operators.ordering import with_row_number
from quotelake.sources.scratch import materialize, materialize_with_metrics

CAPTURES_PER_RANGE = 50_000
# One boundary key per range is broadcast. Past this limit (13 billion captures), ranges grow in size, not in number.
MAX_RANGES = 2**18
ADDED_COLUMNS = ("url_key", "position", "capture_no", "n_captures")

_SAMPLES_PER_RANGE = 20
_BATCHES_PER_RUN = 5
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#]*?)\.?(?::([0-9]*))?(?:([/?][^#]*)|#|$)"


def url_key(url: Column) -> Column:
    """A URL in the form that sorts a site's pages together: ``com,example)/path?a=1&b=2``.

    Case, scheme, user, ``www``, default ports, a closing slash, the fragment and the order of parameters are ignored.
    """
    host, port, path_and_query = (
        regexp_extract(lower(coalesce(url, lit(""))), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    query_params = array_remove(
        split(regexp_extract(path_and_query, r"(?s)\?(.*)", 1), "&"), ""
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port)),
        lit(")/"),
        btrim(substring_index(path_and_query, "?", 1), lit("/")),
        when(
            size(query_params) > 0,
            concat(lit("?"), array_join(sort_array(query_params), "&")),
        ).otherwise(""),
    )


def build_capture_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add index columns to ``captures`` (``url``, ``captured_at``, ``page_id`` and any other columns).

    ``position`` is the 0-based rank by ``url_key``, capture time and page id, with nulls first. ``capture_no`` is the
    1-based rank among the ``n_captures`` of a ``url_key``. Duplicate rows are kept and get adjacent positions.
    Input columns with any of these four names are replaced.
    """
    entry = struct(
        *(captures[f"`{name}`"] for name in captures.drop(*ADDED_COLUMNS).columns)
    )
    keyed_df = captures.select(
        url_key(col("url")).alias("url_key"), entry.alias("entry")
    )
    keyed_df, metrics = materialize_with_metrics(
        keyed_df.withColumn("key", _sort_key())
    )
    range_bounds = _sample_range_bounds(
        keyed_df, max(captures_per_range, metrics["rows"] // MAX_RANGES + 1)
    )
    merged_df = materialize(
        _merge_sorted_runs(_build_sorted_runs(keyed_df, range_bounds), keyed_df.schema)
    )

    # One row per range, like the range bounds, so small enough for an unpartitioned window and a broadcast.
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        merged_df.groupBy("range")
        .count()
        .select(
            "range", zeroifnull(F.sum("count").over(preceding_ranges)).alias("start")
        )
    )
    index_df = merged_df.join(broadcast(range_offsets), "range").withColumn(
        "position", col("start") + col("rank")
    )
    url_stats = index_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    with_url_stats = index_df.join(
        materialize(url_stats.where("n_captures > 1")), "url_key", "left"
    )
    return with_url_stats.select(
        "entry.*",
        "url_key",
        "position",
        (zeroifnull(col("position") - col("first")) + 1).alias("capture_no"),
        coalesce("n_captures", lit(1)).alias("n_captures"),
    )


def _sort_key() -> Column:
    """Build a binary key that sorts by URL key, capture time, page id and finally a hash of the row."""

    def to_sortable_bytes(number: Column) -> Column:
        sign_flipped = coalesce(number.cast("long").bitwiseXOR(-(2**63)), lit(0))
        return unhex(lpad(F.hex(sign_flipped), 16, "0"))

    numeric_fields = (
        unix_micros("entry.captured_at"),
        col("entry.page_id"),
        xxhash64(to_json("entry")),
    )
    return concat(
        col("url_key").cast("binary"),
        lit(b"\0"),
        *map(to_sortable_bytes, numeric_fields),
    )


def _sample_range_bounds(keyed_df: DataFrame, captures_per_range: int) -> np.ndarray:
    """Sample sorted boundary keys, about one per ``captures_per_range`` rows. They affect partitioning, not results."""
    is_sampled = pmod(xxhash64("key"), lit(captures_per_range)) < _SAMPLES_PER_RANGE
    sampled_keys = keyed_df.where(is_sampled).select("key").distinct()
    stride = min(_SAMPLES_PER_RANGE, captures_per_range)
    boundary_keys = with_row_number(sampled_keys, "number", ["key"]).where(
        col("number") % stride == 0
    )
    return np.array(
        sorted(bytes(row["key"]) for row in boundary_keys.collect()), object
    )


def _build_sorted_runs(keyed_df: DataFrame, range_bounds: np.ndarray) -> DataFrame:
    """Sort each partition into runs. Each output row has a ``range`` and a ``run`` of its captures in key order."""
    broadcast_bounds = keyed_df.sparkSession.sparkContext.broadcast(range_bounds)

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_PER_RUN)):
            rows = pa.concat_batches(buffered_batches).sort_by("key")
            offsets = np.array(
                [
                    0,
                    *np.searchsorted(
                        rows["key"].to_numpy(zero_copy_only=False),
                        broadcast_bounds.value,
                    ),
                    len(rows),
                ]
            )
            non_empty_ranges = np.flatnonzero(np.diff(offsets))
            runs = pa.ListArray.from_arrays(
                pa.array([*offsets[non_empty_ranges], len(rows)], pa.int32()),
                rows.to_struct_array(),
            )
            yield pa.record_batch(
                {"range": non_empty_ranges.astype(np.int32), "run": runs}
            )

    return keyed_df.mapInArrow(
        sort_into_runs,
        StructType().add("range", IntegerType()).add("run", ArrayType(keyed_df.schema)),
    )


def _merge_sorted_runs(runs: DataFrame, capture_schema: StructType) -> DataFrame:
    """Merge the runs of each ``range`` in key order and add each capture's ``rank`` within the range."""

    def merge_range(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        range_runs = group["run"].combine_chunks()
        rows = pa.Table.from_struct_array(range_runs.flatten())
        keys = rows["key"].to_pylist()
        offsets = lengths_to_offsets(range_runs.value_lengths().to_numpy()).tolist()
        merged = merge_runs(
            [zip(keys[start:end], count(start)) for start, end in pairwise(offsets)]
        )
        rows = rows.drop_columns("key").take([row_index for _, row_index in merged])
        rows = rows.append_column(
            "range", pa.repeat(group_key[0], len(rows))
        ).append_column("rank", [np.arange(len(rows))])
        return rows.cast(to_arrow_schema(output_schema))

    output_schema = StructType(
        [field for field in capture_schema if field.name != "key"]
    )
    output_schema.add("range", IntegerType()).add("rank", LongType())
    return runs.groupBy("range").applyInArrow(merge_range, output_schema)

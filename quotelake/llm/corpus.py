"""Shared helpers for reading, sampling and updating document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

_SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping null ids and replacing null text with ``""``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Test whether a row is in the given fold. Uses the CRC-32 of ``doc_id`` as text, so any tool can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index


def bounded_sample(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` of ``total_rows`` rows by lowest ``doc_id`` hash, independent of partitioning.

    A pre-filter keeps slightly more rows than needed, so the final top-k receives about ``sample_size`` rows in
    total rather than that many from every task.
    """
    sample_hash = pmod(xxhash64("doc_id", lit("sample")), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (sample_size + 5 * sample_size**0.5 + 5) / max(total_rows, 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def update_text(docs: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace ``text`` in rows matching ``condition``, and recompute their ``n_chars`` if that column exists."""
    updates = {"text": when(condition, new_text).otherwise(col("text"))}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = when(
            condition, length(new_text).cast(n_chars_type)
        ).otherwise(col("n_chars"))
    return docs.withColumns(updates)

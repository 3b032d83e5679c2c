"""Helpers for reading and overwriting plain partitioned datasets."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quotelake.sources.folder import Folder


def overwrite_partitions(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def read_if_present(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read ``path`` with the given schema, or return an empty DataFrame if it does not exist.

    Any other error propagates. The format is Parquet unless ``options`` specifies another ``format``.
    """
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.format("parquet").load(paths, schema=schema, **options)

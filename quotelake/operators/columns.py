"""Validate and normalize the Silver columns that Gold requires. Name checks use only the schema and run no job."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, StringType, TimestampType

from quotelake.errors import ColumnError
from quotelake.functions.dates import utc_day
from quotelake.functions.parsing import parse_date

REQUIRED_SILVER_COLUMNS = ("symbol", "date", "price", "volume", "processed_at")


def conform_silver(silver: DataFrame) -> DataFrame:
    """Apply :func:`normalize_column_names` and cast the ``date`` column to the date type."""
    renamed = normalize_column_names(silver)
    return renamed.withColumn(
        "date", _cast_to_date(col("date"), renamed.schema["date"].dataType)
    )


def normalize_column_names(silver: DataFrame) -> DataFrame:
    """Lowercase and trim the column names of ``silver``.

    Extra columns are allowed. Raises :class:`ColumnError`, listing every offending column, if required
    columns are missing or the normalized names contain duplicates.
    """
    names = [name.lower().strip() for name in silver.columns]
    missing = [name for name in REQUIRED_SILVER_COLUMNS if name not in names]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if missing or duplicates:
        raise ColumnError(missing, duplicates)
    return silver.toDF(*names)


def _cast_to_date(value: Column, data_type: DataType) -> Column:
    """Cast a column of any type to a date. Silver is already validated, so a malformed string fails the job."""
    if isinstance(data_type, TimestampType):
        return utc_day(value)
    if isinstance(data_type, StringType):
        malformed_error = raise_error(
            concat(lit("Silver holds a malformed date: "), value)
        )
        return when(value.isNotNull(), coalesce(parse_date(value), malformed_error))
    return value.cast("date")

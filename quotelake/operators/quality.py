"""Bronze data quality checks at the file, record and field level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    length,
    lit,
    when,
)

from quotelake.functions.measures import total
from quotelake.functions.parsing import parse_date, parse_number
from quotelake.operators.quotes import (
    QUALITY_RULES,
    is_valid,
    to_ohlcv,
    with_typed_fields,
)
from quotelake.schemas import QUOTE_KEY, RAW_FIELDS

# File statuses that fail a strict run, and the fields that a strict run requires in every file.
FATAL_FILE_STATUSES = ("unreadable", "missing_field", "bad_date")
REQUIRED_FIELDS = ("symbol", "raw_date", "raw_close", "raw_volume")


def file_quality(typed_records: DataFrame, files: DataFrame) -> DataFrame:
    """Count total, valid and invalid records per file. Counts are null for unreadable files.

    ``typed_records`` holds standardized records with a ``readable`` column; ``files`` ensures that files
    without records are included. Duplicates within a file count as invalid. Records are pre-aggregated
    by quote rather than by file, so a very large file is distributed across the cluster.
    """
    quote_columns = (*QUOTE_KEY, "price", "volume")
    quote_counts = typed_records.groupBy("source_file", "readable", *quote_columns).agg(
        count("*").alias("copies")
    )
    file_counts = _aggregate_per_file(
        quote_counts,
        files,
        total("copies").alias("total"),
        count_if(is_valid()).alias("valid"),
    )
    return file_counts.selectExpr(
        "source_file",
        "readable",
        "if(readable, total, NULL) AS total_records",
        "if(readable, valid, NULL) AS valid_records",
        "if(readable, total - valid, NULL) AS invalid_records",
    )


def with_format_flags(records: DataFrame) -> DataFrame:
    """Add the flags used by :func:`validate_files`: ``has_<field>`` for each required field, and ``bad_date``."""
    raw_date = col("raw_date")
    presence_flags = {f"has_{name}": isnotnull(name) for name in REQUIRED_FIELDS}
    return records.withColumns(
        {**presence_flags, "bad_date": (raw_date != "") & parse_date(raw_date).isNull()}
    )


def validate_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's validation status for a strict run, with its ``records`` and ``bad_dates`` counts.

    ``records`` must have the flags from :func:`with_format_flags`; the raw text columns are not required.
    A field missing from every record indicates schema drift, and a malformed date a format change.
    Missing dates and invalid numbers are routine errors, which row-level validation filters out.
    """
    file_counts = _aggregate_per_file(
        records,
        files,
        count_if("readable").alias("records"),
        count_if("bad_date").alias("bad_dates"),
        least(*(count_if(f"has_{name}") for name in REQUIRED_FIELDS)).alias(
            "scarcest_field"
        ),
    )
    return file_counts.selectExpr(
        "source_file",
        """CASE WHEN NOT readable THEN 'unreadable'
                WHEN records = 0 THEN 'empty'
                WHEN scarcest_field = 0 THEN 'missing_field'
                WHEN bad_dates > 0 THEN 'bad_date'
                ELSE 'ok' END AS verdict""",
        "if(readable, records, NULL) AS records",
        "if(readable, bad_dates, NULL) AS bad_dates",
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail a quality rule, listing every failed rule in ``broken_rules``."""
    failed_rules = [
        when(expr(f"({rule}) IS NOT TRUE"), name)
        for name, rule in QUALITY_RULES.items()
    ]
    rejected = with_typed_fields(records).filter(~is_valid().eqNullSafe(True))
    return rejected.select(
        "source_file", *RAW_FIELDS, concat_ws(",", *failed_rules).alias("broken_rules")
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each raw field: null, empty, unparsable and distinct value counts, and maximum length.

    Values are grouped first, so each distinct string is parsed only once. Every field gets a row, even
    when there are no records.
    """
    field = col("field")
    value = col("value")
    occurrences = col("copies")
    unpivoted = records.unpivot([], list(RAW_FIELDS), "field", "value")
    value_counts = unpivoted.groupBy("field", "value").agg(count("*").alias("copies"))
    all_fields = records.sparkSession.tvf.explode(lit(list(RAW_FIELDS))).toDF("field")
    is_unparsable = (
        when(field == "symbol", False)
        .when(field == "raw_date", parse_date(value).isNull())
        .otherwise(parse_number(value).isNull())
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            total(occurrences).alias("records"),
            total(when(value.isNull(), occurrences)).alias("null_values"),
            total(when(value == "", occurrences)).alias("empty_values"),
            total(when((value != "") & is_unparsable, occurrences)).alias(
                "unparsable_values"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_range_violations(records: DataFrame) -> DataFrame:
    """Return the distinct quotes with inconsistent OHLC prices. Silver's quality rules do not reject these."""
    quotes = (
        to_ohlcv(records)
        .drop("volume")
        .dropna()
        .filter("least(open, high, low, close) > 0")
    )
    violation = expr("""CASE WHEN high < low THEN 'high_below_low'
                WHEN close NOT BETWEEN low AND high THEN 'close_outside'
                WHEN open NOT BETWEEN low AND high THEN 'open_outside' END""")
    return (
        quotes.withColumn("violation", violation)
        .filter("violation IS NOT NULL")
        .distinct()
    )


def _aggregate_per_file(
    df: DataFrame, files: DataFrame, *aggregations: Column
) -> DataFrame:
    """Aggregate ``df`` per file. Each of ``files`` adds a null placeholder row, which the aggregations ignore."""
    readable = coalesce(bool_and("readable"), lit(True)).alias("readable")
    combined = df.unionByName(files.select("source_file"), allowMissingColumns=True)
    return combined.groupBy("source_file").agg(readable, *aggregations)

"""Parse Bronze uploads. Each file is expected to contain a single JSON array of records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.json_text import parse_strict_json
from quotelake.schemas import BRONZE_JSON, RECORD_JSON_KEYS
from quotelake.sources.scratch import materialize


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Explode each ``body`` into one raw record per array element, with its ``source_file``.

    A body that is not a well-formed JSON array yields a single row with ``readable`` false and null
    fields, so a truncated file is never mistaken for a complete one. An empty array yields no rows.
    """
    elements = parse_strict_json(col("body"), f"array<struct<{BRONZE_JSON}>>")
    files = with_pushdown_barrier(uploads, elements=elements).withColumn(
        "readable", isnotnull("elements")
    )
    record = explode(coalesce("elements", array(lit(None))))
    records = files.select("source_file", "readable", record.alias("record"))
    fields = [
        col("record")[json_key].alias(name)
        for name, json_key in RECORD_JSON_KEYS.items()
    ]
    return records.select("source_file", "readable", *fields)


def collapse_unreadable_files(records: DataFrame) -> DataFrame:
    """Replace all of a file's records with a single unreadable marker row if any of its chunks is unreadable."""
    records = materialize(records)
    unreadable_markers = materialize(records.filter("NOT readable").distinct())
    return records.join(unreadable_markers, "source_file", "left_anti").union(
        unreadable_markers
    )

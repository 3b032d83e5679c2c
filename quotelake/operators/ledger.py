"""Reconcile the Bronze file listing with the ingestion ledger by exact file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from quotelake.operators.ordering import with_row_number
from quotelake.sources.scratch import materialize


def find_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files that are not in the ledger.

    The result is materialized so that a run sees a consistent set of files and can use a plain join with their
    records: a broadcast join if there are few files, otherwise a shuffle join where Spark can split a huge file.
    """
    return materialize(listing.join(ledger, "source_file", "left_anti"))


def classify_file_states(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file as ``pending``, ``processed`` or ``gone``. Pending files are queued in name order."""
    combined = listing.select(
        "source_file", "landed_at", lit(True).alias("listed")
    ).unionByName(
        ledger.select("source_file", lit(False).alias("listed")),
        allowMissingColumns=True,
    )
    entry_count = count_if(~col("listed"))
    files = combined.groupBy("source_file").agg(
        when(entry_count == 0, "pending")
        .when(bool_or("listed"), "processed")
        .otherwise("gone")
        .alias("state"),
        entry_count.alias("ledger_entries"),
        F.max("landed_at").alias("landed_at"),
    )
    queue_position = when(col("state") == "pending", col("position")).alias(
        "queue_position"
    )
    return with_row_number(files, "position", ["source_file"], group=["state"]).select(
        *files.columns, queue_position
    )

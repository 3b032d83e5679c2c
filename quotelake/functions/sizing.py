"""Task sizing based on row counts."""

import math

from pyspark.sql import DataFrame

# A quote takes under ten bytes in Parquet but hundreds in an aggregation, so file size is a poor proxy for memory use.
ROWS_PER_TASK = 500_000


def tasks_for(*scans: DataFrame | int) -> int:
    """Return the number of tasks needed to process ``scans`` with at most ``ROWS_PER_TASK`` rows per task.

    Each argument is either a file scan, which is cheap to count, or a precomputed row count.
    """
    return math.ceil(
        sum(scan if isinstance(scan, int) else scan.count() for scan in scans)
        / ROWS_PER_TASK
    )

"""Window specs partitioned by symbol.

Use these on tables with one row per symbol and date, such as Silver. The unique key limits each window
partition to about 250 rows per year, no matter how often the symbol was fetched. Bronze has
no such limit: aggregate it first, or use :mod:`quotelake.operators.ordering`.
"""

from pyspark.sql import Window, WindowSpec


def symbol_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Aggregates over it are cumulative up to the current row."""
    return Window.partitionBy("symbol").orderBy("date")


def unbounded_symbol_window() -> WindowSpec:
    """Return a window over all of a symbol's rows."""
    return Window.partitionBy("symbol")


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row."""
    return symbol_window().rowsBetween(1 - num_rows, 0)


def preceding_window(num_rows: int) -> WindowSpec:
    """Return a window of the ``num_rows`` rows immediately before the current row."""
    return symbol_window().rowsBetween(-num_rows, -1)


def forward_window(num_rows: int) -> WindowSpec:
    """Return a window of ``num_rows`` rows starting at the current row."""
    return symbol_window().rowsBetween(0, num_rows - 1)

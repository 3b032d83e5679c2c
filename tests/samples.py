"""Helpers for building small test tables and files. All symbols, quotes and malformed inputs are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.lake import Lake

START_DATE = date(2024, 1, 1)
RUN_TIMESTAMP = datetime(2025, 4, 5, 12, tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START_DATE``."""
    return START_DATE + timedelta(days=offset)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def record(
    source_file: str,
    symbol: str | None,
    raw_date: str | None,
    close: str | None,
    volume: str | None = "1",
) -> tuple:
    """Build a raw Bronze record with null open, high and low."""
    return source_file, symbol, raw_date, None, None, None, close, volume


def silver_rows(
    prices: Mapping[str, Sequence], volumes: Mapping[str, Sequence] | None = None
) -> list[tuple]:
    """Build one Silver row per symbol and day, starting at ``START_DATE``. Days with a ``None`` price are skipped."""
    return [
        (
            symbol,
            day(offset),
            float(price),
            int(volumes[symbol][offset]) if symbol in (volumes or {}) else 100,
            RUN_TIMESTAMP,
        )
        for symbol, history in prices.items()
        for offset, price in enumerate(history)
        if price is not None
    ]


def silver(
    spark: SparkSession,
    prices: Mapping[str, Sequence],
    volumes: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Create a Silver DataFrame from :func:`silver_rows`."""
    return table(spark, silver_rows(prices, volumes), schemas.SILVER)


def make_bronze_json(*quotes: tuple) -> str:
    """Serialize (symbol, date, close, volume) tuples as the JSON body of a Bronze file."""
    return json.dumps(
        [
            dict(zip(("symbol", "date", "4. close", "5. volume"), quote, strict=True))
            for quote in quotes
        ]
    )


def payload(closes: Mapping[str, str]) -> str:
    """Build a valid API response body with the given closing price for each date."""
    series = {
        quote_date: {"4. close": close, "5. volume": "10"}
        for quote_date, close in closes.items()
    }
    return json.dumps({"About": {"ticker": "OTHER"}, schemas.SERIES_JSON_KEY: series})


def write_bronze_file(lake: Lake, name: str, body: str | bytes) -> None:
    """Write a file to the lake's Bronze directory."""
    path = Path(lake.bronze.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode() if isinstance(body, str) else body)


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}

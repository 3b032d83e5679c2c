"""Explicit schemas for the lake's datasets. Lake-owned data is never read with schema inference."""

from collections.abc import Iterable

# JSON keys in the quote API response: the key that holds the time series, and a mapping from
# each raw column name to the key of the corresponding quote field.
SERIES_JSON_KEY = "Time Series (Daily)"
QUOTE_JSON_KEYS = {
    "raw_open": "1. open",
    "raw_high": "2. high",
    "raw_low": "3. low",
    "raw_close": "4. close",
    "raw_volume": "5. volume",
}

# A Bronze record is a quote plus its symbol and date.
RECORD_JSON_KEYS = {"symbol": "symbol", "raw_date": "date", **QUOTE_JSON_KEYS}
RAW_FIELDS = tuple(RECORD_JSON_KEYS)

QUOTE_KEY = ("symbol", "date")
RANGE_COLUMNS = ("open", "high", "low")


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema that declares each of ``names`` as a string column."""
    return ", ".join(f"`{name}` string" for name in names)


RESPONSES = "response_id bigint, symbol string, fetched_at timestamp, payload string"
UPLOADS = "source_file string, body string"
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
BRONZE_LISTING = "source_file string, landed_at timestamp"
BRONZE_RECORDS = string_columns_ddl(("source_file", *RAW_FIELDS))
BRONZE_JSON = string_columns_ddl(RECORD_JSON_KEYS.values())
LEDGER = "source_file string"
SILVER = "symbol string, date date, price double, volume bigint, processed_at timestamp"
SILVER_WITH_SOURCE_FILE = f"{SILVER}, source_file string"
OHLCV_QUOTES = "symbol string, date date, open double, high double, low double, price double, volume bigint"
GOLD = (
    "symbol string, date date, avg_price double, max_price double, min_price double, avg_volume double, "
    "last_run_at timestamp, year int, month int, day int"
)
MONTHLY_SUBTOTALS = (
    "symbol string, date date, days bigint, priced_days bigint, price_sum double, volume_sum double, "
    "first_price double, last_price double"
)
SYMBOL_LIST = "symbol string"
RUN_LOGS = "log_file string, line_no bigint, log_line string"
RESPONSE_STATUS = "response_id bigint, symbol string, status string, quote_count bigint"
FILE_QUALITY = "source_file string, readable boolean, total_records bigint, valid_records bigint, invalid_records bigint"
RETRACTIONS = (
    "symbol string, date date, action string, old_price double, old_volume bigint, old_file string, "
    "new_price double, new_volume bigint, new_file string"
)

"""DuckDB SQL fragments shared by the reference queries. Each public constant is a subquery."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    value = f"try_cast(trim({column}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END)"


def parse_bigint(column: str) -> str:
    """Return SQL that parses a string column as a bigint, or null if invalid or not a whole number."""
    return f"""(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}) AS BIGINT)
                     WHEN {number(column)} % 1 = 0 THEN try_cast({number(column)} AS BIGINT) END)"""


def day(column: str) -> str:
    """Return SQL that parses a string column as a strict yyyy-MM-dd date, or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'
                     THEN try_cast({column} AS DATE) END)"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def with_typed_fields(records: str) -> str:
    """Return a subquery that adds typed fields to the raw records."""
    return f"""(
        SELECT *, {day("raw_date")} AS date, {number("raw_close")} AS price, {parse_bigint("raw_volume")} AS volume,
               {number("raw_open")} AS open, {number("raw_high")} AS high, {number("raw_low")} AS low
        FROM {records})"""


def valid(records: str) -> str:
    """Return a subquery of the typed records that pass the quality rules."""
    return f"(FROM {with_typed_fields(records)} WHERE symbol IS NOT NULL AND date IS NOT NULL AND price > 0 AND volume >= 0)"


def deduplicate_quotes(
    records: str, order_by: str = "source_file DESC, price DESC, volume DESC"
) -> str:
    """Return a subquery that keeps the first valid record per symbol and date, ranked by ``order_by``."""
    return f"(FROM {valid(records)} QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {order_by}) = 1)"


def upsert_into_silver(quotes: str) -> str:
    """Return a subquery of Silver with ``quotes`` upserted by symbol and date."""
    return f"""(
        WITH incoming AS (FROM {quotes})
        FROM incoming UNION ALL BY NAME FROM silver_quotes ANTI JOIN incoming USING (symbol, date))"""


def to_gold_measures(quotes: str) -> str:
    """Return a subquery that maps ``quotes`` to Gold's measure columns. Expects one row per symbol and date."""
    return f"(SELECT symbol, date, price AS avg_price, volume::DOUBLE AS avg_volume FROM {quotes})"


def marts(gold: str) -> str:
    """Return a subquery with the measures of all three marts, one row per symbol."""
    return f"""(
        SELECT *, 100 * (last_price - first_price) / nullif(first_price, 0) AS change_pct
        FROM (SELECT symbol, avg(g.avg_price) AS avg_price, coalesce(sum(g.avg_volume), 0) AS avg_volume,
                     arg_min(g.avg_price, date) AS first_price, arg_max(g.avg_price, date) AS last_price
              FROM {gold} g GROUP BY symbol))"""


_QUOTE_FIELDS = """quote['1. open'] AS raw_open, quote['2. high'] AS raw_high, quote['3. low'] AS raw_low,
                   quote['4. close'] AS raw_close, quote['5. volume'] AS raw_volume"""

RESPONSES = f"""(
    SELECT response_id, symbol, fetched_at, strftime({utc_date("fetched_at")}, '%Y%m%d') AS batch_day,
           CASE WHEN json_type(member) = 'OBJECT' THEN member::MAP(VARCHAR, MAP(VARCHAR, VARCHAR)) END AS series,
           CASE WHEN json_type(member) = 'OBJECT' THEN 'loaded'
                WHEN json_type(document) = 'OBJECT' THEN 'no_series' ELSE 'failed' END AS status,
           coalesce(cardinality(series), 0)::BIGINT AS quote_count
    FROM (SELECT *, try_cast(payload AS JSON) AS document, json_extract(document, '$."Time Series (Daily)"') AS member
          FROM api_responses))"""

RESPONSE_RECORDS = f"""(
    SELECT response_id, batch_day, symbol, raw_date, {_QUOTE_FIELDS}
    FROM (SELECT response_id, batch_day, symbol,
                 unnest(map_keys(series)) AS raw_date, unnest(map_values(series)) AS quote
          FROM {RESPONSES}))"""

UPLOADS = """(
    SELECT source_file, coalesce(json_type(document) = 'ARRAY', false) AS readable,
           CASE WHEN json_type(document) = 'ARRAY' THEN document::MAP(VARCHAR, VARCHAR)[] END AS elements
    FROM (SELECT source_file, try_cast(body AS JSON) AS document FROM bronze_uploads))"""

UPLOAD_RECORDS = f"""(
    SELECT source_file, quote['symbol'] AS symbol, quote['date'] AS raw_date, {_QUOTE_FIELDS}
    FROM (SELECT source_file, unnest(elements) AS quote FROM {UPLOADS}))"""

LISTED_RECORDS = "(FROM bronze_quotes JOIN bronze_files USING (source_file))"

PENDING_FILES = "(FROM bronze_files ANTI JOIN processed_files USING (source_file))"

PENDING_RECORDS = (
    f"(FROM bronze_quotes SEMI JOIN {PENDING_FILES} pending USING (source_file))"
)

RETURNS = """(
    SELECT symbol, date, price, volume, 100 * (price - lag(price) OVER w) / lag(price) OVER w AS return_pct
    FROM silver_quotes WHERE price > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date))"""

MARKET_DAYS = "(SELECT DISTINCT date FROM silver_quotes)"

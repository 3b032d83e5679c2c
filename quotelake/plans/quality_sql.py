"""DuckDB reference queries for :mod:`quotelake.plans.quality`."""

from quotelake.plans.common_sql import (
    MARKET_DAYS,
    UPLOAD_RECORDS,
    UPLOADS,
    day,
    number,
    with_typed_fields,
    valid,
)

UPLOAD_VALIDATION_RESULTS = f"""
SELECT source_file,
       CASE WHEN NOT readable THEN 'unreadable' WHEN elements_seen IS NULL THEN 'empty'
            WHEN lacks_field THEN 'missing_field' WHEN bad > 0 THEN 'bad_date' ELSE 'ok' END AS verdict,
       CASE WHEN readable THEN coalesce(elements_seen, 0) END AS records,
       CASE WHEN readable THEN coalesce(bad, 0) END AS bad_dates
FROM {UPLOADS} LEFT JOIN (
    SELECT source_file, count(*) AS elements_seen,
           0 IN (count(symbol), count(raw_date), count(raw_close), count(raw_volume)) AS lacks_field,
           count(*) FILTER (raw_date <> '' AND {day("raw_date")} IS NULL) AS bad
    FROM {UPLOAD_RECORDS} GROUP BY source_file) USING (source_file)
"""


def record_counts(files: str, records: str) -> str:
    """Build a query that counts total, valid and discarded records for each file in ``files``."""
    return f"""
    SELECT source_file, coalesce(total, 0) AS total_records, coalesce(kept, 0) AS valid_records,
           total_records - valid_records AS invalid_records
    FROM {files}
    LEFT JOIN (SELECT source_file, count(*) AS total FROM {records} GROUP BY ALL) USING (source_file)
    LEFT JOIN (SELECT source_file, count(DISTINCT (symbol, date, price, volume)) AS kept
               FROM {valid(records)} GROUP BY ALL) USING (source_file)
    """


RECORD_COUNTS_PER_FILE = record_counts(
    "(SELECT source_file FROM bronze_files UNION SELECT source_file FROM bronze_quotes)",
    "bronze_quotes",
)

REJECTED_RECORDS = f"""
SELECT source_file, symbol, raw_date, raw_open, raw_high, raw_low, raw_close, raw_volume,
       concat_ws(',', if(symbol IS NULL, 'symbol', NULL), if(date IS NULL, 'date', NULL),
                 if(price > 0, NULL, 'price'), if(volume >= 0, NULL, 'volume')) AS broken_rules
FROM {with_typed_fields("bronze_quotes")} WHERE broken_rules <> ''
"""

_PARSED_FIELDS = {
    "symbol": "symbol",
    "raw_date": day("raw_date"),
    **{
        field: number(field)
        for field in ("raw_open", "raw_high", "raw_low", "raw_close", "raw_volume")
    },
}

FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count(*) AS records, count(*) - count({field}) AS null_values,
           count(*) FILTER ({field} = '') AS empty_values,
           count(*) FILTER ({field} <> '' AND {parse_expr} IS NULL) AS unparsable_values,
           count(DISTINCT {field}) AS distinct_values, max(length({field}))::INT AS max_length
    FROM bronze_quotes
    """ for field, parse_expr in _PARSED_FIELDS.items())

RANGE_VIOLATIONS = f"""
SELECT DISTINCT source_file, symbol, date, open, high, low, price AS close,
       CASE WHEN high < low THEN 'high_below_low' WHEN price < low OR price > high THEN 'close_outside'
            WHEN open < low OR open > high THEN 'open_outside' END AS violation
FROM {with_typed_fields("bronze_quotes")}
WHERE symbol IS NOT NULL AND date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND price > 0
  AND violation IS NOT NULL
"""

SILVER_DISCREPANCIES = f"""
SELECT symbol, date,
       CASE WHEN count(s.price) = 0 THEN 'missing_in_silver' WHEN count(b.price) = 0 THEN 'not_in_bronze'
            ELSE 'differs' END AS finding,
       count(DISTINCT source_file) AS bronze_file_count, max(s.price) AS silver_price, max(s.volume) AS silver_volume
FROM {valid("(FROM bronze_quotes SEMI JOIN processed_files USING (source_file))")} b
FULL JOIN silver_quotes s USING (symbol, date)
GROUP BY symbol, date
HAVING count(*) FILTER (b.price = s.price AND b.volume = s.volume) = 0
"""

GOLD_DAY_STATES = """
SELECT date,
       CASE WHEN count(year) = 0 THEN 'missing' WHEN count(price) = 0 THEN 'orphan'
            WHEN bool_and(equal) THEN 'current' ELSE 'stale' END AS state,
       count(*) FILTER (year IS NULL) AS only_silver, count(*) FILTER (price IS NULL) AS only_gold,
       count(*) FILTER (equal) AS equal_rows,
       count(*) FILTER (year IS NOT NULL AND price IS NOT NULL AND NOT equal) AS different_rows
FROM (SELECT *, coalesce(avg_price = price AND avg_volume = volume, false) AS equal
      FROM silver_quotes FULL JOIN gold_quotes USING (symbol, date))
GROUP BY date
"""

DATE_GAPS = f"""
SELECT symbol, min(m.date) AS gap_start, max(m.date) AS gap_end, count(*) AS missing_days
FROM (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM silver_quotes) q
JOIN {MARKET_DAYS} m ON m.date > q.date AND m.date < q.next_date
GROUP BY symbol, q.date
"""

PRICE_JUMPS = """
SELECT symbol, date, previous_price, price, next_price,
       CASE WHEN older IS NOT NULL AND greatest(older, price) < 1.5 * least(older, price) THEN 'rebound'
            WHEN next_price IS NULL THEN 'unconfirmed'
            WHEN greatest(next_price, previous_price) < 1.5 * least(next_price, previous_price) THEN 'spike'
            ELSE 'shift' END AS kind
FROM (SELECT *, lag(price, 2) OVER w AS older, lag(price) OVER w AS previous_price, lead(price) OVER w AS next_price
      FROM silver_quotes WHERE price > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE greatest(price, previous_price) >= 1.5 * least(price, previous_price)
"""

STALE_PRICE_RUNS = """
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS days, price,
       sum(volume)::BIGINT AS total_volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
                - row_number() OVER (PARTITION BY symbol, price ORDER BY date) AS island
      FROM silver_quotes)
GROUP BY symbol, price, island HAVING count(*) >= 5
"""

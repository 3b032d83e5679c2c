"""DuckDB reference queries for :mod:`quotelake.plans.monitoring`, with exact values in place of estimates."""

from quotelake.plans.common_sql import LISTED_RECORDS, MARKET_DAYS, RESPONSES, utc_date

RESPONSE_STATUSES = f"SELECT response_id, symbol, status, quote_count FROM {RESPONSES}"

SYMBOLS_TO_REFETCH = f"""
SELECT symbol, coalesce(tries - last_loaded, tries, 0) AS misses, last_loaded_at, last_tried_at
FROM (SELECT DISTINCT symbol FROM symbol_universe)
LEFT JOIN (SELECT symbol, count(*) AS tries, max(try_no) FILTER (status = 'loaded') AS last_loaded,
                  max(fetched_at) FILTER (status = 'loaded') AS last_loaded_at, max(fetched_at) AS last_tried_at
           FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS try_no
                 FROM {RESPONSES})
           GROUP BY symbol) USING (symbol)
WHERE tries IS NULL OR misses > 0
"""

FILE_STATES = """
SELECT *, if(state = 'pending', row_number() OVER (PARTITION BY state ORDER BY source_file), NULL) AS queue_position
FROM (SELECT source_file,
             CASE WHEN entries IS NULL THEN 'pending' WHEN landed_at IS NULL THEN 'gone' ELSE 'processed' END AS state,
             coalesce(entries, 0) AS ledger_entries, landed_at
      FROM bronze_files
      FULL JOIN (SELECT source_file, count(*) AS entries FROM processed_files GROUP BY ALL) USING (source_file))
"""

FRESHNESS = f"""
SELECT symbol, coalesce(on_list, false) AS listed, coalesce(quotes, 0) AS days, first_date, last_date,
       if(quotes > 0, (SELECT count(*) FROM {MARKET_DAYS} WHERE date > last_date), NULL) AS days_behind
FROM (SELECT DISTINCT symbol, true AS on_list FROM symbol_universe)
FULL JOIN (SELECT symbol, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date
           FROM silver_quotes GROUP BY symbol) USING (symbol)
"""

RUN_SUMMARIES = r"""
WITH entries AS (
    SELECT log_file, line_no, part.level, part.message,
           try_strptime(part.time, '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS logged_at
    FROM (SELECT *, regexp_extract(log_line,
                                   '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - (INFO|WARNING|ERROR) - (.*)$',
                                   ['time', 'level', 'message']) AS part
          FROM run_logs)
    WHERE logged_at IS NOT NULL
), placed AS (
    SELECT *,
           max(if(message = 'run started', line_no, NULL)) OVER (PARTITION BY log_file ORDER BY line_no) AS start_line,
           regexp_extract(message, '^records (read|kept|dropped): (\d+)$', ['kind', 'n']) AS counter
    FROM entries
)
SELECT log_file, start_line, arg_min(logged_at, line_no) AS started_at,
       CASE WHEN bool_or(level = 'ERROR') THEN 'failed' WHEN bool_or(message = 'run ended') THEN 'ok'
            ELSE 'killed' END AS status,
       sum(if(counter.kind = 'read', try_cast(counter.n AS BIGINT), 0))::BIGINT AS records_read,
       sum(if(counter.kind = 'kept', try_cast(counter.n AS BIGINT), 0))::BIGINT AS records_kept,
       sum(if(counter.kind = 'dropped', try_cast(counter.n AS BIGINT), 0))::BIGINT AS records_dropped,
       epoch_ms(arg_min(logged_at, line_no) FILTER (message = 'run ended')) - epoch_ms(started_at) AS duration_ms
FROM placed WHERE start_line IS NOT NULL GROUP BY log_file, start_line
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT coalesce(week, 'all') AS period, count(*) AS records, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, raw_date)) AS quotes
FROM (SELECT *, strftime(date_trunc('week', {utc_date("landed_at")}), '%Y-%m-%d') AS week FROM {LISTED_RECORDS})
WHERE symbol IS NOT NULL AND raw_date IS NOT NULL GROUP BY ROLLUP (week)
"""

EXACT_SYMBOL_COUNTS = """
SELECT symbol, count(*) AS records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM bronze_quotes WHERE symbol IS NOT NULL GROUP BY symbol
"""

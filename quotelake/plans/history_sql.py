"""DuckDB reference queries for :mod:`quotelake.plans.history`."""

from quotelake.plans.common_sql import LISTED_RECORDS, utc_date, valid

QUOTE_VERSION_STATS = f"""
SELECT symbol, date, count(*) AS versions, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume) AS avg_volume
FROM (SELECT DISTINCT source_file, symbol, date, price, volume FROM {valid("bronze_quotes")}) GROUP BY symbol, date
"""

_DELIVERIES = f"""(
    SELECT *, price <> lag(price) OVER w OR volume <> lag(volume) OVER w AS changed
    FROM (FROM {valid("bronze_quotes")}
          QUALIFY row_number() OVER (PARTITION BY symbol, date, source_file ORDER BY price DESC, volume DESC) = 1)
    WINDOW w AS (PARTITION BY symbol, date ORDER BY source_file))"""

REVISIONS = f"""
SELECT *, lead(first_file) OVER (PARTITION BY symbol, date ORDER BY version_no) AS replaced_by
FROM (SELECT symbol, date, version_no, price, volume, min(source_file) AS first_file, count(*) AS files
      FROM (SELECT *, sum(coalesce(changed, true)::INT)
                          OVER (PARTITION BY symbol, date ORDER BY source_file)::INT AS version_no
            FROM {_DELIVERIES})
      GROUP BY ALL)
"""

CHANGE_COUNTS_PER_FILE = f"""
SELECT source_file, count(*) FILTER (changed IS NULL) AS new_quotes, count(*) FILTER (changed) AS changed_quotes,
       count(*) FILTER (NOT changed) AS repeated_quotes
FROM {_DELIVERIES} GROUP BY source_file
"""

WEEKLY_SNAPSHOTS = f"""
SELECT as_of, symbol, date, price
FROM (SELECT DISTINCT date_trunc('week', {utc_date("landed_at")})::DATE + 7 AS as_of FROM bronze_files)
JOIN {valid(LISTED_RECORDS)} ON {utc_date("landed_at")} < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, symbol
                           ORDER BY date DESC, landed_at DESC, source_file DESC, price DESC) = 1
"""

ARRIVAL_LAGS = f"""
SELECT date, count(*) AS symbols, count(*) FILTER (lag <= 0) AS same_day, median(lag)::DOUBLE AS median_lag_days,
       max(lag)::INT AS max_lag_days
FROM (SELECT symbol, date, {utc_date("min(landed_at)")} - date AS lag FROM {valid(LISTED_RECORDS)} GROUP BY symbol, date)
GROUP BY date
"""

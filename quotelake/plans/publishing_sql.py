"""DuckDB reference queries for :mod:`quotelake.plans.publishing`."""

from quotelake.plans.common_sql import (
    PENDING_RECORDS,
    RESPONSE_RECORDS,
    to_gold_measures,
    marts,
    upsert_into_silver,
    deduplicate_quotes,
)
from quotelake.plans.ingestion_sql import PENDING_CHANGES

DAILY_GOLD = """
SELECT symbol, date, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume) AS avg_volume, max(processed_at) AS last_run_at,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM silver_quotes GROUP BY symbol, date
"""

OVERWRITTEN_GOLD = f"{DAILY_GOLD} UNION ALL SELECT * FROM gold_quotes ANTI JOIN silver_quotes USING (date)"

REWRITTEN_DAYS = f"""
SELECT *
FROM (SELECT date, count(*) FILTER (change_type = 'insert') AS inserted,
             count(*) FILTER (change_type = 'update') AS updated
      FROM ({PENDING_CHANGES}) WHERE change_type <> 'same' GROUP BY date)
JOIN (SELECT date, count(*) AS gold_rows, avg(price) AS mean_price
      FROM {upsert_into_silver(deduplicate_quotes(PENDING_RECORDS))} GROUP BY date) USING (date)
"""

MONTH_SUMMARY = """
SELECT symbol, count(*) AS days, avg(avg_price) AS avg_price, max(max_price) AS max_price,
       min(min_price) AS min_price, coalesce(sum(avg_volume), 0) AS total_volume
FROM gold_quotes WHERE year = 2024 AND month = 7 GROUP BY symbol
"""

MARTS_FROM_GOLD = f"SELECT * FROM {marts('gold_quotes')}"

MARTS_FROM_RESPONSES = f"""
SELECT * FROM {marts(to_gold_measures(deduplicate_quotes(RESPONSE_RECORDS, "batch_day DESC, price DESC, volume DESC")))}
"""

REFRESHED_MARTS = f"""
WITH fresh AS {to_gold_measures(upsert_into_silver(deduplicate_quotes(PENDING_RECORDS)))}
SELECT * FROM {marts("(FROM fresh UNION ALL BY NAME FROM gold_quotes ANTI JOIN fresh USING (date))")}
"""

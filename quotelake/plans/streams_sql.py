"""DuckDB reference queries for :mod:`quotelake.plans.streams`."""

from quotelake.plans.common_sql import (
    RESPONSE_RECORDS,
    RESPONSES,
    UPLOAD_RECORDS,
    UPLOADS,
    to_gold_measures,
    marts,
    upsert_into_silver,
    valid,
    deduplicate_quotes,
)
from quotelake.plans.quality_sql import record_counts

STREAMED_BRONZE = f"SELECT * FROM {RESPONSE_RECORDS}"

HOURLY_HEALTH = f"""
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (status = 'loaded') AS loaded, count(*) FILTER (status = 'no_series') AS no_series,
       count(*) FILTER (status = 'failed') AS failed, sum(quote_count)::BIGINT AS quotes
FROM {RESPONSES} GROUP BY hour_start
"""

SILVER_WITH_UPLOADS = f"SELECT symbol, date, price, volume, source_file FROM {upsert_into_silver(deduplicate_quotes(UPLOAD_RECORDS))}"

UPLOAD_COUNTS = f"""
SELECT * EXCLUDE (elements)
FROM {UPLOADS} LEFT JOIN ({record_counts(f"(FROM {UPLOADS} WHERE readable)", UPLOAD_RECORDS)}) USING (source_file)
"""

SILVER_WITH_RECORDS = f"SELECT symbol, date, price, volume, source_file FROM {upsert_into_silver(deduplicate_quotes('bronze_quotes'))}"

DISTINCT_QUOTES = (
    f"SELECT DISTINCT symbol, date, price, volume FROM {valid('bronze_quotes')}"
)

MARTS_FROM_RECORDS = (
    f"SELECT * FROM {marts(to_gold_measures(deduplicate_quotes('bronze_quotes')))}"
)

GOLD_DAY_TOTALS = """
SELECT date, count(*) AS symbols, avg(price) AS mean_price, sum(volume)::DOUBLE AS total_volume,
       max(processed_at) AS last_processed_at
FROM silver_quotes GROUP BY date
"""

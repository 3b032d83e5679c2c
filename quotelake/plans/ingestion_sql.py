"""DuckDB reference queries for :mod:`quotelake.plans.ingestion`."""

from quotelake.plans.common_sql import (
    LISTED_RECORDS,
    PENDING_FILES,
    PENDING_RECORDS,
    RESPONSE_RECORDS,
    UPLOAD_RECORDS,
    UPLOADS,
    with_typed_fields,
    upsert_into_silver,
    utc_date,
    valid,
    deduplicate_quotes,
)
from quotelake.plans.quality_sql import UPLOAD_VALIDATION_RESULTS

EXTRACTED_RECORDS = f"SELECT * EXCLUDE (response_id) FROM {RESPONSE_RECORDS}"

SCANNED_UPLOADS = f"""
SELECT source_file, true AS readable, * EXCLUDE (source_file) FROM {UPLOAD_RECORDS}
UNION ALL BY NAME
SELECT source_file, readable FROM {UPLOADS} WHERE NOT readable
"""

ARCHIVED_RECORDS = f"""
SELECT coalesce(strftime({utc_date("landed_at")}, '%Y-%m'), 'unlisted') AS landing_month, q.*
FROM bronze_quotes q LEFT JOIN bronze_files USING (source_file)
"""

TYPED_RECORDS = f"""
SELECT source_file, symbol, date, open, high, low, price AS close, volume FROM {with_typed_fields("bronze_quotes")}
"""

CLEAN_RECORDS = f"SELECT DISTINCT source_file, symbol, date, price, volume FROM {valid('bronze_quotes')}"

INITIAL_SILVER = f"""
SELECT symbol, date, price, volume, TIMESTAMPTZ '2025-04-05 00:00:00+00' AS processed_at, source_file
FROM {deduplicate_quotes(UPLOAD_RECORDS)}
"""


def _silver_after_run(run_date: str) -> str:
    return f"""
    SELECT symbol, date, price, volume, coalesce(processed_at, TIMESTAMPTZ '{run_date} 00:00:00+00') AS processed_at
    FROM {upsert_into_silver(deduplicate_quotes(PENDING_RECORDS))}
    """


UPSERTED_SILVER = _silver_after_run("2025-04-05")

RECOVERED_SILVER = _silver_after_run("2025-04-07")

SILVER_WITH_RANGE_COLUMNS = f"""
SELECT symbol, date, open, high, low, price, volume
FROM {upsert_into_silver(deduplicate_quotes(PENDING_RECORDS, "source_file DESC, price DESC, volume DESC, open DESC, high DESC, low DESC"))}
"""

PENDING_CHANGES = f"""
SELECT symbol, date,
       CASE WHEN s.price IS NULL THEN 'insert' WHEN s.price = w.price AND s.volume = w.volume THEN 'same'
            ELSE 'update' END AS change_type,
       s.price AS old_price, w.price AS new_price, s.volume AS old_volume, w.volume AS new_volume
FROM {deduplicate_quotes(PENDING_RECORDS)} w LEFT JOIN silver_quotes s USING (symbol, date)
"""

REBUILT_SILVER = f"SELECT symbol, date, price, volume, source_file FROM {deduplicate_quotes(LISTED_RECORDS)}"

REPLAYED_SILVER = f"""
SELECT symbol, date, price, volume, source_file, {utc_date("landed_at")} AS run_day
FROM {deduplicate_quotes(LISTED_RECORDS, utc_date("landed_at") + " DESC, source_file DESC, price DESC, volume DESC")}
"""

# Excludes duration_seconds, which is measured at runtime and is nondeterministic.
AUDITED_COUNTS = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM bronze_files) AS files_listed,
           (SELECT count(*) FROM processed_files) AS ledger_entries,
           (SELECT count(*) FROM {PENDING_FILES}) AS files_new,
           (SELECT count(*) FROM {PENDING_RECORDS}) AS records_read,
           (SELECT count(DISTINCT (source_file, symbol, date, price, volume))
            FROM {valid(PENDING_RECORDS)}) AS records_valid,
           (SELECT count(*) FROM silver_quotes) AS silver_before,
           (SELECT count(*) FROM {upsert_into_silver(deduplicate_quotes(PENDING_RECORDS))}) AS silver_after)
SELECT 1 AS run_no, if(files_new = 0, 'idle', 'ok') AS status, * FROM counts
UNION ALL
SELECT 2, 'idle', files_listed, ledger_entries + files_new, 0, 0, 0, silver_after, silver_after FROM counts
"""

STRICT_RUN_OUTCOME = f"""
SELECT if(failed_file IS NULL, 'ok', 'failed') AS status, *,
       if(failed_file IS NULL, NULL, (SELECT count(*) FROM silver_quotes)) AS silver_rows,
       if(failed_file IS NULL, NULL, (SELECT count(*) FROM processed_files)) AS ledger_entries
FROM (SELECT count(*) AS files_new, min(source_file) FILTER (verdict NOT IN ('ok', 'empty')) AS failed_file,
             arg_min(verdict, source_file) FILTER (verdict NOT IN ('ok', 'empty')) AS reason
      FROM ({UPLOAD_VALIDATION_RESULTS}) verdicts ANTI JOIN processed_files USING (source_file))
"""

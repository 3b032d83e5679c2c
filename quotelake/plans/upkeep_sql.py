"""DuckDB SQL equivalents of the plans in :mod:`quotelake.plans.upkeep`."""

from quotelake.plans.common_sql import (
    LISTED_RECORDS,
    PENDING_FILES,
    RESPONSE_RECORDS,
    UPLOAD_RECORDS,
    upsert_into_silver,
    utc_date,
    deduplicate_quotes,
)

_RUN_PRECEDENCE = "run DESC, source_file DESC, price DESC, volume DESC"

_UPLOADS_BY_RUN = f"""(
    SELECT *, if(source_file >= '01-bronze/quotes_20250221' AND source_file < '01-bronze/quotes_20250324',
                 TIMESTAMPTZ '2025-04-05 00:00:00+00', TIMESTAMPTZ '2025-04-06 00:00:00+00') AS run
    FROM {UPLOAD_RECORDS} uploads ANTI JOIN processed_files USING (source_file))"""

SILVER_AFTER_TWO_RUNS = f"""
SELECT symbol, date, price, volume, coalesce(processed_at, run) AS processed_at
FROM {upsert_into_silver(deduplicate_quotes(_UPLOADS_BY_RUN, _RUN_PRECEDENCE))}
"""

_UPLOADS_AND_BATCHES = f"""(
    FROM {UPLOAD_RECORDS}
    UNION ALL BY NAME
    SELECT '01-bronze/quotes_' || batch_day || '.json' AS source_file, * FROM {RESPONSE_RECORDS})"""

SILVER_FROM_UPLOADS_AND_BATCHES = f"SELECT symbol, date, price, volume, source_file FROM {deduplicate_quotes(_UPLOADS_AND_BATCHES)}"

_IS_FAULTY = f"{utc_date('landed_at')} BETWEEN DATE '2025-03-17' AND DATE '2025-03-23'"

RETRACTED_QUOTES = f"""
SELECT symbol, date, if(kept.price IS NULL, 'removed', 'restored') AS action,
       lost.price AS old_price, lost.volume AS old_volume, lost.source_file AS old_file,
       kept.price AS new_price, kept.volume AS new_volume, kept.source_file AS new_file
FROM (FROM {deduplicate_quotes(LISTED_RECORDS)} WHERE {_IS_FAULTY}) lost
LEFT JOIN {deduplicate_quotes(f"(FROM {LISTED_RECORDS} WHERE NOT {_IS_FAULTY})")} kept USING (symbol, date)
"""

_RUNS = f"(SELECT source_file, strftime({utc_date('landed_at')}, '%Y-%m') AS run FROM {PENDING_FILES})"
_RECORDS_BY_RUN = f"(FROM bronze_quotes JOIN {_RUNS} runs USING (source_file))"
_EARLIER_RECORDS = (
    f"(FROM {_RECORDS_BY_RUN} WHERE run < (SELECT max(run) FROM {_RUNS}))"
)

LAST_TWO_SNAPSHOTS = f"""
SELECT 'current' AS state, symbol, date, price, volume FROM {upsert_into_silver(deduplicate_quotes(_RECORDS_BY_RUN, _RUN_PRECEDENCE))}
UNION ALL
SELECT 'previous', symbol, date, price, volume FROM {upsert_into_silver(deduplicate_quotes(_EARLIER_RECORDS, _RUN_PRECEDENCE))}
WHERE EXISTS (FROM {_RUNS})
"""

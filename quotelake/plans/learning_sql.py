"""DuckDB reference queries for the exactly computable parts of :mod:`quotelake.plans.learning`."""

from quotelake.plans.common_sql import RETURNS

CLIPPED_RETURN_ENTRIES = f"""
SELECT symbol, date, greatest(-10, least(10, return_pct)) AS value
FROM {RETURNS} WHERE return_pct IS NOT NULL QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
"""

NEXT_MOVES = """
SELECT symbol, date, lead(price) OVER w > price AS went_up, lead(date) OVER w AS next_date
FROM silver_quotes WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY lag(date) OVER w IS NOT NULL AND next_date IS NOT NULL
"""

HELD_OUT_MOVES = (
    f"SELECT symbol, date, went_up FROM ({NEXT_MOVES}) WHERE date >= DATE '2025-01-01'"
)

VOLUMES_TO_FORECAST = """
SELECT symbol, date, volume, lag(volume) OVER w AS previous_volume
FROM silver_quotes WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER w > 20 AND date >= DATE '2025-01-01'
"""

SYMBOL_FEATURES = f"""
SELECT symbol, ln(avg(price)) AS log_price, ln(1 + avg(volume)) AS log_volume, median(abs(return_pct)) AS typical_move
FROM {RETURNS} GROUP BY symbol HAVING count(return_pct) >= 20
"""

QUOTES_TO_SCORE = (
    "SELECT symbol, date, price, volume FROM silver_quotes WHERE price > 0"
)

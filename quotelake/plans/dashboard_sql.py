"""DuckDB reference queries for :mod:`quotelake.plans.dashboard`."""

from quotelake.plans.analysis_sql import ALIAS_GROUPS
from quotelake.plans.common_sql import (
    MARKET_DAYS,
    RETURNS,
    to_gold_measures,
    marts,
    valid,
    deduplicate_quotes,
)

PRICE_VARIATION = f"SELECT symbol, first_price, last_price, change_pct FROM {marts(to_gold_measures(deduplicate_quotes('bronze_quotes')))}"

RANKINGS = f"""
SELECT symbol, avg_price, avg_volume AS total_volume,
       row_number() OVER (ORDER BY round(avg_price, 6) DESC NULLS LAST, symbol) AS price_rank,
       row_number() OVER (ORDER BY avg_volume DESC, symbol) AS volume_rank
FROM {marts("gold_quotes")}
"""

TOP_AND_BOTTOM_PERFORMERS = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * change_pct, symbol)::INT AS place,
       symbol, first_price, last_price, change_pct
FROM {marts("gold_quotes")}, (VALUES ('top', -1), ('bottom', 1)) sides(side, sign)
WHERE change_pct IS NOT NULL QUALIFY place <= 5
"""

MARTS_PER_SECURITY = f"""
WITH merged AS (
    SELECT group_symbol AS symbol, date, price, volume
    FROM silver_quotes JOIN ({ALIAS_GROUPS}) USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY group_symbol, date ORDER BY processed_at DESC, price DESC, volume DESC) = 1)
SELECT * FROM (SELECT symbol, count(*) AS days FROM merged GROUP BY symbol)
JOIN {marts(to_gold_measures("merged"))} USING (symbol)
"""

AVERAGE_CHANGE = f"SELECT count(change_pct) AS symbols, avg(change_pct) AS avg_change_pct FROM {marts('gold_quotes')}"

MONTHLY_TOP_AND_BOTTOM_PERFORMERS = """
SELECT month_start, side,
       row_number() OVER (PARTITION BY month_start, side ORDER BY sign * change_pct, symbol)::INT AS place,
       symbol, change_pct
FROM (SELECT date_trunc('month', date)::DATE AS month_start, symbol,
             100 * (arg_max(price, date) - arg_min(price, date)) / arg_min(price, date) AS change_pct
      FROM silver_quotes WHERE price > 0 GROUP BY ALL HAVING count(*) >= 2),
     (VALUES ('top', -1), ('bottom', 1)) sides(side, sign)
QUALIFY place <= 5
"""

TRAILING_CHANGES = """
SELECT symbol, last_date, last_price,
       100 * (last_price - week_ago) / week_ago AS change_7d_pct,
       100 * (last_price - month_ago) / month_ago AS change_30d_pct,
       100 * (last_price - quarter_ago) / quarter_ago AS change_90d_pct,
       100 * (last_price - year_end) / year_end AS change_ytd_pct
FROM (SELECT symbol, last_date, arg_max(price, date) AS last_price,
             arg_max(price, date) FILTER (date <= last_date - 7) AS week_ago,
             arg_max(price, date) FILTER (date <= last_date - 30) AS month_ago,
             arg_max(price, date) FILTER (date <= last_date - 90) AS quarter_ago,
             arg_max(price, date) FILTER (year(date) < year(last_date)) AS year_end
      FROM (SELECT *, max(date) OVER (PARTITION BY symbol) AS last_date FROM silver_quotes WHERE price > 0)
      GROUP BY symbol, last_date)
"""

EQUAL_WEIGHT_INDEX = f"""
SELECT *, 100 * product(1 + mean_return_pct / 100) OVER (ORDER BY date) AS index_level
FROM (SELECT date, count(*) AS symbols, count(*) FILTER (return_pct > 0) AS advancers,
             count(*) FILTER (return_pct < 0) AS decliners, avg(return_pct) AS mean_return_pct
      FROM {RETURNS} WHERE return_pct IS NOT NULL GROUP BY date)
"""

MONTHLY_TURNOVER = """
SELECT *, turnover / nullif(total_volume, 0) AS weighted_price,
       100 * turnover / nullif(sum(turnover) OVER (PARTITION BY month_start), 0) AS share_pct
FROM (SELECT symbol, date_trunc('month', date)::DATE AS month_start, sum(volume)::BIGINT AS total_volume,
             sum(price * volume) AS turnover
      FROM silver_quotes GROUP BY ALL)
"""

PERIOD_BARS = f"""
WITH daily AS (
    FROM (SELECT * REPLACE (if(open > 0, open, NULL) AS open, if(high > 0, high, NULL) AS high,
                            if(low > 0, low, NULL) AS low)
          FROM {valid("bronze_quotes")})
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY source_file DESC, price DESC, volume DESC,
                               open DESC, high DESC, low DESC) = 1)
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(price, date) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS days
FROM daily, (VALUES ('week'), ('month')) periods(period) GROUP BY 1, 2, 3
"""

FILLED_PANEL = f"""
SELECT grid.symbol, grid.date, q.date AS quote_date, price, if(q.date < grid.date, 0, volume) AS volume,
       q.date < grid.date AS filled
FROM (SELECT symbol, date
      FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM silver_quotes GROUP BY symbol)
      JOIN {MARKET_DAYS} ON date BETWEEN first_date AND last_date) grid
ASOF JOIN silver_quotes q ON grid.symbol = q.symbol AND grid.date >= q.date
"""

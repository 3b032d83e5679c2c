"""DuckDB reference SQL for :mod:`quotelake.plans.analysis`. Approximate queries have exact references."""

from quotelake.plans.common_sql import RETURNS

RUNNING_CHANGES = f"""
SELECT symbol, date, price, lag(date) OVER w AS previous_date, return_pct,
       100 * (price - first(price) OVER w) / first(price) OVER w AS change_pct
FROM {RETURNS} WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

MOVING_STATISTICS = f"""
SELECT symbol, date,
       if(count(*) OVER short = 20, avg(price) OVER short, NULL) AS avg_20,
       if(count(*) OVER long = 50, avg(price) OVER long, NULL) AS avg_50,
       if(count(*) OVER short = 20, max(price) OVER short, NULL) AS high_20,
       if(count(*) OVER short = 20, min(price) OVER short, NULL) AS low_20,
       if(count(return_pct) OVER short = 20, stddev_samp(return_pct) OVER short, NULL) AS volatility_20
FROM {RETURNS}
WINDOW short AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
"""

EXPONENTIAL_AVERAGES = """
SELECT symbol, date,
       list_reduce(prices, lambda average, price: 2 / 13 * price + 11 / 13 * average) AS ema_12,
       list_reduce(prices, lambda average, price: 2 / 27 * price + 25 / 27 * average) AS ema_26
FROM (SELECT symbol, date, list(price) OVER (PARTITION BY symbol ORDER BY date) AS prices FROM silver_quotes)
"""

MAX_DRAWDOWNS = """
WITH troughs AS (
    SELECT symbol, date, peak, 100 * (peak - price) / peak AS drawdown_pct
    FROM (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM silver_quotes WHERE price > 0)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct DESC, date) = 1)
SELECT symbol, drawdown_pct, min(q.date) FILTER (drawdown_pct > 0 AND price = peak) AS peak_date,
       min(t.date) FILTER (drawdown_pct > 0) AS trough_date,
       min(q.date) FILTER (drawdown_pct > 0 AND price >= peak AND q.date > t.date) AS recovery_date
FROM troughs t JOIN silver_quotes q USING (symbol) GROUP BY symbol, drawdown_pct
"""

GROWTH_TRENDS = """
SELECT symbol, count(*) AS days, if(min(price) = max(price), 0, regr_slope(y, x)) AS slope,
       if(min(price) = max(price), NULL, regr_r2(y, x)) AS r_squared,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS trend_price
FROM (SELECT *, ln(price) AS y, date - min(date) OVER (PARTITION BY symbol) AS x FROM silver_quotes WHERE price > 0)
GROUP BY symbol HAVING count(*) >= 10
"""

UNUSUAL_VOLUMES = """
SELECT symbol, date, volume, median(volume::DOUBLE) OVER w AS usual_volume, volume / usual_volume AS ratio
FROM silver_quotes WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND volume > 3 * usual_volume
"""

CLIPPED_RETURNS = f"""
WITH RECURSIVE passes AS (
    SELECT symbol, count(*) AS days, 0 AS pass_no, list(return_pct) AS remaining
    FROM {RETURNS} WHERE return_pct IS NOT NULL GROUP BY symbol HAVING count(*) >= 20
    UNION ALL
    SELECT symbol, days, pass_no + 1, inliers
    FROM (SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= 3 * sd) AS inliers
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS sd FROM passes))
    WHERE len(inliers) < len(remaining))
SELECT symbol, days, len(remaining) AS kept, pass_no AS rounds, list_avg(remaining) AS mean_return_pct,
       list_stddev_samp(remaining) AS volatility
FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY symbol)
"""

SORTED_DAILY_RETURNS = f"""
SELECT date, list(return_pct ORDER BY return_pct) AS returns FROM {RETURNS} WHERE return_pct IS NOT NULL GROUP BY date
"""

BETAS = f"""
SELECT symbol, count(*) AS days,
       if(min(market) < max(market), regr_slope(return_pct, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(return_pct, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(return_pct) < max(return_pct),
          corr(return_pct, market), NULL) AS correlation
FROM (SELECT *, avg(return_pct) OVER (PARTITION BY date) AS market FROM {RETURNS} WHERE return_pct IS NOT NULL)
GROUP BY symbol HAVING count(*) >= 20
"""

MOST_TRADED_CORRELATIONS = f"""
WITH chosen AS (
    SELECT symbol FROM silver_quotes WHERE price > 0 GROUP BY symbol ORDER BY sum(volume) DESC, symbol LIMIT 200
), moves AS (
    SELECT symbol, date, return_pct AS r FROM {RETURNS} JOIN chosen USING (symbol) WHERE return_pct IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM moves a JOIN moves b ON a.date = b.date AND a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 20
"""

EXACT_SIMILAR_PAIRS = f"""
WITH moves AS (
    SELECT symbol, date, r, sqrt(sum(r * r) OVER (PARTITION BY symbol)) AS norm
    FROM (SELECT *, greatest(-10, least(10, return_pct)) AS r FROM {RETURNS} WHERE return_pct IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 60 AND norm > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.r * b.r / (a.norm * b.norm)) AS similarity
FROM moves a JOIN moves b ON a.date = b.date AND a.symbol < b.symbol GROUP BY 1, 2 HAVING similarity >= 0.9
"""

ALIAS_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.symbol AS one, b.symbol AS other
    FROM silver_quotes a JOIN silver_quotes b USING (date, price, volume)
    WHERE volume > 0 AND a.symbol <> b.symbol GROUP BY ALL HAVING count(*) >= 5
), reached AS (
    SELECT DISTINCT symbol, symbol AS peer FROM silver_quotes
    UNION
    SELECT symbol, other FROM reached JOIN links ON peer = one)
SELECT symbol, min(peer) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""

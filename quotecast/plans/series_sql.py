"""DuckDB SQL stating what the series jobs return."""

from quotecast.plans.bars_sql import FEATURE_ROWS

# Every calendar day from each pair's first to last feature date, close NULL on gaps.
CALENDAR = FEATURE_ROWS + """,
spans AS (SELECT pair, min(date) AS lo, max(date) AS hi FROM features GROUP BY pair),
days AS (SELECT pair, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
calendar AS (
  SELECT d.pair, d.date, f.close FROM days d LEFT JOIN features f ON f.pair = d.pair AND f.date = d.date
)"""

DAILY_CALENDAR_SQL = "WITH " + CALENDAR + """
SELECT pair, date, close FROM calendar"""

TRAINING_WINDOW_SQL = "WITH " + CALENDAR + """
SELECT pair, date, close FROM (
  SELECT *, year(max(date) OVER (PARTITION BY pair)) AS last_year FROM calendar)
WHERE year(date) > last_year - 5"""

CALENDAR_RETURNS = CALENDAR + """,
calendar_returns AS (
  SELECT pair, date, ln(close) - ln(prev) AS log_return FROM (
    SELECT *, lag(close) OVER (PARTITION BY pair ORDER BY date) AS prev FROM calendar)
  WHERE close IS NOT NULL AND prev IS NOT NULL
)"""

CALENDAR_LOG_RETURNS_SQL = "WITH " + CALENDAR_RETURNS + """
SELECT pair, date, log_return FROM calendar_returns"""

NAIVE_ONE_STEP_SQL = "WITH " + CALENDAR + """,
slice AS (
  SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY pair) AS last_date FROM calendar)
  WHERE date > last_date - 180
)
SELECT pair, date, actual, predicted FROM (
  SELECT pair, date, close AS actual, lag(close) OVER (PARTITION BY pair ORDER BY date) AS predicted FROM slice)
WHERE actual IS NOT NULL AND predicted IS NOT NULL"""

LAST_OBSERVATION_SQL = "WITH " + FEATURE_ROWS + """
SELECT pair, max(date) AS last_date, arg_max(close, date) AS last_close FROM features GROUP BY pair"""

"""DuckDB SQL stating what the intraday jobs return."""

CLEAN_INTRADAY = r"""
normalised AS (
  SELECT * REPLACE (regexp_replace(timestamp, '^(\d{4}-\d{2}-\d{2})T', '\1 ') AS timestamp) FROM intraday_bars
),
parsed AS (
  SELECT * FROM normalised
  WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, timestamp
      ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST) AS rn
    FROM parsed)
  WHERE rn = 1
),
clean AS (
  SELECT symbol, interval, timestamp, open, high, low, close, volume FROM best
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
)"""

INTRADAY_CLEAN_BARS_SQL = "WITH " + CLEAN_INTRADAY + """
SELECT * FROM clean"""

INTRADAY_TO_DAILY_BARS_SQL = "WITH " + CLEAN_INTRADAY + """
SELECT symbol, interval, CAST(left(timestamp, 10) AS DATE) AS date, arg_min(open, timestamp) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close, sum(volume) AS volume,
       count(*) AS bars
FROM clean GROUP BY ALL"""

REALIZED_VOLATILITY_SQL = "WITH " + CLEAN_INTRADAY + """,
rets AS (
  SELECT symbol, interval, CAST(left(timestamp, 10) AS DATE) AS date,
         ln(close / lag(close) OVER (PARTITION BY symbol, interval, left(timestamp, 10) ORDER BY timestamp)) AS r
  FROM clean
)
SELECT symbol, interval, date, count(r) AS n_returns,
       CASE WHEN count(r) > 0 THEN sum(r * r) END AS realized_variance,
       CASE WHEN count(r) > 0 THEN sqrt(sum(r * r)) END AS realized_vol
FROM rets GROUP BY ALL"""

INTRADAY_FEATURES_SQL = "WITH " + CLEAN_INTRADAY + r""",
stepped AS (
  SELECT *, lag(close) OVER w AS prev_close, ln(close / lag(close) OVER w) AS log_return,
         date_diff('second', CAST(lag(timestamp) OVER w AS TIMESTAMP), CAST(timestamp AS TIMESTAMP)) AS gap_seconds,
         high - low AS "range", close - open AS body
  FROM clean WINDOW w AS (PARTITION BY symbol, interval ORDER BY timestamp)
),
labelled AS (SELECT *, lead(log_return) OVER (PARTITION BY symbol, interval ORDER BY timestamp) AS target_return FROM stepped)
SELECT * FROM labelled WHERE log_return IS NOT NULL AND target_return IS NOT NULL"""

"""DuckDB SQL stating what the bar jobs return, over the tables registered as views.

Each constant is a complete query, used to check the Spark jobs on the same
tables. Shared steps are spelled out as common table expressions.
"""

# Snapshot rows with the bar date parsed when written exactly YYYY-MM-DD.
DATED_ROWS = r"""
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS bar_date
  FROM fx_daily_snapshots
)"""

# Newest copy per pair and date, then the validity rule.
CLEAN_BARS = DATED_ROWS + r""",
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pair, bar_date
      ORDER BY ingest_date DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM dated WHERE bar_date IS NOT NULL)
  WHERE rn = 1
),
clean AS (
  SELECT * FROM newest
  WHERE open > 0 AND high >= low AND close > 0
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
)"""

FEATURE_ROWS = CLEAN_BARS + r""",
stepped AS (
  SELECT pair, bar_date AS date, open, high, low, close, from_symbol, to_symbol, ingest_date,
         lag(close) OVER w AS prev_close,
         ln(close / lag(close) OVER w) AS log_return,
         CAST(bar_date - lag(bar_date) OVER w AS INTEGER) AS gap_days,
         high - low AS "range", close - open AS body
  FROM clean WINDOW w AS (PARTITION BY pair ORDER BY bar_date)
),
labelled AS (
  SELECT *, lead(log_return) OVER (PARTITION BY pair ORDER BY date) AS target_return_1d FROM stepped
),
features AS (
  SELECT * FROM labelled WHERE log_return IS NOT NULL AND target_return_1d IS NOT NULL
)"""

CAST_BAR_DATES_SQL = "WITH " + DATED_ROWS + """
SELECT pair, ingest_date, date, bar_date, open, high, low, close FROM dated"""

NEWEST_BARS_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, bar_date AS date, ingest_date, open, high, low, close FROM newest"""

CLEAN_BARS_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, bar_date AS date, ingest_date, open, high, low, close FROM clean"""

DAILY_FEATURES_SQL = "WITH " + FEATURE_ROWS + """
SELECT * FROM features"""

FEATURES_AS_OF_SQL = DAILY_FEATURES_SQL.replace(
    "FROM fx_daily_snapshots", "FROM fx_daily_snapshots WHERE ingest_date <= '2024-11-15'").replace(
    "SELECT * FROM features", "SELECT * EXCLUDE (from_symbol, to_symbol) FROM features")

BAR_QUALITY_SQL = "WITH " + DATED_ROWS + r""",
groups AS (
  SELECT pair, ingest_date, date, open, high, low, close, from_symbol, to_symbol, market, frequency,
         any_value(bar_date) AS bar_date, count(*) AS n
  FROM dated GROUP BY ALL
)
SELECT pair, ingest_date,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN bar_date IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_dates,
       CAST(sum(CASE WHEN bar_date IS NOT NULL AND isodow(bar_date) >= 6 THEN n ELSE 0 END) AS BIGINT)
         AS weekend_dates,
       CAST(sum(CASE WHEN coalesce(open > 0 AND high >= low AND close > 0
                  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)), false)
                THEN 0 ELSE n END) AS BIGINT) AS invalid_prices,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM groups GROUP BY pair, ingest_date"""

SNAPSHOT_REVISIONS_SQL = "WITH " + DATED_ROWS + r""",
rows AS (
  SELECT DISTINCT pair, ingest_date, bar_date AS date, close FROM dated
  WHERE bar_date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
),
per_bar AS (
  SELECT pair, date, count(DISTINCT ingest_date) AS snapshots, count(DISTINCT close) AS distinct_closes,
         min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
  FROM rows GROUP BY pair, date
)
SELECT p.pair, p.date, p.snapshots, p.distinct_closes, p.first_ingest_date,
       (SELECT max(close) FROM rows r WHERE r.pair = p.pair AND r.date = p.date
          AND r.ingest_date = p.first_ingest_date) AS first_close,
       p.last_ingest_date,
       (SELECT max(close) FROM rows r WHERE r.pair = p.pair AND r.date = p.date
          AND r.ingest_date = p.last_ingest_date) AS last_close
FROM per_bar p WHERE p.distinct_closes >= 2"""

LATE_ARRIVING_BARS_SQL = "WITH " + DATED_ROWS + r""",
snaps AS (SELECT DISTINCT pair, ingest_date FROM fx_daily_snapshots),
bars AS (
  SELECT pair, bar_date AS date, min(ingest_date) AS first_seen FROM dated
  WHERE bar_date IS NOT NULL GROUP BY pair, bar_date
),
expected AS (
  SELECT b.pair, b.date, b.first_seen, s.ingest_date FROM bars b
  JOIN snaps s ON s.pair = b.pair AND CAST(s.ingest_date AS DATE) > b.date
),
held AS (SELECT DISTINCT pair, bar_date AS date, ingest_date FROM dated WHERE bar_date IS NOT NULL)
SELECT e.pair, e.date, any_value(e.first_seen) AS first_seen, count(*) AS expected,
       count(*) - count(h.ingest_date) AS missed
FROM expected e LEFT JOIN held h ON h.pair = e.pair AND h.date = e.date AND h.ingest_date = e.ingest_date
GROUP BY e.pair, e.date HAVING count(*) - count(h.ingest_date) > 0"""

SNAPSHOT_INVENTORY_SQL = "WITH " + DATED_ROWS + """
SELECT pair, ingest_date, min(from_symbol) AS from_symbol, min(to_symbol) AS to_symbol,
       count(*) AS rows, count(DISTINCT bar_date) AS valid_dates,
       min(bar_date) AS first_date, max(bar_date) AS last_date
FROM dated GROUP BY pair, ingest_date"""

INGEST_ROW_COUNTS_SQL = "WITH " + FEATURE_ROWS + """,
raw AS (SELECT pair, count(*) AS raw_rows, count(DISTINCT ingest_date) AS snapshots
        FROM fx_daily_snapshots GROUP BY pair),
kept AS (SELECT pair, count(*) AS clean_bars FROM clean GROUP BY pair),
feats AS (SELECT pair, count(*) AS feature_rows FROM features GROUP BY pair)
SELECT raw.pair, raw.raw_rows, raw.snapshots,
       coalesce(kept.clean_bars, 0) AS clean_bars, coalesce(feats.feature_rows, 0) AS feature_rows
FROM raw LEFT JOIN kept USING (pair) LEFT JOIN feats USING (pair)"""

SERIES_SUMMARY_SQL = "WITH " + CLEAN_BARS + """,
rets AS (
  SELECT pair, bar_date, ln(close / lag(close) OVER (PARTITION BY pair ORDER BY bar_date)) AS r FROM clean
)
SELECT pair, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bars,
       count(r) AS returns, avg(r) AS mean_return, stddev_samp(r) AS stddev_return
FROM rets GROUP BY pair"""

MISSING_WEEKDAYS_SQL = "WITH " + CLEAN_BARS + """,
spans AS (SELECT pair, min(bar_date) AS lo, max(bar_date) AS hi FROM clean GROUP BY pair),
days AS (
  SELECT pair, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans WHERE hi - lo > 1
)
SELECT d.pair, d.date FROM days d
WHERE isodow(d.date) <= 5
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.pair = d.pair AND c.bar_date = d.date)"""


def refreshed_features_sql(new_snapshots: str) -> str:
    """Features of the stored snapshots after those of a query have replaced theirs, whole pair-days at a time."""
    return f"""
WITH new_rows AS MATERIALIZED ({new_snapshots}),
given AS MATERIALIZED (SELECT * FROM fx_daily_snapshots),
laid AS (
  SELECT pair, ingest_date, date, open, high, low, close, from_symbol, to_symbol FROM given
  WHERE (pair, ingest_date) NOT IN (SELECT (pair, ingest_date) FROM new_rows)
  UNION ALL SELECT pair, ingest_date, date, open, high, low, close, from_symbol, to_symbol FROM new_rows
){DAILY_FEATURES_SQL.replace("WITH ", ", ", 1).replace("FROM fx_daily_snapshots", "FROM laid")}"""

"""DuckDB SQL stating what the scoring, selection, forecast and report jobs return.

The run time of a job defaults to the last second of the newest snapshot's UTC
day; ``RUN_TS`` computes the same instant here.
"""

from quotecast.plans.bars_sql import CLEAN_BARS
from quotecast.plans.history_sql import ACTIVE_SELECTION, CURRENT_FORECASTS, LATEST_BACKTESTS, LATEST_MODELS
from quotecast.plans.series_sql import CALENDAR, CALENDAR_RETURNS

RUN_TS = """
run AS (
  SELECT timezone('UTC', CAST(max(ingest_date) AS DATE) + INTERVAL 86399 SECOND) AS run_ts
  FROM fx_daily_snapshots
)"""

ARMA_TEST_ROWS = CALENDAR_RETURNS + "," + LATEST_MODELS + """,
models AS (SELECT * FROM latest_models WHERE phi IS NOT NULL AND next_mean IS NOT NULL),
latest_returns AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY date DESC) AS rn FROM calendar_returns
),
tail AS (
  SELECT pair, date, log_return, CAST(row_number() OVER (PARTITION BY pair ORDER BY date) AS BIGINT) AS step
  FROM latest_returns WHERE rn <= 180
),
test_rows AS (
  SELECT t.pair, t.step, t.date, t.log_return AS actual, m.next_mean * pow(m.phi, t.step - 1) AS predicted
  FROM tail t JOIN models m ON m.pair = t.pair
  WHERE isfinite(t.log_return) AND isfinite(m.next_mean * pow(m.phi, t.step - 1))
)"""

ARMA_BACKTEST_ROWS_SQL = "WITH " + ARMA_TEST_ROWS + """
SELECT * FROM test_rows"""

BACKTEST_ARMA_SQL = "WITH " + ARMA_TEST_ROWS + """
SELECT 'SARIMA' AS model, m.pair, m.version AS model_version, 180 AS backtest_days,
       count(r.pair) AS observations, avg(abs(r.actual - r.predicted)) AS mae,
       sqrt(avg((r.actual - r.predicted) ^ 2)) AS rmse, avg(abs(r.actual - r.predicted)) AS mape
FROM models m LEFT JOIN test_rows r ON r.pair = m.pair
GROUP BY m.pair, m.version"""

NAIVE_PAIRS = CALENDAR + """,
slice AS (
  SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY pair) AS last_date FROM calendar)
  WHERE date > last_date - 180
),
naive AS (
  SELECT * FROM (
    SELECT pair, date, close AS actual, lag(close) OVER (PARTITION BY pair ORDER BY date) AS predicted FROM slice)
  WHERE actual IS NOT NULL AND predicted IS NOT NULL
)"""

BACKTEST_NAIVE_SQL = "WITH " + NAIVE_PAIRS + """
SELECT 'NAIVE' AS model, p.pair, CAST(NULL AS INTEGER) AS model_version, 180 AS backtest_days,
       count(n.pair) AS observations, avg(abs(n.actual - n.predicted)) AS mae,
       sqrt(avg((n.actual - n.predicted) ^ 2)) AS rmse, avg(abs((n.actual - n.predicted) / n.actual)) AS mape
FROM (SELECT DISTINCT pair FROM features) p LEFT JOIN naive n ON n.pair = p.pair
GROUP BY p.pair"""

COMMON_SCALE_STEPS = """
newest_returns AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY date DESC) AS rn FROM calendar_returns
),
common AS (
  SELECT 'NAIVE' AS model, p.pair, count(r.pair) AS observations, avg(abs(r.log_return)) AS mae,
         sqrt(avg(r.log_return ^ 2)) AS rmse
  FROM (SELECT DISTINCT pair FROM features) p
  LEFT JOIN (SELECT * FROM newest_returns WHERE rn <= 180) r ON r.pair = p.pair
  GROUP BY p.pair
)"""

COMMON_SCALE_BACKTEST_SQL = "WITH " + CALENDAR_RETURNS + "," + COMMON_SCALE_STEPS + """
SELECT * FROM common"""

SELECT_MODELS_COMMON_SCALE_SQL = "WITH " + ARMA_TEST_ROWS + "," + COMMON_SCALE_STEPS + """,
arma AS (
  SELECT m.pair, avg(abs(r.actual - r.predicted)) AS mae FROM models m
  LEFT JOIN test_rows r ON r.pair = m.pair GROUP BY m.pair
)
SELECT c.pair, CASE WHEN a.mae < c.mae THEN 'SARIMA' ELSE 'NAIVE' END AS selected_model,
       c.mae AS naive_mae, a.mae AS sarima_mae
FROM common c JOIN arma a ON a.pair = c.pair
WHERE c.mae IS NOT NULL AND a.mae IS NOT NULL"""

SELECT_MODELS_SQL = "WITH " + LATEST_BACKTESTS + "," + RUN_TS + """,
scores AS (
  SELECT pair, model, mae, CASE model WHEN 'NAIVE' THEN 1 ELSE 2 END AS priority FROM latest_backtests
  WHERE model IN ('NAIVE', 'SARIMA') AND mae IS NOT NULL AND NOT isnan(mae)
),
best AS (
  SELECT pair, arg_min(model, (mae, priority)) AS selected_model, min(mae) AS metric_value FROM scores
  GROUP BY pair HAVING count(DISTINCT model) = 2
)
SELECT pair, selected_model, 'mae' AS metric, metric_value,
       'models/' || lower(selected_model) || '/' || pair || '/latest' AS model_path, run.run_ts AS selected_at
FROM best, run"""

LAST_OBS = CALENDAR + """,
last_obs AS (SELECT pair, max(date) AS last_date, arg_max(close, date) AS last_close FROM features GROUP BY pair)"""

FORECAST_NAIVE_SQL = "WITH " + LAST_OBS + "," + RUN_TS + """
SELECT 'NAIVE' AS model, l.pair, CAST(timezone('UTC', run.run_ts) AS DATE) AS run_date, run.run_ts AS run_timestamp,
       CAST(s.step AS BIGINT) AS step, l.last_close AS mean, l.last_close AS lower, l.last_close AS upper
FROM last_obs l, run, range(1, 11) s(step)"""

FORECAST_ARMA_SQL = "WITH " + LAST_OBS + "," + RUN_TS + "," + LATEST_MODELS + """,
steps AS (
  SELECT pair, CAST(h AS BIGINT) AS step, next_mean * pow(phi, h - 1) AS m,
         sqrt(sigma2 * (1 + pow(phi + theta, 2) * (1 - pow(phi, 2 * (h - 1))) / (1 - phi * phi)
                        + pow(phi, 2 * (h - 1)) * (next_var_ratio - 1))) AS se
  FROM latest_models, range(1, 15) t(h)
  WHERE phi IS NOT NULL AND theta IS NOT NULL AND sigma2 IS NOT NULL AND next_mean IS NOT NULL
    AND next_var_ratio IS NOT NULL
),
summed AS (
  SELECT pair, step,
         sum(m) OVER w AS sm, sum(m - 1.2815515655446 * se) OVER w AS sl, sum(m + 1.2815515655446 * se) OVER w AS su
  FROM steps WINDOW w AS (PARTITION BY pair ORDER BY step)
)
SELECT 'SARIMA' AS model, s.pair, CAST(timezone('UTC', run.run_ts) AS DATE) AS run_date, run.run_ts AS run_timestamp,
       s.step, l.last_close * exp(s.sm) AS mean, l.last_close * exp(s.sl) AS lower, l.last_close * exp(s.su) AS upper
FROM summed s JOIN last_obs l ON l.pair = s.pair, run"""

BUILD_FORECAST_REPORT_SQL = "WITH " + CALENDAR + "," + ACTIVE_SELECTION + "," + CURRENT_FORECASTS + """,
fetched AS (
  SELECT c.pair, c.model, c.step, c.mean, c.lower, c.upper, a.selected_model
  FROM current_forecasts c JOIN active a
    ON a.pair = c.pair AND c.run_date = CAST(timezone('UTC', a.selected_at) AS DATE)
),
last_cal AS (SELECT pair, max(date) AS last_date FROM calendar GROUP BY pair),
winners AS (SELECT DISTINCT pair, selected_model AS winner FROM fetched)
SELECT c.pair, c.date, 'ACTUAL' AS kind, c.close AS value, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper, w.winner
FROM calendar c JOIN last_cal l ON l.pair = c.pair JOIN winners w ON w.pair = c.pair
WHERE c.date > l.last_date - 120
UNION ALL
SELECT f.pair, CAST(l.last_date + CAST(f.step AS INTEGER) AS DATE) AS date, f.model AS kind, f.mean AS value,
       f.lower, f.upper, f.selected_model AS winner
FROM fetched f JOIN last_cal l ON l.pair = f.pair"""

REALIZED = CLEAN_BARS + "," + CURRENT_FORECASTS + """,
runs AS (SELECT DISTINCT pair, run_date FROM current_forecasts),
origins AS (
  SELECT r.pair, r.run_date,
         (SELECT bar_date FROM clean c WHERE c.pair = r.pair AND c.bar_date < r.run_date
          ORDER BY bar_date DESC LIMIT 1 OFFSET 1) AS origin
  FROM runs r
),
realized AS (
  SELECT f.model, f.pair, f.run_date, f.step, CAST(o.origin + CAST(f.step AS INTEGER) AS DATE) AS target_date,
         f.mean AS predicted, c.close AS actual, abs(c.close - f.mean) AS abs_error,
         CASE WHEN isnan(f.lower) OR isnan(f.upper) THEN NULL
              ELSE f.lower <= c.close AND c.close <= f.upper END AS inside
  FROM current_forecasts f
  JOIN origins o ON o.pair = f.pair AND o.run_date = f.run_date
  JOIN clean c ON c.pair = f.pair AND c.bar_date = o.origin + CAST(f.step AS INTEGER)
  WHERE o.origin IS NOT NULL
)"""

FORECAST_ACCURACY_REALIZED_SQL = "WITH " + REALIZED + """
SELECT * FROM realized"""

INTERVAL_COVERAGE_SQL = "WITH " + REALIZED + """
SELECT model, step, count(*) AS scored, count(*) FILTER (WHERE inside) AS inside,
       CASE WHEN count(inside) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE inside) AS DOUBLE) / count(inside) END AS coverage,
       avg(abs_error) AS mae, avg(abs_error / actual) AS mean_relative_error
FROM realized GROUP BY model, step"""

"""DuckDB SQL stating what the history jobs return."""

from quotecast.plans.bars_sql import FEATURE_ROWS

LATEST_MODELS = """
latest_models AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY version DESC, trained_at DESC) AS rn
    FROM model_versions WHERE status = 'ok')
  WHERE rn = 1
)"""

LATEST_MODELS_SQL = "WITH " + LATEST_MODELS + """
SELECT pair, model, version, seasonal_order, trained_at, n_obs, phi, theta, sigma2, loglik,
       next_mean, next_var_ratio
FROM latest_models"""

NEXT_MODEL_VERSION_SQL = "WITH " + FEATURE_ROWS + """,
pairs AS (SELECT pair FROM features UNION SELECT pair FROM model_versions)
SELECT p.pair, CAST(max(m.version) AS INTEGER) AS last_version,
       CAST(coalesce(max(m.version), 0) + 1 AS INTEGER) AS next_version
FROM pairs p LEFT JOIN model_versions m USING (pair) GROUP BY p.pair"""

VERSION_CONFLICTS_SQL = """
WITH per_pair AS (
  SELECT pair, count(*) AS rows, max(version) AS max_version,
         count(*) FILTER (WHERE status <> 'ok') AS failed
  FROM model_versions GROUP BY pair
),
expected AS (
  SELECT pair, unnest(generate_series(1, max_version)) AS version FROM per_pair WHERE max_version >= 1
),
missing AS (
  SELECT e.pair, count(*) AS n FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM model_versions m WHERE m.pair = e.pair AND m.version = e.version)
  GROUP BY e.pair
),
repeated AS (
  SELECT pair, count(*) AS n FROM (
    SELECT pair, version FROM model_versions GROUP BY pair, version HAVING count(*) > 1)
  GROUP BY pair
)
SELECT p.pair, p.rows, p.max_version, coalesce(missing.n, 0) AS missing_versions,
       coalesce(repeated.n, 0) AS repeated_versions, p.failed
FROM per_pair p LEFT JOIN missing USING (pair) LEFT JOIN repeated USING (pair)"""

MODEL_PARAMETER_DRIFT_SQL = """
SELECT pair, version, trained_at, prev_version, phi_change, theta_change, sigma2_ratio FROM (
  SELECT pair, version, trained_at,
         lag(version) OVER w AS prev_version,
         phi - lag(phi) OVER w AS phi_change,
         theta - lag(theta) OVER w AS theta_change,
         sigma2 / lag(sigma2) OVER w AS sigma2_ratio,
         row_number() OVER w AS pos
  FROM model_versions WHERE status = 'ok'
  WINDOW w AS (PARTITION BY pair ORDER BY version, trained_at))
WHERE pos > 1"""

FORECAST_RETURNS_SQL = "WITH " + LATEST_MODELS + """,
steps AS (
  SELECT pair, version, CAST(h AS BIGINT) AS step, phi, theta, sigma2, next_mean, next_var_ratio
  FROM latest_models, range(1, 15) t(h)
  WHERE phi IS NOT NULL AND theta IS NOT NULL AND sigma2 IS NOT NULL AND next_mean IS NOT NULL
    AND next_var_ratio IS NOT NULL
),
moments AS (
  SELECT pair, version, step, next_mean * pow(phi, step - 1) AS mean,
         sqrt(sigma2 * (1 + pow(phi + theta, 2) * (1 - pow(phi, 2 * (step - 1))) / (1 - phi * phi)
                        + pow(phi, 2 * (step - 1)) * (next_var_ratio - 1))) AS std_error
  FROM steps
)
SELECT pair, version, step, mean, std_error, mean - 1.2815515655446 * std_error AS lower,
       mean + 1.2815515655446 * std_error AS upper
FROM moments"""

LATEST_BACKTESTS = """
latest_backtests AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT pair, model, model_version, backtest_days, metrics.mae AS mae, metrics.rmse AS rmse,
           metrics.mape AS mape, metrics.observations AS observations, run_timestamp,
           row_number() OVER (PARTITION BY pair, model ORDER BY run_timestamp DESC, metrics.mae ASC NULLS LAST,
             metrics.rmse ASC NULLS LAST, metrics.mape ASC NULLS LAST, metrics.observations DESC NULLS LAST,
             model_version DESC NULLS LAST, backtest_days DESC NULLS LAST) AS rn
    FROM backtests)
  WHERE rn = 1
)"""

LATEST_BACKTESTS_SQL = "WITH " + LATEST_BACKTESTS + """
SELECT * FROM latest_backtests"""

MISSING_CANDIDATES_SQL = "WITH " + LATEST_BACKTESTS + """,
required AS (
  SELECT DISTINCT pair, m.model FROM fx_daily_snapshots, (VALUES ('NAIVE'), ('SARIMA')) m(model)
)
SELECT r.pair, r.model,
       CASE WHEN b.pair IS NULL THEN 'no_backtest' ELSE 'null_metric' END AS reason
FROM required r LEFT JOIN latest_backtests b ON b.pair = r.pair AND b.model = r.model
WHERE b.pair IS NULL OR b.mae IS NULL OR isnan(b.mae)"""

ACTIVE_SELECTION = """
active AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY selected_at DESC, selected_model ASC,
             metric_value ASC NULLS LAST, metric ASC, model_path ASC) AS rn
    FROM selections)
  WHERE rn = 1
)"""

ACTIVE_SELECTION_SQL = "WITH " + ACTIVE_SELECTION + """
SELECT * FROM active"""

SELECTION_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM selections),
marked AS (
  SELECT *, lag(selected_model) OVER (PARTITION BY pair ORDER BY selected_at, selected_model) AS prev
  FROM rows
)
SELECT pair, count(*) AS selections,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> selected_model) AS BIGINT) AS changes,
       arg_max(selected_model, (selected_at, selected_model)) AS current_model,
       min(selected_at) AS first_selected_at, max(selected_at) AS last_selected_at
FROM marked GROUP BY pair"""

CURRENT_FORECASTS = """
current_forecasts AS (
  SELECT * FROM forecasts f
  WHERE run_timestamp = (SELECT max(run_timestamp) FROM forecasts g
                         WHERE g.model = f.model AND g.pair = f.pair AND g.run_date = f.run_date)
)"""

CURRENT_FORECASTS_SQL = "WITH " + CURRENT_FORECASTS + """
SELECT * FROM current_forecasts"""

FORECAST_QUALITY_SQL = """
WITH runs AS (
  SELECT model, pair, run_timestamp, max(run_date) AS run_date,
         CAST(CASE model WHEN 'SARIMA' THEN 14 WHEN 'NAIVE' THEN 10 END AS BIGINT) AS expected_steps,
         count(DISTINCT step) AS steps,
         count(*) FILTER (WHERE isnan(mean) OR isnan(lower) OR isnan(upper)) AS nan_values,
         count(*) FILTER (WHERE NOT (isnan(mean) OR isnan(lower) OR isnan(upper))
                          AND NOT (lower <= mean AND mean <= upper)) AS disordered
  FROM forecasts GROUP BY model, pair, run_timestamp
)
SELECT r.model, r.pair, r.run_timestamp, r.run_date, r.expected_steps, r.steps,
       CASE WHEN r.expected_steps IS NULL THEN NULL ELSE
         (SELECT count(*) FROM range(1, r.expected_steps + 1) t(s)
          WHERE NOT EXISTS (SELECT 1 FROM forecasts f WHERE f.model = r.model AND f.pair = r.pair
                            AND f.run_timestamp = r.run_timestamp AND f.step = t.s)) END AS missing_steps,
       r.nan_values, r.disordered
FROM runs r"""

READ_REPORT_FORECASTS = ACTIVE_SELECTION + "," + CURRENT_FORECASTS + """,
fetched AS (
  SELECT c.pair, c.model, c.run_date, c.step, c.mean, c.lower, c.upper, a.selected_model
  FROM current_forecasts c JOIN active a
    ON a.pair = c.pair AND c.run_date = CAST(timezone('UTC', a.selected_at) AS DATE)
)"""

READ_REPORT_FORECASTS_SQL = "WITH " + READ_REPORT_FORECASTS + """
SELECT * FROM fetched"""

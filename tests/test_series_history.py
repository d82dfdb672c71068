"""Series and stored-history jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from quotecast.plans import history, history_sql, series, series_sql
from tests.oracle import assert_matches, run_duckdb

CASES = [
    (series.daily_calendar_series, series_sql.DAILY_CALENDAR_SQL),
    (series.training_window, series_sql.TRAINING_WINDOW_SQL),
    (series.calendar_log_returns, series_sql.CALENDAR_LOG_RETURNS_SQL),
    (series.naive_one_step, series_sql.NAIVE_ONE_STEP_SQL),
    (series.last_observation, series_sql.LAST_OBSERVATION_SQL),
    (history.latest_models, history_sql.LATEST_MODELS_SQL),
    (history.next_model_version, history_sql.NEXT_MODEL_VERSION_SQL),
    (history.version_conflicts, history_sql.VERSION_CONFLICTS_SQL),
    (history.model_parameter_drift, history_sql.MODEL_PARAMETER_DRIFT_SQL),
    (history.forecast_returns, history_sql.FORECAST_RETURNS_SQL),
    (history.latest_backtests, history_sql.LATEST_BACKTESTS_SQL),
    (history.missing_candidates, history_sql.MISSING_CANDIDATES_SQL),
    (history.active_selection, history_sql.ACTIVE_SELECTION_SQL),
    (history.selection_changes, history_sql.SELECTION_CHANGES_SQL),
    (history.current_forecasts, history_sql.CURRENT_FORECASTS_SQL),
    (history.forecast_quality_report, history_sql.FORECAST_QUALITY_SQL),
    (history.read_report_forecasts, history_sql.READ_REPORT_FORECASTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), run_duckdb(root, sql))

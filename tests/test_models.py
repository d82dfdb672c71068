"""Scoring, selection, forecast and report jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from quotecast.plans import models, models_sql
from tests.oracle import assert_matches, run_duckdb

CASES = [
    (models.arma_backtest_rows, models_sql.ARMA_BACKTEST_ROWS_SQL),
    (models.backtest_arma, models_sql.BACKTEST_ARMA_SQL),
    (models.backtest_naive, models_sql.BACKTEST_NAIVE_SQL),
    (models.common_scale_backtest, models_sql.COMMON_SCALE_BACKTEST_SQL),
    (models.select_models_common_scale, models_sql.SELECT_MODELS_COMMON_SCALE_SQL),
    (models.select_models, models_sql.SELECT_MODELS_SQL),
    (models.forecast_naive, models_sql.FORECAST_NAIVE_SQL),
    (models.forecast_arma, models_sql.FORECAST_ARMA_SQL),
    (models.build_forecast_report, models_sql.BUILD_FORECAST_REPORT_SQL),
    (models.forecast_accuracy_realized, models_sql.FORECAST_ACCURACY_REALIZED_SQL),
    (models.interval_coverage, models_sql.INTERVAL_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), run_duckdb(root, sql))

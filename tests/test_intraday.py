"""Intraday jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from quotecast.plans import intraday, intraday_sql
from tests.oracle import assert_matches, run_duckdb

CASES = [
    (intraday.intraday_clean_bars, intraday_sql.INTRADAY_CLEAN_BARS_SQL),
    (intraday.intraday_to_daily_bars, intraday_sql.INTRADAY_TO_DAILY_BARS_SQL),
    (intraday.preprocess_intraday_features, intraday_sql.INTRADAY_FEATURES_SQL),
    (intraday.realized_volatility, intraday_sql.REALIZED_VOLATILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), run_duckdb(root, sql))

"""Quote response jobs against their DuckDB statements, plus the fetcher."""

from __future__ import annotations

import pytest

from quotecast.plans import  refresh


def test_a_second_refresh_changes_nothing(spark, odd):
    first = sorted(map(str, refresh.refresh_features_from_quotes(spark, odd).collect()))
    assert sorted(map(str, refresh.refresh_features_from_quotes(spark, odd).collect())) == first

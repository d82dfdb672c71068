"""Bar cleaning and snapshot audit jobs against their DuckDB statements."""

from __future__ import annotations

import glob
import os

import pytest

from quotecast.operators import bars as ops
from quotecast.plans import bars, bars_sql
from quotecast.sources import sinks
from tests.oracle import assert_matches, run_duckdb

CASES = [
    (bars.cast_bar_dates, bars_sql.CAST_BAR_DATES_SQL),
    (bars.dedupe_bars, bars_sql.NEWEST_BARS_SQL),
    (bars.filter_valid_bars, bars_sql.CLEAN_BARS_SQL),
    (bars.preprocess_daily_features, bars_sql.DAILY_FEATURES_SQL),
    (bars.incremental_features_refresh, bars_sql.DAILY_FEATURES_SQL),
    (bars.features_as_of, bars_sql.FEATURES_AS_OF_SQL),
    (bars.bar_quality_report, bars_sql.BAR_QUALITY_SQL),
    (bars.snapshot_revisions, bars_sql.SNAPSHOT_REVISIONS_SQL),
    (bars.late_arriving_bars, bars_sql.LATE_ARRIVING_BARS_SQL),
    (bars.snapshot_inventory, bars_sql.SNAPSHOT_INVENTORY_SQL),
    (bars.ingest_row_counts, bars_sql.INGEST_ROW_COUNTS_SQL),
    (bars.series_summary, bars_sql.SERIES_SUMMARY_SQL),
    (bars.missing_weekdays, bars_sql.MISSING_WEEKDAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), run_duckdb(root, sql))


def test_more_snapshot_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ops, "TASK_ROWS", 20)
    rows = [(f"P{i % 5}", f"2024-03-0{1 + i % 3}", f"2024-01-{1 + i % 28:02d}", 1.0, 2.0, 1.0, 1.5, "P", "USD", "forex", "daily") for i in range(400)]  # made up
    made = spark.createDataFrame(rows, "pair string, ingest_date string, date string, open double, high double, low double, close double, "
                                       "from_symbol string, to_symbol string, market string, frequency string")
    for job in (ops.dedupe_bars, ops.daily_features, ops.snapshot_revisions, ops.late_arriving_bars):
        assert job(made).rdd.getNumPartitions() == 20


def test_partitions_are_written_by_as_many_tasks_as_asked_for(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('P', id % 40) AS pair", "id AS date")
    sinks.overwrite_table(rows, str(tmp_path / "table"), ["date"], ["pair"], tasks=20)
    files = [os.path.basename(f) for f in glob.glob(f"{tmp_path}/table/pair=*/*.parquet")]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 10

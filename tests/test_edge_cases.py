"""Edge cases of cleaning, selection, registry, forecasting and storage on small made-up inputs."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotecast.operators import backtests, bars, forecasts, registry, report, selection, series

SNAPSHOT_SCHEMA = ("pair string, ingest_date string, date string, open double, high double, low double, "
                   "close double, from_symbol string, to_symbol string, market string, frequency string")


def snaps(spark, rows):
    """Rows of (pair, ingest_date, date, open, high, low, close); symbols and lineage filled in."""
    full = [(p, i, d, o, h, lo, c, p[:3], p[4:], "forex", "daily") for p, i, d, o, h, lo, c in rows]
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def weekday_bars(pair, ingest, start, n, price=1.0, step=0.01):
    out, d = [], date.fromisoformat(start)
    while len(out) < n:
        if d.weekday() < 5:
            p = price + step * len(out)
            out.append((pair, ingest, d.isoformat(), p, p + 0.02, p - 0.02, p + 0.005))
        d = date.fromordinal(d.toordinal() + 1)
    return out


def test_newest_snapshot_wins_and_invalid_newest_removes_the_date(spark):
    rows = [
        ("EUR_USD", "2024-10-01", "2024-09-02", 1.0, 1.1, 0.9, 1.05),
        ("EUR_USD", "2024-10-02", "2024-09-02", 1.0, 1.1, 0.9, 1.07),   # revised close
        ("EUR_USD", "2024-10-01", "2024-09-03", 1.0, 1.1, 0.9, 1.02),
        ("EUR_USD", "2024-10-02", "2024-09-03", 1.0, 0.8, 0.9, 1.02),   # newest copy invalid
        ("EUR_USD", "2024-10-02", "2024-09-04", 1.0, 1.0, 1.0, 1.00),   # high = low passes
    ]
    clean = {str(r["date"]): r["close"] for r in bars.clean_bars(snaps(spark, rows)).collect()}
    assert clean == {"2024-09-02": 1.07, "2024-09-04": 1.00}


def test_bad_dates_and_prices_are_rejected_without_error(spark):
    rows = [
        ("EUR_USD", "2024-10-01", "2024/09/02", 1.0, 1.1, 0.9, 1.0),
        ("EUR_USD", "2024-10-01", "20240903", 1.0, 1.1, 0.9, 1.0),
        ("EUR_USD", "2024-10-01", "2024-09-32", 1.0, 1.1, 0.9, 1.0),
        ("EUR_USD", "2024-10-01", "", 1.0, 1.1, 0.9, 1.0),
        ("EUR_USD", "2024-10-01", "2024-09-05", 1.0, 1.1, 0.9, 0.0),
        ("EUR_USD", "2024-10-01", "2024-09-06", 1.0, 1.1, 0.9, -1.0),
        ("EUR_USD", "2024-10-01", "2024-09-09", 1.0, 1.1, 0.9, None),
        ("EUR_USD", "2024-10-01", "2024-09-10", 1.0, 1.1, 0.9, float("nan")),
        ("EUR_USD", "2024-10-01", "2024-09-11", 1.0, 1.1, 0.9, 1.0),
    ]
    clean = bars.clean_bars(snaps(spark, rows)).collect()
    assert [str(r["date"]) for r in clean] == ["2024-09-11"]


def test_short_series_give_no_features(spark):
    one = weekday_bars("AAA_USD", "2024-10-01", "2024-09-02", 1)
    two = weekday_bars("BBB_USD", "2024-10-01", "2024-09-02", 2)
    assert bars.daily_features(snaps(spark, one + two)).count() == 0


@pytest.mark.parametrize("last,start", [("2024-06-14", "2020-01-01"), ("2024-12-31", "2020-01-01"),
                                        ("2025-01-02", "2021-01-01")])
def test_training_window_counts_calendar_years(spark, last, start):
    cal = spark.createDataFrame([("EUR_USD", date(2018, 6, 1), 1.0)], "pair string, date date, close double")
    cal = cal.select("pair", F.explode(F.sequence(F.col("date"), F.lit(last).cast("date"))).alias("date"),
                     "close")
    first = series.training_window(cal).agg(F.min("date")).first()[0]
    assert str(first) == start


def test_ties_go_to_naive_and_missing_scores_block_selection(spark):
    current = spark.createDataFrame([
        ("A", "NAIVE", 0.5), ("A", "SARIMA", 0.5),
        ("B", "NAIVE", 0.5), ("B", "SARIMA", None),
        ("C", "NAIVE", float("nan")), ("C", "SARIMA", 0.1),
        ("D", "SARIMA", 0.1),
        ("E", "NAIVE", 0.3), ("E", "SARIMA", 0.2),
    ], "pair string, model string, mae double")
    best = {r["pair"]: r["selected_model"] for r in selection.select_best(current).collect()}
    assert best == {"A": "NAIVE", "E": "SARIMA"}
    pairs = spark.createDataFrame([(p,) for p in "ABCDE"], "pair string")
    missing = {(r["pair"], r["model"], r["reason"]) for r in registry.missing_candidates(pairs, current).collect()}
    assert missing == {("B", "SARIMA", "null_metric"), ("C", "NAIVE", "null_metric"), ("D", "NAIVE", "no_backtest")}


def test_no_adjacent_days_score_zero_observations_and_constant_prices_score_zero(spark):
    gappy = [("GAP_USD", "2024-10-01", d, 1.0, 1.1, 0.9, 1.0 + i / 100)
             for i, d in enumerate(["2024-09-02", "2024-09-04", "2024-09-06", "2024-09-09", "2024-09-11"])]
    flat = weekday_bars("FLT_USD", "2024-10-01", "2024-09-02", 30, price=1.0, step=0.0)
    feats = bars.daily_features(snaps(spark, gappy + flat))
    scored = {r["pair"]: r for r in backtests.backtest_naive(feats, series.naive_one_step(feats)).collect()}
    assert scored["GAP_USD"]["observations"] == 0 and scored["GAP_USD"]["mae"] is None
    assert scored["FLT_USD"]["observations"] > 0 and scored["FLT_USD"]["mae"] == 0.0


def test_version_gaps_are_not_reused(spark):
    reg = spark.createDataFrame([("EUR_USD", 1), ("EUR_USD", 3), ("EUR_USD", 3)], "pair string, version int")
    row = registry.next_model_version(reg).first()
    assert (row["last_version"], row["next_version"]) == (3, 4)


def test_run_one_second_before_midnight_finds_its_forecasts(spark):
    run_ts = datetime(2024, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    last = spark.createDataFrame([("EUR_USD", date(2024, 12, 30), 1.1)],
                                 "pair string, last_date date, last_close double")
    made = forecasts.forecast_naive(last, run_ts)
    assert {str(r["run_date"]) for r in made.collect()} == {"2024-12-31"}
    selections = spark.createDataFrame([("EUR_USD", "NAIVE", run_ts)],
                                       "pair string, selected_model string, selected_at timestamp")
    fetched = report.report_forecasts(selections, made)
    assert fetched.count() == 10


def test_report_omits_missing_forecasts(spark):
    calendar = spark.createDataFrame([("EUR_USD", date(2024, 12, 30), 1.1), ("GBP_USD", date(2024, 12, 30), 1.3)],
                                     "pair string, date date, close double")
    fetched = spark.createDataFrame([("EUR_USD", "NAIVE", date(2024, 12, 31), 1, 1.1, 1.1, 1.1, "NAIVE")],
                                    "pair string, model string, run_date date, step long, mean double, "
                                    "lower double, upper double, selected_model string")
    rows = report.forecast_report(calendar, fetched).collect()
    assert {r["pair"] for r in rows} == {"EUR_USD"}
    assert {r["kind"] for r in rows} == {"ACTUAL", "NAIVE"}


def test_results_do_not_depend_on_partitioning_or_other_pairs(spark):
    a = weekday_bars("AAA_USD", "2024-10-01", "2024-01-01", 120, price=1.0, step=0.003)
    b = weekday_bars("BBB_USD", "2024-10-01", "2024-02-01", 90, price=2.0, step=-0.004)
    both = snaps(spark, a + b)
    together = bars.daily_features(both.repartition(7)).where("pair = 'AAA_USD'")
    alone = bars.daily_features(snaps(spark, a).coalesce(1))
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_missing_weekdays_skip_weekends(spark):
    rows = [("EUR_USD", "2024-10-01", d, 1.0, 1.1, 0.9, 1.0) for d in ["2024-09-05", "2024-09-12"]]
    days = sorted(str(r["date"]) for r in bars.missing_weekdays(bars.clean_bars(snaps(spark, rows))).collect())
    assert days == ["2024-09-06", "2024-09-09", "2024-09-10", "2024-09-11"]

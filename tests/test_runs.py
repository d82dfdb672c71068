"""Storing jobs return what they computed from the tables as they are now, whatever was stored before."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.plans import bars, models
from quotecast.plans.cycle import daily_forecast_run
from quotecast.session import history_root
from quotecast.sources import sinks
from quotecast.sources.tables import read_table

EMPTY = '{"Time Series FX (Daily)": {}}'
ONE_BAR = '{"Time Series FX (Daily)": {"2025-01-02": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2"}}}'
COLUMNS = "request_id long, function string, from_symbol string, to_symbol string, requested_at timestamp, payload string, symbol string, interval string, status_code int, error string, outputsize string"


def rows(df):
    return sorted(map(str, df.collect()))


def copy_of(root: str) -> str:
    """The price and model tables in a folder of their own, which the test may change."""
    own = tempfile.mkdtemp(prefix="quotecast-runs-")
    for name in ("quote_payloads", "fx_daily_snapshots", "model_versions", "backtests", "forecasts", "selections"):
        shutil.copyfile(os.path.join(root, f"{name}.parquet"), os.path.join(own, f"{name}.parquet"))
    return own


def replace(spark, root: str, name: str, change) -> None:
    """Swap a table for a changed copy of itself."""
    new = tempfile.mkdtemp(prefix="quotecast-runs-")
    change(read_table(spark, root, name)).coalesce(1).write.mode("overwrite").parquet(new)
    part = next(f for f in os.listdir(new) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(new, part), os.path.join(root, f"{name}.parquet"))


def test_results_do_not_depend_on_the_daily_run_and_follow_changed_input(spark, sf0001):
    root = copy_of(sf0001)
    jobs = [models.train_arma_models, models.backtest_arma, models.backtest_naive, models.select_models,
            models.forecast_naive, models.forecast_arma]
    before = [rows(job(spark, root)) for job in jobs]
    report = rows(daily_forecast_run(spark, root))
    assert rows(daily_forecast_run(spark, root)) == report
    assert [rows(job(spark, root)) for job in jobs] == before

    replace(spark, root, "fx_daily_snapshots", lambda t: t.withColumn("close", F.col("close") * (1 + F.dayofmonth(F.try_to_date("date")) / 1000)))
    replace(spark, root, "backtests", lambda t: t.withColumn("metrics", F.col("metrics").withField("mae", F.col("metrics.mae") * 2)))
    after = [rows(job(spark, root)) for job in jobs]
    assert all(a != b for a, b in zip(after[:5], before))
    versions = models.train_arma_models(spark, root).select("pair", "version")
    given = read_table(spark, root, "model_versions").groupBy("pair").agg(F.max("version").alias("last"))
    assert versions.join(given, "pair", "left").where("version != coalesce(last, 0) + 1").isEmpty()


def test_a_daily_run_follows_input_that_is_restored(spark, sf0001):
    root = copy_of(sf0001)
    table = os.path.join(root, "fx_daily_snapshots.parquet")
    times = os.stat(table)
    first = rows(daily_forecast_run(spark, root))
    replace(spark, root, "fx_daily_snapshots", lambda t: t.withColumn("close", F.col("close") * 2))
    assert rows(daily_forecast_run(spark, root)) != first
    shutil.copyfile(os.path.join(sf0001, "fx_daily_snapshots.parquet"), table)
    os.utime(table, ns=(times.st_atime_ns, times.st_mtime_ns))
    assert rows(daily_forecast_run(spark, root)) == first


def test_a_pair_that_leaves_the_snapshots_is_not_returned(spark, sf0001):
    root = copy_of(sf0001)
    before = bars.preprocess_daily_features(spark, root).groupBy("pair").count().collect()
    gone = before[0]["pair"]
    replace(spark, root, "fx_daily_snapshots", lambda t: t.where(F.col("pair") != gone))
    after = bars.preprocess_daily_features(spark, root).groupBy("pair").count().collect()
    assert sorted(after) == sorted(r for r in before if r["pair"] != gone)


def test_a_pair_without_valid_bars_disappears(spark, sf0001):
    root = copy_of(sf0001)
    pair = bars.preprocess_daily_features(spark, root).agg(F.min("pair")).first()[0]
    replace(spark, root, "fx_daily_snapshots", lambda t: t.withColumn("close", F.when(F.col("pair") != pair, F.col("close"))))
    left = bars.preprocess_daily_features(spark, root)
    assert left.where(F.col("pair") == pair).isEmpty() and not left.isEmpty()
    counts = {r["pair"]: r for r in bars.preprocess_row_counts(spark, root).collect()}
    assert counts[pair]["rows_kept"] == 0 and counts[pair]["rows_read"] > 0


def test_history_is_found_from_every_working_directory(spark, sf0001, monkeypatch):
    here = history_root(spark, f"file:{sf0001}")
    monkeypatch.chdir(tempfile.mkdtemp(prefix="quotecast-runs-"))
    assert history_root(spark, f"file:{sf0001}") == here == history_root(spark, sf0001)


def test_a_stop_while_storing_leaves_the_earlier_rows(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='quotecast-runs-')}/history"
    schema = T.StructType.fromDDL("pair string, value int")

    def store(run, value, condition="true"):
        rows = spark.range(40).select(F.col("id").cast("string").alias("pair"), F.expr(f"if({condition}, {value}, raise_error('stopped'))").cast("int").alias("value"))
        return sinks.replace_run(rows, path, run, schema)

    def values(but=None):
        return sorted((r["value"], r["count"]) for r in sinks.read_runs(spark, path, schema, but).groupBy("value").count().collect())

    spark.createDataFrame([("x", 0)], schema).write.parquet(f"{path}/run=older")  # stored without an entry in the list
    first = store("a", 1)
    store("b", 2)
    assert values() == [(0, 1), (1, 40), (2, 40)] and values("a") == [(0, 1), (2, 40)]
    with pytest.raises(Exception, match="stopped"):
        store("a", 3, "id < 30")
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "publish_folder", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store("a", 3)
    assert values() == [(0, 1), (1, 40), (2, 40)]
    store("a", 4)
    assert values() == [(0, 1), (2, 40), (4, 40)]
    assert {r["value"] for r in first.collect()} == {1}  # a result that is still in use keeps its rows
    assert {r["value"] for r in sinks.read_run(spark, path, "a", schema).collect()} == {4}
    assert sinks.read_run(spark, path, "older", schema).count() == 1

"""Physical plans: keyed work stays partitioned by its keys, pair filters prune stored partitions."""

from __future__ import annotations

import re

from quotecast.operators import arma, bars, series
from quotecast.plans import bars as bar_plans
from quotecast.plans import history, models
from quotecast.session import store_root
from quotecast.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_shuffle_twice_by_bar_then_by_pair(spark, sf001):
    feats = bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots"))
    plan = physical(series.calendar_log_returns(feats))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    keys = [args.split(",")[:-1] for kind, args in exchanges]
    assert [kind for kind, _ in exchanges] == ["hashpartitioning", "hashpartitioning"]
    assert sorted(len(k) for k in keys) == [1, 2]
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(bar_plans.snapshot_inventory(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "open" not in schema and "close" not in schema


def test_fits_run_on_an_unmerged_round_robin_exchange(spark, sf001):
    feats = bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots"))
    plan = physical(arma.fit_arma(series.training_returns(feats)))
    assert "RoundRobinPartitioning" in plan and "REPARTITION_BY_NUM" in plan


def test_pair_filter_prunes_stored_features(spark, sf001):
    bar_plans.preprocess_daily_features(spark, sf001).count()
    path = bar_plans.features_path(spark, sf001)
    assert path.startswith(store_root(spark, sf001))
    loaded = bar_plans.load_series(spark, path, ["EUR_USD"])
    plan = physical(loaded)
    assert "PartitionFilters: [isnotnull(pair" in plan and "EUR_USD" in plan
    rows = loaded.collect()
    assert rows and {r["pair"] for r in rows} == {"EUR_USD"}

"""Features stored per snapshot state: equal to a fresh build, reused while the snapshots stay, rebuilt when they change."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from quotecast.operators import bars
from quotecast.plans import bars as bar_plans
from quotecast.plans.merged_bars import newest_bars
from quotecast.session import store_root
from quotecast.sources.tables import read_table, source_digest


def same_rows(a, b) -> bool:
    cols = list(bars.FEATURE_COLUMNS)
    a, b = a.select(*cols), b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def marker(spark, root: str) -> str:
    digest = source_digest(spark, root, "fx_daily_snapshots")
    return f"{store_root(spark, root)}/features_by_source/{digest}.done"


def test_reused_features_equal_a_fresh_build(spark, sf001):
    fresh = bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots"))
    assert same_rows(bar_plans.current_features(spark, sf001), fresh)
    done = marker(spark, sf001)
    built_at = os.path.getmtime(done)
    assert same_rows(bar_plans.current_features(spark, sf001), fresh)
    assert os.path.getmtime(done) == built_at


def test_the_number_of_stored_files_does_not_grow_with_the_pairs(spark, sf001):
    pairs = bar_plans.current_features(spark, sf001).select("pair").distinct().count()
    stored = glob.glob(f"{marker(spark, sf001)[:-len('.done')]}/*/**/*.parquet", recursive=True)
    assert 0 < len(stored) <= spark.sparkContext.defaultParallelism < pairs


def test_a_new_snapshot_file_triggers_a_rebuild(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quotecast-reuse-")
    table = os.path.join(root, "fx_daily_snapshots.parquet")
    os.makedirs(table)
    shutil.copy(os.path.join(sf0001, "fx_daily_snapshots.parquet"), os.path.join(table, "part-first.parquet"))
    before = bar_plans.current_features(spark, root)
    first_digest = source_digest(spark, root, "fx_daily_snapshots")
    assert same_rows(before, bars.daily_features(read_table(spark, root, "fx_daily_snapshots")))

    # A later snapshot that revises every close of one pair (made up for the test).
    raw = read_table(spark, root, "fx_daily_snapshots")
    pair = raw.select(F.min("pair")).first()[0]
    newest = raw.where(F.col("pair") == pair).agg(F.max("ingest_date")).first()[0]
    revised = raw.where((F.col("pair") == pair) & (F.col("ingest_date") == newest)).withColumn(
        "ingest_date", F.lit("2099-01-01")).withColumn("close", F.col("close") * 2)
    revised.write.mode("append").parquet(table)

    after = bar_plans.current_features(spark, root)
    assert source_digest(spark, root, "fx_daily_snapshots") != first_digest
    expected = bars.daily_features(read_table(spark, root, "fx_daily_snapshots"))
    assert same_rows(after, expected)
    assert not same_rows(after, before)


def test_reused_clean_bars_equal_a_fresh_build(spark, odd):
    fresh = bars.clean_bars(read_table(spark, odd, "fx_daily_snapshots"))
    stored = bar_plans.current_clean_bars(spark, odd)
    assert stored.columns == fresh.columns
    assert stored.count() == fresh.count()
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()


def test_a_new_file_rewrites_only_its_pairs(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quotecast-reuse-")
    table = os.path.join(root, "fx_daily_snapshots.parquet")
    raw = read_table(spark, sf0001, "fx_daily_snapshots")
    pair = raw.agg(F.min("pair")).first()[0]
    late = (F.col("pair") == pair) & (F.col("ingest_date") > "2024-11-15")

    def generations():
        return {os.path.basename(g): {os.path.basename(p) for p in glob.glob(f"{g}/pair=*")}
                for g in glob.glob(f"{store_root(spark, root)}/newest_bars/bars/generation=*")}

    def check():
        everything = bars.dedupe_bars(read_table(spark, root, "fx_daily_snapshots"))
        merged = newest_bars(spark, root).select(*everything.columns)
        assert merged.exceptAll(everything).isEmpty() and everything.exceptAll(merged).isEmpty()

    raw.where(~late).coalesce(1).write.parquet(table)
    check()
    first = generations()
    raw.where(late).coalesce(1).write.mode("append").parquet(table)
    check()
    assert [pairs for name, pairs in generations().items() if name not in first] == [{f"pair={pair}"}]
    # Without one of the files nothing of it may be left.
    os.remove(sorted(glob.glob(f"{table}/*.parquet"), key=os.path.getsize)[0])
    check()

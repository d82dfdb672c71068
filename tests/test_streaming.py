"""Streaming jobs: arrival in any order, stop and restart, same rows as the batch jobs."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.plans import models
from quotecast.sources.tables import read_table, table_path
from quotecast.streaming import keyed_table


def deliver(spark, source_root: str, dest_root: str, name: str, buckets, bucket_col) -> None:
    """Append the rows of the given buckets to ``dest_root`` as new files, one file per bucket."""
    df = read_table(spark, source_root, name)
    for b in buckets:
        df.where(bucket_col == b).coalesce(1).write.mode("append").parquet(table_path(dest_root, name))


def same_rows(got, expected) -> None:
    expected = expected.select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_a_keyed_table_stays_small_and_reads_only_what_a_batch_changes(spark):
    path = f"{tempfile.mkdtemp(prefix='quotecast-stream-')}/table"
    schema = T.StructType.fromDDL("day string, symbol string, price double")
    expected = {}

    def merge(batch_id, rows):
        updates = spark.createDataFrame([(*key, price) for key, price in rows.items()], schema)
        return keyed_table.merge_batch(updates, path, batch_id, schema, ["day", "symbol"], F.col("day"))

    def stored():
        return {(r["day"], r["symbol"]): r["price"] for r in keyed_table.current_rows(spark, path, schema).collect()}

    for batch_id in range(8):
        rows = {(f"d{batch_id % 3}", s): float(batch_id) for s in ("a", None, f"s{batch_id}")}
        expected |= rows
        if batch_id == 5:  # a first attempt that stopped after writing other rows
            merge(batch_id, {k: -1.0 for k in rows} | {("d2", "stray"): -1.0})
        touched = merge(batch_id, rows)
        assert {r["day"] for r in touched.collect()} == {f"d{batch_id % 3}"}
        assert stored() == expected
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert len(files) <= 3 * 2 * keyed_table.FILES

    for file in files:  # a batch that tried to read another bucket would fail
        if "bucket=d0" not in file:
            open(file, "wb").close()
    assert merge(8, {("d0", "a"): 8.0}).where("symbol = 'a'").first()["price"] == 8.0

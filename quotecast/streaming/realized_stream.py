"""Realised forecast errors kept current while daily snapshots stream in.

The newest copy of every bar is a streaming ``max`` over (ingest_date, close,
open, high, low), kept in the state store, so snapshots may arrive in any
order. Each micro-batch merges the bars it changed into a stored table, then
recomputes the realised errors of just their pairs from the pairs' current bars
and the stored forecasts, replacing the pairs' result partitions.
A pair's work is bounded by its history, whatever the stream's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.parsing import iso_date
from quotecast.operators import bars as bar_ops
from quotecast.operators import forecasts as fc
from quotecast.operators import registry as reg
from quotecast.session import store_root
from quotecast.sources import sinks
from quotecast.sources.tables import read_table, stream_table
from quotecast.streaming.keyed_table import hash_bucket, merge_batch

BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ingest_date", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("pair", T.StringType()),
])
RESULT = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("step", T.LongType()), T.StructField("target_date", T.DateType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("actual", T.DoubleType()),
    T.StructField("abs_error", T.DoubleType()), T.StructField("inside", T.BooleanType()),
    T.StructField("pair", T.StringType()),
])
RESULT_COLUMNS = ("model", "pair", "run_date", "step", "target_date", "predicted", "actual", "abs_error", "inside")


def newest_copies(snapshot_stream: DataFrame) -> DataFrame:
    """Streaming newest copy of each (pair, date); struct order matches the batch dedupe."""
    dated = snapshot_stream.withColumn("_date", iso_date("date")).where(F.col("_date").isNotNull())
    best = F.max(F.struct("ingest_date", "close", "open", "high", "low")).alias("_best")
    return dated.groupBy("pair", F.col("_date").alias("date")).agg(best).select("pair", "date", "_best.*")


def score_batch(batch: DataFrame, batch_id: int, base: str, forecasts: DataFrame) -> None:
    batch = batch.repartition("pair", "date").persist()  # Spark can't keep a streaming aggregate in its sort order
    try:
        stored = merge_batch(batch, f"{base}/bars", batch_id, BARS, ["pair", "date"], hash_bucket("pair"))
        touched = batch.select("pair").distinct()
        clean = bar_ops.filter_valid_bars(stored.join(touched, "pair", "left_semi"))
        current = reg.current_forecasts(forecasts).join(touched, "pair", "left_semi")
        scored = fc.realized_accuracy(current, clean)
        # Pairs left without rows keep one NULL-keyed row so their partition is replaced.
        emptied = touched.join(scored.select("pair").distinct(), "pair", "left_anti")
        out = sinks.with_columns_of(scored.unionByName(emptied, allowMissingColumns=True), RESULT)
        sinks.overwrite_partitions(out, f"{base}/errors", ["pair"])
    finally:
        batch.unpersist()


def start(snapshot_stream: DataFrame, forecasts: DataFrame, base: str, available_now: bool = True):
    def sink(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, batch_id, base, forecasts)

    writer = (newest_copies(snapshot_stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{base}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_result(spark: SparkSession, base: str) -> DataFrame:
    stored = sinks.read_stored(spark, f"{base}/errors", RESULT)
    if stored is None:
        return spark.createDataFrame([], RESULT).select(*RESULT_COLUMNS)
    return stored.where(F.col("model").isNotNull()).select(*RESULT_COLUMNS)


def stream_realized_forecast_errors(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Run the scoring stream over every stored snapshot file, then return the realised errors."""
    base = f"{store_root(spark, root)}/streams/realized_errors"
    forecasts = read_table(spark, root, "forecasts")
    start(stream_table(spark, root, "fx_daily_snapshots", max_files), forecasts, base).awaitTermination()
    return read_result(spark, base)

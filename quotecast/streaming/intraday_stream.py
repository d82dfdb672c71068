"""Clean intraday bars maintained continuously from a stream of raw bars.

The best copy of each bar (greatest volume, then higher close, open, high, low,
NULL lowest) is a streaming ``max`` over a struct in that order, kept in the
state store; late or repeated deliveries update it whatever their arrival
order. Validation applies to the winner, when reading the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.operators.intraday import COLUMNS, normalise_timestamps, valid_intraday
from quotecast.session import store_root
from quotecast.sources.tables import stream_table
from quotecast.streaming.keyed_table import current_rows, merge_batch

KEYS = ["symbol", "interval", "timestamp"]
WINNERS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("volume", T.LongType()),
    T.StructField("close", T.DoubleType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
])


def best_copies(raw_stream: DataFrame) -> DataFrame:
    """Streaming best copy per bar, emitted for the bars each micro-batch changed."""
    best = F.max(F.struct("volume", "close", "open", "high", "low")).alias("_best")
    return normalise_timestamps(raw_stream).groupBy(*KEYS).agg(best).select(*KEYS, "_best.*")


def start(raw_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps the table of winners under ``out`` current, one bucket per day of bars."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.repartition(*KEYS).persist()  # Spark can't keep a streaming aggregate in its sort order
        try:
            merge_batch(batch, out, batch_id, WINNERS, KEYS, F.substring("timestamp", 1, 10))
        finally:
            batch.unpersist()

    writer = (best_copies(raw_stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_result(spark: SparkSession, out: str) -> DataFrame:
    """The clean bars: current winners that pass validation."""
    winners = current_rows(spark, out, WINNERS)
    if winners is None:
        return spark.createDataFrame([], WINNERS).select(*COLUMNS)
    return winners.where(valid_intraday()).select(*COLUMNS)


def stream_intraday_bars(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over every stored raw intraday file, then return the clean bars."""
    base = f"{store_root(spark, root)}/streams/intraday_bars"
    query = start(stream_table(spark, root, "intraday_bars", max_files), f"{base}/winners", f"{base}/checkpoint")
    query.awaitTermination()
    return read_result(spark, f"{base}/winners")

"""Daily quote responses ingested continuously into raw snapshots.

Each micro-batch picks its best valid response per pair and UTC day (latest
``requested_at``, then highest ``request_id``) and compares it with the winner
already stored for that pair and day. Only newer winners replace their snapshot
partition; a late-arriving older response changes nothing. Snapshot bars are
written before the winners table, so a stop between the two is repaired when
the batch is replayed. Invalid responses go to a quarantine table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.parsing import upper_trim, utc_date
from quotecast.plans.payloads import RAW_SNAPSHOTS, SNAPSHOT_COLUMNS, read_raw_snapshots, write_raw_snapshots
from quotecast.session import store_root
from quotecast.sources import payloads as ops
from quotecast.sources import sinks
from quotecast.sources.tables import stream_table

WINNERS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("ingest_date", T.StringType()),
])


def batch_winners(batch: DataFrame) -> DataFrame:
    """The best valid daily response of each pair and UTC day within one batch."""
    valid = ops.valid_of(batch, ops.DAILY).where(
        F.col("from_symbol").isNotNull() & F.col("to_symbol").isNotNull())
    keyed = valid.select(
        F.concat(upper_trim("from_symbol"), F.lit("_"), upper_trim("to_symbol")).alias("pair"),
        F.date_format(utc_date("requested_at"), "yyyy-MM-dd").alias("ingest_date"),
        "requested_at", "request_id",
    )
    w = Window.partitionBy("pair", "ingest_date").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def ingest_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        daily = batch.where(F.col("function") == ops.DAILY)
        rejected = ops.rejected_payloads(daily).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{base}/quarantine"))
        candidates = batch_winners(daily)
        stored = sinks.read_stored(spark, f"{base}/winners", WINNERS)
        if stored is not None:
            old = stored.select("pair", "ingest_date", F.struct("requested_at", "request_id").alias("_old"))
            candidates = candidates.join(old, ["pair", "ingest_date"], "left").where(
                F.col("_old").isNull() | (F.struct("requested_at", "request_id") > F.col("_old"))).drop("_old")
        candidates = candidates.persist()
        if candidates.isEmpty():
            return
        chosen = daily.join(candidates.select("request_id"), "request_id", "left_semi")
        write_raw_snapshots(ops.daily_snapshot_rows(chosen), f"{base}/snapshots")
        days = candidates.select("ingest_date").distinct()
        merged = candidates.select(*WINNERS.fieldNames())
        if stored is not None:
            kept = stored.join(days, "ingest_date", "left_semi").join(
                candidates.select("pair", "ingest_date"), ["pair", "ingest_date"], "left_anti")
            merged = merged.unionByName(kept)
        # Materialise before overwriting the partitions it was read from.
        merged = merged.checkpoint(eager=True)
        sinks.overwrite_partitions(merged, f"{base}/winners", ["ingest_date"], ["pair"])
        candidates.unpersist()
    finally:
        batch.unpersist()


def start(payload_stream: DataFrame, base: str, available_now: bool = True):
    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, base)

    writer = payload_stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_daily_payloads(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Run the ingest stream over every stored response file, then return the stored snapshots."""
    base = f"{store_root(spark, root)}/streams/daily_payloads"
    start(stream_table(spark, root, "quote_payloads", max_files), base).awaitTermination()
    if sinks.read_stored(spark, f"{base}/snapshots") is None:
        return spark.createDataFrame([], RAW_SNAPSHOTS).select(*SNAPSHOT_COLUMNS)
    return read_raw_snapshots(spark, f"{base}/snapshots")

"""Tables of keyed rows that a stream keeps current, of a size that doesn't grow with the number of batches.

Rows lie in buckets, and each bucket has two slots. A micro-batch reads only the buckets whose keys it changes and
writes each of them anew to the slot that is not in use. Rows carry the batch that wrote them, and a bucket's slot
with the highest batch is the one in force. So a batch that was stopped is simply repeated: it finds the
slots from before it as they were. A table belongs to the stream checkpoint that numbers its batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.sources.sinks import read_stored

#: Files of one slot, so that a large bucket is written by several tasks.
FILES = 4


def hash_bucket(column: str, buckets: int = 64) -> Column:
    """A bucket for all rows with the same value, null included."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("string")


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    extra = [T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.StringType()), T.StructField("slot", T.IntegerType())]
    return read_stored(spark, path, T.StructType([*schema.fields, *extra]))


def used_slots(rows: DataFrame) -> dict[str, int]:
    """The slot in force of each bucket; there are only as many rows as buckets."""
    return dict(rows.groupBy("bucket").agg(F.max_by("slot", "batch_id")).collect())


def in_slots(slots: dict[str, int]) -> Column:
    """Condition on the partition columns alone, so that other buckets and slots are not read."""
    return reduce(Column.__or__, [(F.col("slot") == s) & F.col("bucket").isin([b for b, used in slots.items() if used == s]) for s in (0, 1)])


def merge_batch(updates: DataFrame, path: str, batch_id: int, schema: T.StructType, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Put a micro-batch's rows in the place of those with the same keys; return all rows of the buckets it changed.

    ``updates`` has one row per key, is read several times and should be persisted. ``bucket`` must follow from the keys and not be null.
    """
    spark = updates.sparkSession
    changed = updates.select(*schema.fieldNames(), bucket.alias("bucket"))
    touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
    held, before = stored_rows(spark, path, schema), {}
    if held is not None:
        held = held.where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        before = used_slots(held)
    if before:
        new = changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        changed = changed.unionByName(held.where(in_slots(before)).join(new, same, "left_anti").select(*changed.columns))
    after = {b: 1 - before.get(b, 1) for b in touched}
    slot = F.when(F.col("bucket").isin([b for b, s in after.items() if s]), 1).otherwise(0)
    rows = changed.select(*schema.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"), "bucket", slot.alias("slot"))
    (rows.repartition("bucket", F.pmod(F.xxhash64(*keys), F.lit(FILES))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(path))
    return stored_rows(spark, path, schema).where(in_slots(after)).select(*schema.fieldNames())


def current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All rows in force, or None before the first batch."""
    rows = stored_rows(spark, path, schema)
    return None if rows is None else rows.where(in_slots(used_slots(rows))).select(*schema.fieldNames())

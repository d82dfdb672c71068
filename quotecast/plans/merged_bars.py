"""The newest copy of every bar, kept up to date file by file.

Snapshots arrive as new files. Each update reads only the files that no earlier one has read, and rewrites only
the pairs that occur in them. The rows of an update go to a folder of their own, its generation. A state then names the
files merged so far and the generation that holds each pair. It counts from the moment its marker is written, so a stop
at any point leaves the state before it as it was. If a merged file has changed or is gone, everything is read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.operators import bars as ops
from quotecast.schemas import TABLES
from quotecast.session import store_root
from quotecast.sources import sinks
from quotecast.sources.tables import is_directory, source_digest, source_files

TABLE = "fx_daily_snapshots"
BARS = T.StructType([*[f for f in TABLES[TABLE].fields if f.name not in ("date", "pair")], T.StructField("date", T.DateType()),
                     T.StructField("generation", T.StringType()), T.StructField("pair", T.StringType())])
FILES = "path string, length bigint, modificationTime timestamp"
PAIRS = "pair string, generation string"


def newest_bars(spark: SparkSession, root: str, digest: str | None = None) -> DataFrame:
    """The newest copy of each bar over all stored snapshots, valid or not, like ``dedupe_bars``.

    ``digest`` is the snapshots' ``source_digest``, if the caller has it already.
    """
    base = f"{store_root(spark, root)}/newest_bars"
    state = f"{base}/states/{digest or source_digest(spark, root, TABLE)}"
    if not is_directory(spark, f"{state}/done"):
        merge_new_files(spark, root, base, state)
    attempt = spark.read.schema("attempt string").parquet(f"{state}/done").agg(F.min("attempt")).first()[0]
    return held_bars(spark, base, spark.read.schema(PAIRS).parquet(f"{state}/{attempt}/pairs"))


def held_bars(spark: SparkSession, base: str, pairs: DataFrame) -> DataFrame:
    """The stored bars of some pairs, from the generation that holds each of them."""
    columns = [f.name for f in TABLES[TABLE].fields if f.name != "date"]
    return spark.read.schema(BARS).parquet(f"{base}/bars").join(pairs, ["pair", "generation"], "left_semi").select(*columns, "date")


def merge_new_files(spark: SparkSession, root: str, base: str, state: str) -> None:
    """Merge the snapshot files that the latest state lacks, and store the outcome as ``state``."""
    files, attempt = source_files(spark, root, TABLE), uuid.uuid4().hex
    new, held = files, None
    latest = sinks.read_stored(spark, f"{base}/latest", "state string, position bigint")
    if latest is not None:
        before = latest.agg(F.max_by("state", "position")).first()[0]
        merged = spark.read.schema(FILES).parquet(f"{before}/files")
        if merged.join(files, files.columns, "left_anti").isEmpty():
            new, held = files.join(merged, files.columns, "left_anti"), spark.read.schema(PAIRS).parquet(f"{before}/pairs")
    raw = spark.read.schema(TABLES[TABLE]).parquet(*[r["path"] for r in new.select("path").collect()])
    touched = raw.select("pair").distinct()
    rows = ops.dedupe_bars(raw)
    if held is not None:
        rows = ops.newest_copies(rows.unionByName(held_bars(spark, base, held.join(touched, "pair", "left_semi"))))
    sinks.overwrite_partitions(rows, f"{base}/bars/generation={attempt}", ["pair"], ["date"], ops.task_count(raw))
    pairs = touched.withColumn("generation", F.lit(attempt))
    sinks.overwrite_table(pairs if held is None else pairs.unionByName(held.join(touched, "pair", "left_anti")), f"{state}/{attempt}/pairs")
    sinks.overwrite_table(files, f"{state}/{attempt}/files")
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{state}/done")
    position = 0 if latest is None else latest.count()
    spark.createDataFrame([(f"{state}/{attempt}", position)], "state string, position bigint").write.mode("append").parquet(f"{base}/latest")

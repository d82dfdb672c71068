"""Read the stored tables by name with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections on it reach the Parquet scan."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def source_files(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """The files that hold the named tables now: path, length and modificationTime. Nothing is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([table_path(root, n) for n in names]).select("path", "length", "modificationTime"))


def source_digest(spark: SparkSession, root: str, *names: str) -> str:
    """Digest of the files that hold the named tables now: their paths, sizes and modification times.

    A new, replaced or removed file changes it. Spark lists the files without opening them, and only
    their number and the XOR of their hashes reach the driver.
    """
    row = source_files(spark, root, *names).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x")).first()
    return f"{row['n']}-{(row['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Ask the path's Hadoop file system, so local, HDFS and object-store paths all work."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of one table: every Parquet file under it is one arrival.

    A table stored as a single file is matched through a one-file glob, since the
    file source watches folders and patterns rather than plain files.
    """
    path = table_path(root, name)
    if not is_directory(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)

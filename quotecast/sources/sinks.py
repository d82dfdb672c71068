"""Writers of the stored tables and their read-back.

Partitioned tables are replaced partition by partition (dynamic overwrite), so a
rerun replaces exactly the partitions it writes and leaves the rest intact.
History tables (the model registry, backtests, selections, forecasts) have one folder
in force per run; a repeated run puts another in its place, so it adds nothing twice.
Rows are hash-partitioned by the partition columns before writing, which gives
one file per table partition, sorted by date inside.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.sources.tables import is_directory

PUBLISHED = "name string, folder string, position bigint"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         sort_cols: Sequence[str] = (), tasks: int | None = None) -> None:
    """Replace the table partitions present in ``df``; other partitions stay. ``tasks`` tells how many tasks write."""
    parts = list(partition_cols)
    dealt = df.repartition(*parts) if tasks is None else df.repartition(tasks, *parts)
    ordered = dealt.sortWithinPartitions(*parts, *sort_cols)
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def overwrite_table(df: DataFrame, path: str, sort_cols: Sequence[str] = (), partition_cols: Sequence[str] = (),
                    tasks: int | None = None) -> None:
    """Replace a whole table, partitions that ``df`` no longer has included. ``tasks`` tells how many tasks write partitions."""
    parts = list(partition_cols)
    out = df.repartition(*parts) if parts and tasks is None else df.repartition(tasks, *parts) if parts else df
    out = out.sortWithinPartitions(*parts, *sort_cols) if parts or sort_cols else out
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored table, or None when it was never written."""
    if not is_directory(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_run(df: DataFrame, path: str, run: str, schema: T.StructType,
                partition_cols: Sequence[str] = (), sort_cols: Sequence[str] = ()) -> DataFrame:
    """Store one run's rows of a history table and return exactly them.

    Repeating a run replaces what it stored before, rows that it no longer has included; other runs stay as
    they are. The rows are written to a fresh folder, which counts once the table's list names it, so a stop at
    any point leaves the old rows or the new ones.
    """
    spark, folder, parts = df.sparkSession, f"{run}~{uuid.uuid4().hex}", list(partition_cols)
    rows = with_columns_of(df, schema)
    if parts:
        # Many small folders take long to write. With a given number of tasks they aren't left to a single one for their few bytes.
        rows = rows.repartition(4 * spark.sparkContext.defaultParallelism, *parts).sortWithinPartitions(*parts, *sort_cols)
    rows.write.partitionBy(*parts).parquet(f"{path}/run={folder}")
    publish_folder(spark, path, run, folder)
    return spark.read.schema(schema).parquet(f"{path}/run={folder}").select(*schema.fieldNames())


def publish_folder(spark: SparkSession, path: str, run: str, folder: str) -> None:
    """Name the folder that holds a run's rows from now on. One small file is added, which Spark moves into place at once."""
    position = published_folders(spark, path).agg(F.coalesce(F.max("position") + 1, F.lit(0))).first()[0]
    entry = spark.createDataFrame([(run, folder, position)], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{path}-published")


def published_folders(spark: SparkSession, path: str) -> DataFrame:
    """The folder in force of each run of a history table: (name, folder, position)."""
    listed = read_stored(spark, f"{path}-published", PUBLISHED)
    if listed is None:
        return spark.createDataFrame([], PUBLISHED)
    return listed.groupBy("name").agg(F.max_by("folder", F.struct("position", "folder")).alias("folder"), F.max("position").alias("position"))


def read_run(spark: SparkSession, path: str, run: str, schema: T.StructType) -> DataFrame:
    """The rows that one run stored in a history table."""
    row = published_folders(spark, path).where(F.col("name") == run).first()
    return spark.read.schema(schema).parquet(f"{path}/run={row['folder'] if row else run}")


def read_runs(spark: SparkSession, path: str, schema: T.StructType, but: str | None = None) -> DataFrame | None:
    """The rows of all runs of a history table except run ``but``; None when nothing was stored yet.

    A folder named like its run, without an entry in the list, is from before the list existed and counts too.
    """
    full = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    stored = read_stored(spark, path, full)
    if stored is None:
        return None
    named = stored.withColumn("_name", F.substring_index("run", "~", 1)).where(~F.col("_name").eqNullSafe(F.lit(but)))
    listed = published_folders(spark, path).select(F.col("name").alias("_name"), F.col("folder").alias("_folder"))
    return named.join(listed, "_name", "left").where(F.col("run") == F.coalesce("_folder", "_name")).select(*schema.fieldNames())


def with_columns_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema, filling absent ones with NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])

"""Where jobs keep their tables, and the single run timestamp they share.

Jobs that must persist results (feature tables, snapshots, the model registry,
forecasts) write below one shared folder. On a cluster that is the folder named
by ``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_FOLDER = "quotecast-store"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="quotecast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def build_digest() -> str:
    """Digest of this library's source, so tables written by other builds stay apart."""
    package = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                h.update(os.path.relpath(path, package).encode())
                with open(path, "rb") as f:
                    h.update(f.read())
    return h.hexdigest()[:12]


BUILD = build_digest()


def source_key(spark: SparkSession, source: str) -> str:
    """Hash of an input folder's full address, the same from every working directory."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return hashlib.sha1(full.toString().encode()).hexdigest()[:12]


def store_root(spark: SparkSession, source: str) -> str:
    """Folder holding the tables derived from one input folder by this build.

    Keyed by a hash of the input path, so stores built from different inputs never
    mix, while reruns over the same input find and replace their own tables.
    """
    return f"{checkpoint_root(spark)}/{STORE_FOLDER}/{BUILD}/{source_key(spark, source)}"


def history_root(spark: SparkSession, source: str) -> str:
    """Folder holding what runs over one input folder published: models, scores, selections, forecasts.

    It doesn't depend on the build, so an upgraded library still finds every stored version.
    """
    return f"{checkpoint_root(spark)}/{STORE_FOLDER}/history/{source_key(spark, source)}"


def run_timestamp(value: datetime | str) -> datetime:
    """Normalise a run time to an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def latest_ingest_run(snapshots: DataFrame) -> datetime:
    """Default run time of a daily cycle: the last second of the newest snapshot's UTC day.

    A run on that instant sees every stored snapshot and nothing later. Only one
    aggregated value reaches the driver.
    """
    row = snapshots.agg(F.max("ingest_date").alias("d")).first()
    return end_of_ingest_day(None if row is None else row["d"])


def end_of_ingest_day(ingest_date: str | None) -> datetime:
    """The last second of an ingest day written YYYY-MM-DD; the epoch when there is none."""
    if ingest_date is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    day = datetime.strptime(ingest_date, "%Y-%m-%d").replace(tzinfo=timezone.utc)
    return day.replace(hour=23, minute=59, second=59)

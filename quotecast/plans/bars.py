"""Jobs over the raw daily snapshots: cleaning, features and snapshot audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import bars as ops
from quotecast.plans.merged_bars import newest_bars
from quotecast.schemas import FEATURES
from quotecast.session import store_root
from quotecast.sources import sinks
from quotecast.sources.tables import is_directory, read_table, source_digest

BAR_COLUMNS = ("pair", "date", "ingest_date", "open", "high", "low", "close")
AS_OF = "2024-11-15"
REFRESH_CUTOFF = "2024-12-01"


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_daily_snapshots")


def cast_bar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its bar date parsed; malformed dates become NULL."""
    return ops.cast_bar_dates(snapshots(spark, root))


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per pair and date across snapshots, newest snapshot first, before validation."""
    return ops.dedupe_bars(snapshots(spark, root)).select(*BAR_COLUMNS)


def filter_valid_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily bars: newest copy per pair and date, kept if its prices are valid."""
    return ops.clean_bars(snapshots(spark, root)).select(*BAR_COLUMNS)


def features_path(spark: SparkSession, root: str) -> str:
    return f"{store_root(spark, root)}/features"


def write_features(features: DataFrame, path: str, tasks: int | None = None) -> None:
    """Replace the feature partitions of the pairs in ``features``; rows sorted by date."""
    sinks.overwrite_partitions(features, path, ["pair"], ["date"], tasks)


def rebuild_features(raw: DataFrame, path: str) -> None:
    """Store the features of every pair in ``raw``, also of those that have none left."""
    write_features(with_markers(ops.daily_features(raw), raw.select("pair").distinct()), path, ops.task_count(raw))


def with_markers(features: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add one NULL-dated row per pair, so that the old partition of a pair without features is replaced too."""
    return features.unionByName(pairs, allowMissingColumns=True)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature rows; the NULL-dated row that marks each pair as written is left out."""
    return spark.read.schema(FEATURES).parquet(path).where(F.col("date").isNotNull()).select(
        *ops.FEATURE_COLUMNS)


def load_series(spark: SparkSession, path: str, pairs: list[str] | None = None,
                value: str = "close") -> DataFrame:
    """``(pair, date, value)`` from a stored feature table, in date order within each pair.

    A pair filter is a filter on the table's partition column, so only those
    pairs' folders are read.
    """
    feats = read_features(spark, path)
    if pairs is not None:
        feats = feats.where(F.col("pair").isin(*pairs))
    return feats.select("pair", "date", value).sortWithinPartitions("pair", "date")


def preprocess_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every pair's feature table from all snapshots, store it by pair, return it.

    The stored table is partitioned by pair and each partition is replaced as a
    whole. Pairs that are not in this run's input keep their stored rows, which are not returned.
    """
    raw = snapshots(spark, root)
    path = features_path(spark, root)
    rebuild_features(raw, path)
    features = read_features(spark, path).join(raw.select("pair").distinct(), "pair", "left_semi")
    sinks.overwrite_table(row_counts(raw, features), f"{path}_row_counts")
    return features


def row_counts(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Per pair, the snapshot rows read and the feature rows kept."""
    read = raw.groupBy("pair").agg(F.count(F.lit(1)).alias("rows_read"))
    kept = features.groupBy("pair").agg(F.count(F.lit(1)).alias("rows_kept"))
    return read.join(kept, "pair", "left").select("pair", "rows_read", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"))


def preprocess_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and kept per pair, as the last feature rebuild counted them."""
    return spark.read.parquet(f"{features_path(spark, root)}_row_counts")


def built_per_snapshot_state(spark: SparkSession, root: str, name: str, build,
                             digest: str | None = None) -> DataFrame:
    """``build(snapshots)`` for the snapshots as they are now: computed once, then read back.

    The result is stored, sorted by pair, under a digest of the snapshot files, so a
    changed snapshot set gets a fresh build and an unchanged one is never
    rebuilt; jobs downstream read this compact table instead of deduplicating
    every raw snapshot again. Every attempt has a folder of its own, and a marker
    written afterwards names the finished ones, so attempts that stop part way or
    run at the same time don't disturb each other. Pairs have no folders of their own: jobs read
    all of them, and listing very many folders takes longer than reading. A caller that already holds
    the snapshots' ``source_digest`` passes it.
    """
    raw = snapshots(spark, root)
    result = build(raw)
    path = f"{store_root(spark, root)}/{name}_by_source/{digest or source_digest(spark, root, 'fx_daily_snapshots')}"
    if not is_directory(spark, f"{path}.done"):
        attempt = uuid.uuid4().hex
        sinks.overwrite_table(result, f"{path}/{attempt}", ["pair", "date"])
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{path}.done")
    finished = spark.read.schema("attempt string").parquet(f"{path}.done").agg(F.min("attempt")).first()[0]
    return spark.read.schema(result.schema).parquet(f"{path}/{finished}").select(*result.columns)


def current_features(spark: SparkSession, root: str, digest: str | None = None) -> DataFrame:
    """The feature table of all stored snapshots, built from the clean bars once per snapshot state."""
    return built_per_snapshot_state(spark, root, "features", lambda raw: ops.features_of_clean(
        current_clean_bars(spark, root, digest).repartition(ops.task_count(raw), "pair")), digest)


def current_clean_bars(spark: SparkSession, root: str, digest: str | None = None) -> DataFrame:
    """The clean daily bars of all stored snapshots. Snapshot files that were read before aren't read again."""
    return ops.filter_valid_bars(newest_bars(spark, root, digest))


def features_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The feature table as it stood on ``as_of``: only snapshots ingested by then."""
    raw = snapshots(spark, root).where(F.col("ingest_date") <= F.lit(as_of))
    return ops.daily_features(raw).drop("from_symbol", "to_symbol")


def incremental_features_refresh(spark: SparkSession, root: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Bring a feature table built from snapshots before ``cutoff`` up to date.

    The starting table is built from the older snapshots and stored. Pairs with
    snapshot rows on or after ``cutoff`` are recomputed from all their rows and
    their partitions replaced, which inserts, updates and deletes their rows in
    one step; other pairs' partitions are not rewritten. Rerunning replaces the
    same partitions with the same rows.
    """
    raw = snapshots(spark, root)
    path = f"{store_root(spark, root)}/features_incremental"
    initial = ops.daily_features(raw.where(F.col("ingest_date") < F.lit(cutoff)))
    sinks.overwrite_table(initial, path, ["date"], ["pair"], ops.task_count(raw))
    return refresh_features(raw, path, F.col("ingest_date") >= F.lit(cutoff))


def refresh_features(raw: DataFrame, path: str, arrived) -> DataFrame:
    """Recompute the pairs having rows matching ``arrived`` and merge them into the table at ``path``."""
    touched = raw.where(arrived).select("pair").distinct()
    recomputed = ops.daily_features(raw.join(touched, "pair", "left_semi"))
    write_features(with_markers(recomputed, touched), path, ops.task_count(raw))
    return read_features(raw.sparkSession, path)


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pair and snapshot: raw rows, bad dates, weekend dates, invalid prices and repeats."""
    return ops.bar_quality_report(snapshots(spark, root))


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close was revised between snapshots, first and last delivered values."""
    return ops.snapshot_revisions(snapshots(spark, root))


def late_arriving_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars missing from snapshots that should already have held them."""
    return ops.late_arriving_bars(snapshots(spark, root))


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's rows, distinct valid dates and covered date range."""
    return ops.snapshot_inventory(snapshots(spark, root))


def ingest_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: raw rows, snapshots, clean bars and feature rows."""
    return ops.ingest_row_counts(snapshots(spark, root), current_clean_bars(spark, root),
                                 current_features(spark, root))


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's clean history: date range, bars and bar-to-bar return mean and spread."""
    return ops.series_summary(current_clean_bars(spark, root))


def missing_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays inside each pair's clean history without a clean bar."""
    return ops.missing_weekdays(current_clean_bars(spark, root))

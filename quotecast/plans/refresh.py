"""New quotes to features in one step: ingest the daily responses beside the stored snapshots and rebuild what they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import bars as ops
from quotecast.plans import bars
from quotecast.plans.payloads import RAW_SNAPSHOTS, quote_payloads, write_raw_snapshots
from quotecast.session import store_root
from quotecast.sources import payloads as payload_ops
from quotecast.sources import sinks
from quotecast.sources.tables import source_digest


def lay_over(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored snapshots of the pairs in ``new``, with whole days replaced by those in ``new``.

    A day of a pair is replaced even if its new snapshot holds only a row without a date, which marks it as empty.
    """
    days = new.select("pair", "ingest_date").distinct()
    kept = stored.join(days.select("pair").distinct(), "pair", "left_semi").join(days, ["pair", "ingest_date"], "left_anti")
    return kept.unionByName(new.where(F.col("date").isNotNull()).select(*stored.columns))


def refresh_features_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored quote responses and bring the feature table up to date with them.

    Only pairs with new snapshots are recomputed, from their stored and new rows; the others keep the features that
    the stored snapshots gave. Snapshots, rejected responses, recomputed features and row counts are stored under a
    digest of both input tables, so a second run over the same input replaces them with equal rows.
    """
    path = f"{store_root(spark, root)}/refreshed/{source_digest(spark, root, 'quote_payloads', 'fx_daily_snapshots')}"
    payloads = quote_payloads(spark, root)
    sinks.overwrite_table(payload_ops.rejected_payloads(payloads.where(F.col("function") == payload_ops.DAILY)), f"{path}/rejected")
    write_raw_snapshots(payload_ops.daily_snapshot_rows(payloads), f"{path}/snapshots")
    new = spark.read.schema(RAW_SNAPSHOTS).parquet(f"{path}/snapshots")
    touched = new.select("pair").distinct()
    recomputed = ops.daily_features(lay_over(bars.snapshots(spark, root), new))
    bars.write_features(bars.with_markers(recomputed, touched), f"{path}/features")
    own = bars.read_features(spark, f"{path}/features")
    features = own.unionByName(bars.current_features(spark, root).join(touched, "pair", "left_anti"))
    ingested = new.groupBy("pair").agg(F.count("date").alias("rows_ingested"))
    kept = features.groupBy("pair").agg(F.count(F.lit(1)).alias("feature_rows"))
    counts = ingested.join(kept, "pair", "full").select("pair", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_ingested", "feature_rows")])
    sinks.overwrite_table(counts, f"{path}/row_counts")
    return features

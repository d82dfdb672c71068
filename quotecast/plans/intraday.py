"""Jobs over the stored intraday bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import intraday as ops
from quotecast.session import store_root
from quotecast.sources import sinks
from quotecast.sources.tables import read_table


def intraday_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """One valid bar per symbol, interval and timestamp."""
    return ops.clean_intraday(read_table(spark, root, "intraday_bars"))


def intraday_to_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean intraday bars resampled to one daily bar per symbol, interval and date."""
    return ops.daily_bars(ops.clean_intraday(read_table(spark, root, "intraday_bars")))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's realised daily volatility from consecutive clean bars of the same day."""
    return ops.realized_volatility(ops.clean_intraday(read_table(spark, root, "intraday_bars")))


def preprocess_intraday_features(spark: SparkSession, root: str) -> DataFrame:
    """The intraday feature table per symbol and interval, stored apart from the daily features."""
    path = f"{store_root(spark, root)}/intraday_features"
    features = ops.intraday_features(ops.clean_intraday(read_table(spark, root, "intraday_bars")))
    sinks.overwrite_table(features, path, ["timestamp"], ["symbol", "interval"])
    return spark.read.schema(features.schema).parquet(path).select(*features.columns)

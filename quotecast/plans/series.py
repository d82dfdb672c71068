"""Jobs giving series views of the feature table: calendar, window, returns, baseline pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import series as ops
from quotecast.plans.bars import current_features


def features(spark: SparkSession, root: str) -> DataFrame:
    """The feature rows of all stored snapshots, built once per snapshot state."""
    return current_features(spark, root)


def daily_calendar_series(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's closes on a full daily calendar from first to last feature date; gaps NULL."""
    return ops.daily_calendar(features(spark, root))


def training_window(spark: SparkSession, root: str, years: int = 5) -> DataFrame:
    """The calendar series cut to the last date's year and the four years before it."""
    return ops.training_window(ops.daily_calendar(features(spark, root)), years)


def calendar_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log returns between adjacent calendar days, the model input."""
    return ops.calendar_log_returns(features(spark, root))


def naive_one_step(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Recent closes paired with the previous calendar day's close."""
    return ops.naive_one_step(features(spark, root), days)


def last_observation(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's last feature date and close."""
    return ops.last_observation(features(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Tail and median quantiles of each pair's daily log returns, within 1% rank error."""
    return ops.return_quantiles(features(spark, root))

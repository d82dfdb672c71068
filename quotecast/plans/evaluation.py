"""Jobs that judge features and forecasts by what followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators.regression import regress_next_return
from quotecast.operators.replay import replay_forecasts
from quotecast.plans import bars


def next_day_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Whether a day's features predict the next bar's return better than no change does, per pair."""
    return regress_next_return(bars.current_features(spark, root))


def replay_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Every past daily run's forecasts, made from the snapshots of its time, against the closes that followed."""
    return replay_forecasts(bars.snapshots(spark, root), bars.current_clean_bars(spark, root))

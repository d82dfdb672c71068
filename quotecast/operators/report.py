"""The forecast-versus-actual table behind the chart of each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions.parsing import utc_date

HISTORY_DAYS = 120


def report_forecasts(active: DataFrame, current: DataFrame) -> DataFrame:
    """Every model's current forecast made on the UTC day of each pair's active selection."""
    sel = active.select("pair", utc_date("selected_at").alias("run_date"), "selected_model")
    return current.join(sel, ["pair", "run_date"]).select(
        "pair", "model", "run_date", "step", "mean", "lower", "upper", "selected_model")


def forecast_report(calendar: DataFrame, fetched: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Recent actuals (NULL on gap days) stacked with each dated forecast and its band.

    Only pairs with a forecast on their selection's day and a calendar series
    appear. Forecast step h is dated last_date + h days, weekends included.
    """
    last = calendar.groupBy("pair").agg(F.max("date").alias("last_date"))
    winners = fetched.select("pair", F.col("selected_model").alias("winner")).distinct()
    pairs = last.join(winners, "pair")
    actual = calendar.join(pairs, "pair").where(
        F.col("date") > F.date_sub("last_date", history_days)).select(
        "pair", "date", F.lit("ACTUAL").alias("kind"), F.col("close").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "winner",
    )
    dated = fetched.join(pairs, "pair").select(
        "pair", F.date_add("last_date", F.col("step").cast("int")).alias("date"),
        F.col("model").alias("kind"), F.col("mean").alias("value"), "lower", "upper", "winner",
    )
    return actual.unionByName(dated)

"""Price forecasts from both models, and their scoring against realised closes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.parsing import is_nan_safe, utc_date

KEYS = ("pair",)
NAIVE_HORIZON = 10
ARMA_HORIZON = 14


def _stamp(df: DataFrame, model: str, run_ts) -> DataFrame:
    ts = F.lit(run_ts).cast("timestamp")
    return df.select(
        F.lit(model).alias("model"), "pair", utc_date(ts).alias("run_date"), ts.alias("run_timestamp"),
        F.col("step").cast("bigint"), "mean", "lower", "upper",
    )


def forecast_naive(last_obs: DataFrame, run_ts, horizon: int = NAIVE_HORIZON) -> DataFrame:
    """Repeat each pair's last close for steps 1..horizon; lower = mean = upper."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    steps = last_obs.select(
        "pair", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        F.col("last_close").alias("mean"), F.col("last_close").alias("lower"),
        F.col("last_close").alias("upper"),
    )
    return _stamp(steps, "NAIVE", run_ts)


def forecast_arma(return_forecast: DataFrame, last_obs: DataFrame, run_ts, model: str = "SARIMA") -> DataFrame:
    """Price path c * exp(running sum) of the return mean, lower and upper bounds.

    Summing each step's bounds widens the band about linearly in h; it is the
    stored band of this service, not an 80% price interval.
    """
    w = Window.partitionBy("pair").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = return_forecast.join(last_obs.select("pair", "last_close"), "pair")
    prices = joined.select(
        "pair", "step",
        (F.col("last_close") * F.exp(F.sum("mean").over(w))).alias("mean"),
        (F.col("last_close") * F.exp(F.sum("lower").over(w))).alias("lower"),
        (F.col("last_close") * F.exp(F.sum("upper").over(w))).alias("upper"),
    )
    return _stamp(prices, model, run_ts)


def forecast_origins(runs: DataFrame, clean: DataFrame) -> DataFrame:
    """For each (pair, run_date), the second-newest clean bar dated before run_date.

    Runs and bars of a pair are merged in date order; each bar carries the date
    of the bar before it, and a run takes that value from the latest bar
    preceding it. This is an as-of lookup with one window per pair, linear in
    bars plus runs, with no pairing of runs and bars.
    """
    w = Window.partitionBy("pair").orderBy("date")
    bars = clean.select(
        "pair", "date", F.lit(0).alias("_is_run"),
        F.lag("date").over(w).alias("_prev_bar"), F.lit(None).cast("date").alias("run_date"),
    )
    run_rows = runs.select(
        "pair", F.col("run_date").alias("date"), F.lit(1).alias("_is_run"),
        F.lit(None).cast("date").alias("_prev_bar"), "run_date",
    )
    # A run sorts before bars of its own day, so only bars strictly earlier count.
    before = Window.partitionBy("pair").orderBy(F.col("date"), F.col("_is_run").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = bars.unionByName(run_rows).select(
        "pair", "run_date", "_is_run",
        F.last(F.when(F.col("_is_run") == 0, F.struct(F.col("_prev_bar").alias("p"))), ignorenulls=True)
        .over(before).alias("_latest"),
    )
    return merged.where((F.col("_is_run") == 1) & F.col("_latest.p").isNotNull()).select(
        "pair", "run_date", F.col("_latest.p").alias("origin"))


def realized_accuracy(current: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per stored forecast step whose target day has a clean close.

    ``target_date = origin + step`` days; ``inside`` is NULL when a bound is NaN.
    """
    runs = current.select("pair", "run_date").distinct()
    origins = forecast_origins(runs, clean)
    targets = current.join(origins, ["pair", "run_date"]).withColumn(
        "target_date", F.date_add("origin", F.col("step").cast("int")))
    closes = clean.select("pair", F.col("date").alias("target_date"), F.col("close").alias("actual"))
    scored = targets.join(closes, ["pair", "target_date"])
    nan_band = is_nan_safe("lower") | is_nan_safe("upper")
    return scored.select(
        "model", "pair", "run_date", "step", "target_date", F.col("mean").alias("predicted"), "actual",
        F.abs(F.col("actual") - F.col("mean")).alias("abs_error"),
        F.when(~nan_band, (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper")))
        .alias("inside"),
    )


def interval_coverage(realized: DataFrame) -> DataFrame:
    """Per model and step: scored rows, hits inside the band, coverage, mae and mean relative error."""
    return realized.groupBy("model", "step").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("inside"), 1)).alias("inside"),
        F.try_divide(F.count(F.when(F.col("inside"), 1)), F.count("inside")).alias("coverage"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.try_divide(F.col("abs_error"), F.col("actual"))).alias("mean_relative_error"),
    )


def error_quantiles(realized: DataFrame, probs: Sequence[float] = (0.5, 0.9),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of relative errors per model and step (rank error <= n / accuracy)."""
    rel = F.try_divide(F.col("abs_error"), F.col("actual"))
    agg = realized.groupBy("model", "step").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(rel, list(probs), accuracy).alias("_q"))
    names = [f"p{round(p * 100):02d}" for p in probs]
    return agg.select("model", "step", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

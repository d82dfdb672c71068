"""Queries over the stored history: model registry, backtests, selections, forecasts.

These tables hold a handful of rows per pair and run. Each query is a grouped
aggregate or a top-1 window per key; exact repeats are harmless because every
tie-break is fully specified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.parsing import is_nan_safe

REQUIRED_MODELS = ("NAIVE", "SARIMA")
EXPECTED_STEPS = {"SARIMA": 14, "NAIVE": 10}


def top_one(df: DataFrame, keys: Sequence[str], *order) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_models(registry: DataFrame) -> DataFrame:
    """Each pair's newest usable model: highest version with status 'ok', later trained_at on a repeat."""
    ok = registry.where(F.col("status") == "ok")
    return top_one(ok, ["pair"], F.col("version").desc(), F.col("trained_at").desc())


def next_model_version(registry: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """``last_version`` (largest stored, whatever its status) and ``next_version`` per pair.

    Gaps are never reused. ``series`` adds pairs that have data but no model yet.
    """
    last = registry.groupBy("pair").agg(F.max("version").alias("last_version"))
    if series is not None:
        last = series.select("pair").distinct().join(last, "pair", "full")
    return last.select(
        "pair", F.col("last_version").cast("int"),
        (F.coalesce(F.col("last_version"), F.lit(0)) + 1).cast("int").alias("next_version"),
    )


def version_conflicts(registry: DataFrame) -> DataFrame:
    """Per pair: rows, largest version, version gaps, repeated versions and failed fits."""
    per_version = registry.groupBy("pair", "version").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("status") != "ok", 1)).alias("_failed"))
    return per_version.groupBy("pair").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.max("version").cast("int").alias("max_version"),
        (F.greatest(F.max("version"), F.lit(0))
         - F.count(F.when((F.col("version") >= 1), 1))).cast("bigint").alias("missing_versions"),
        F.count(F.when(F.col("_n") > 1, 1)).cast("bigint").alias("repeated_versions"),
        F.sum("_failed").cast("bigint").alias("failed"),
    )


def model_parameter_drift(registry: DataFrame) -> DataFrame:
    """Change of phi, theta and sigma2 between consecutive usable versions of each pair."""
    ok = registry.where(F.col("status") == "ok")
    w = Window.partitionBy("pair").orderBy("version", "trained_at")
    prev = ok.select(
        "pair", "version", "trained_at",
        F.lag("version").over(w).alias("prev_version"),
        (F.col("phi") - F.lag("phi").over(w)).alias("phi_change"),
        (F.col("theta") - F.lag("theta").over(w)).alias("theta_change"),
        F.try_divide(F.col("sigma2"), F.lag("sigma2").over(w)).alias("sigma2_ratio"),
        F.row_number().over(w).alias("_pos"),
    )
    return prev.where(F.col("_pos") > 1).drop("_pos")


def latest_backtests(backtests: DataFrame) -> DataFrame:
    """The current backtest of each pair and model, metrics flattened.

    Latest ``run_timestamp`` wins; among different rows sharing it, the lower mae
    (NULL last). Remaining ties are exact repeats or differ only in fields that
    order after mae, which are also compared so the choice is deterministic.
    """
    flat = backtests.select(
        "pair", "model", "model_version", "backtest_days",
        F.col("metrics.mae").alias("mae"), F.col("metrics.rmse").alias("rmse"),
        F.col("metrics.mape").alias("mape"), F.col("metrics.observations").alias("observations"),
        "run_timestamp",
    )
    return top_one(
        flat, ["pair", "model"], F.col("run_timestamp").desc(), F.col("mae").asc_nulls_last(),
        F.col("rmse").asc_nulls_last(), F.col("mape").asc_nulls_last(),
        F.col("observations").desc_nulls_last(), F.col("model_version").desc_nulls_last(),
        F.col("backtest_days").desc_nulls_last(),
    )


def missing_candidates(series: DataFrame, current: DataFrame,
                       models: Sequence[str] = REQUIRED_MODELS) -> DataFrame:
    """Pairs and required models lacking a usable current score, with the reason.

    ``current`` is ``latest_backtests`` output. Each pair is crossed with the
    short, fixed list of required models, never with other pairs.
    """
    required = series.select("pair").distinct().select(
        "pair", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    scores = current.select("pair", "model", "mae", F.lit(True).alias("_present"))
    reason = (
        F.when(F.col("_present").isNull(), F.lit("no_backtest"))
        .when(F.col("mae").isNull() | is_nan_safe("mae"), F.lit("null_metric"))
    )
    joined = required.join(scores, ["pair", "model"], "left")
    return joined.select("pair", "model", reason.alias("reason")).where(F.col("reason").isNotNull())


def active_selection(selections: DataFrame) -> DataFrame:
    """Each pair's most recent selection; on a shared time the smaller model name wins."""
    return top_one(
        selections, ["pair"], F.col("selected_at").desc(), F.col("selected_model").asc(),
        F.col("metric_value").asc_nulls_last(), F.col("metric").asc(), F.col("model_path").asc(),
    )


def selection_changes(selections: DataFrame) -> DataFrame:
    """Per pair: distinct selections, winner switches, current winner and time span."""
    rows = selections.distinct()
    w = Window.partitionBy("pair").orderBy("selected_at", "selected_model")
    marked = rows.select(
        "pair", "selected_at", "selected_model",
        F.when(F.lag("selected_model").over(w) != F.col("selected_model"), 1).otherwise(0).alias("_changed"),
    )
    return marked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("selections"),
        F.sum("_changed").cast("bigint").alias("changes"),
        F.max_by("selected_model", F.struct(F.col("selected_at"), F.col("selected_model"))).alias("current_model"),
        F.min("selected_at").alias("first_selected_at"),
        F.max("selected_at").alias("last_selected_at"),
    )


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows of each model, pair and run date's latest run; earlier same-day runs drop."""
    latest = Window.partitionBy("model", "pair", "run_date")
    return (forecasts.withColumn("_latest", F.max("run_timestamp").over(latest))
            .where(F.col("run_timestamp") == F.col("_latest")).drop("_latest"))


def forecast_quality_report(forecasts: DataFrame) -> DataFrame:
    """Per stored run: steps present, steps missing, NaN rows and bands not containing their mean."""
    expected = F.when(F.col("model") == "SARIMA", F.lit(EXPECTED_STEPS["SARIMA"])).when(
        F.col("model") == "NAIVE", F.lit(EXPECTED_STEPS["NAIVE"]))
    nan_row = is_nan_safe("mean") | is_nan_safe("lower") | is_nan_safe("upper")
    exp = expected.cast("bigint")
    per_run = forecasts.groupBy("model", "pair", "run_timestamp").agg(
        F.max("run_date").alias("run_date"),
        F.count_distinct("step").alias("steps"),
        F.count_distinct(F.when((F.col("step") >= 1) & (F.col("step") <= exp), F.col("step"))).alias("_in_range"),
        F.count(F.when(nan_row, 1)).alias("nan_values"),
        F.count(F.when(~nan_row & ~((F.col("lower") <= F.col("mean")) & (F.col("mean") <= F.col("upper"))), 1))
        .alias("disordered"),
    )
    return per_run.select(
        "model", "pair", "run_timestamp", "run_date", exp.alias("expected_steps"), "steps",
        F.when(exp.isNotNull(), exp - F.col("_in_range")).alias("missing_steps"),
        "nan_values", "disordered",
    )

"""Jobs over the stored history tables: model registry, backtests, selections, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import arma
from quotecast.operators import registry as ops
from quotecast.operators import report
from quotecast.plans.series import features
from quotecast.sources.tables import read_table

MODEL_COLUMNS = ("pair", "model", "version", "seasonal_order", "trained_at", "n_obs", "phi", "theta",
                 "sigma2", "loglik", "next_mean", "next_var_ratio")


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's newest usable fitted model."""
    return ops.latest_models(read_table(spark, root, "model_versions")).select(*MODEL_COLUMNS)


def next_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's next model version number; gaps left by deletions are not reused."""
    return ops.next_model_version(read_table(spark, root, "model_versions"), features(spark, root))


def version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registry audit per pair: gaps, repeated versions and failed fits."""
    return ops.version_conflicts(read_table(spark, root, "model_versions"))


def model_parameter_drift(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient and variance changes between consecutive usable versions."""
    return ops.model_parameter_drift(read_table(spark, root, "model_versions"))


def forecast_returns(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Return forecasts 1..horizon steps ahead from each pair's latest model, 80% interval."""
    models = ops.latest_models(read_table(spark, root, "model_versions"))
    return arma.forecast_returns(models, horizon)


def latest_backtests(spark: SparkSession, root: str) -> DataFrame:
    """The current stored backtest of each pair and model, metrics flattened."""
    return ops.latest_backtests(read_table(spark, root, "backtests"))


def missing_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Series that cannot be selected because a required model lacks a usable score."""
    series = read_table(spark, root, "fx_daily_snapshots").select("pair")
    return ops.missing_candidates(series, ops.latest_backtests(read_table(spark, root, "backtests")))


def active_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's most recent selection."""
    return ops.active_selection(read_table(spark, root, "selections"))


def selection_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's selection history summarised."""
    return ops.selection_changes(read_table(spark, root, "selections"))


def current_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts keeping only each day's latest run."""
    return ops.current_forecasts(read_table(spark, root, "forecasts"))


def forecast_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing steps, NaN values and disordered bands per stored forecast run."""
    return ops.forecast_quality_report(read_table(spark, root, "forecasts"))


def read_report_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Every model's forecast made on the UTC day of each pair's active selection."""
    active = ops.active_selection(read_table(spark, root, "selections"))
    current = ops.current_forecasts(read_table(spark, root, "forecasts"))
    return report.report_forecasts(active, current)


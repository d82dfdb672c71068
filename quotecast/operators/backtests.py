"""Backtests of the baseline and the ARMA model, scored per series.

Each backtest is a window (to slice the test period) followed by one grouped
aggregate with partial aggregation; a series with nothing to score still gets a
row with ``observations = 0`` and NULL metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions.parsing import finite
from quotecast.operators.arma import step_mean
from quotecast.operators.series import trailing_rows

KEYS = ("pair",)
BACKTEST_DAYS = 180


def error_metrics(scored: DataFrame, keys: Sequence[str] = KEYS, actual: str = "actual",
                  predicted: str = "predicted", relative_mape: bool = True) -> DataFrame:
    """observations, mae, rmse (divisor n) and mape per series.

    ``mape`` is the mean absolute relative error as a fraction; with
    ``relative_mape=False`` it repeats mae, as stored for return-scale scores.
    """
    err = F.col(actual) - F.col(predicted)
    mae = F.avg(F.abs(err))
    mape = F.avg(F.abs(F.try_divide(err, F.col(actual)))) if relative_mape else mae
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"), mae.alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), mape.alias("mape"),
    )


def with_all_series(series: DataFrame, metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Left-join metrics to every series so unscored ones report 0 observations and NULLs."""
    joined = series.join(metrics, list(keys), "left")
    return joined.withColumn("observations", F.coalesce("observations", F.lit(0)).cast("bigint"))


def arma_test_rows(models: DataFrame, returns: DataFrame, days: int = BACKTEST_DAYS,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """The latest ``days`` returns of each modelled series paired with forecast step i.

    The i-th oldest test return gets ``predicted = next_mean * phi^(i-1)``, one
    multi-step forecast from the model's stored end state; dates are ignored and
    the model is not refit. Only pairs where both values are finite are kept.
    """
    m = models.where(F.col("phi").isNotNull() & F.col("next_mean").isNotNull()).select(
        *keys, "phi", "next_mean")
    test = trailing_rows(returns.select(*keys, "date", "log_return"), days, keys)
    rows = test.join(m, list(keys)).select(
        *keys, "step", "date", F.col("log_return").alias("actual"),
        step_mean(F.col("step")).alias("predicted"),
    )
    return rows.where(finite("actual") & finite("predicted"))


def backtest_arma(models: DataFrame, returns: DataFrame, days: int = BACKTEST_DAYS,
                  keys: Sequence[str] = KEYS, relative_mape: bool = False) -> DataFrame:
    """Score each series' latest model on its last ``days`` returns; mape repeats mae by default."""
    m = models.where(F.col("phi").isNotNull() & F.col("next_mean").isNotNull())
    scored = error_metrics(arma_test_rows(m, returns, days, keys), keys, relative_mape=relative_mape)
    out = with_all_series(m.select(*keys, F.col("version").alias("model_version")), scored, keys)
    return out.select(
        F.lit("SARIMA").alias("model"), *keys, F.col("model_version").cast("int"),
        F.lit(days).cast("int").alias("backtest_days"), "observations", "mae", "rmse", "mape",
    )


def backtest_naive(features: DataFrame, one_step: DataFrame, days: int = BACKTEST_DAYS,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Score the last-value baseline: one-step price errors over the last ``days`` calendar days."""
    scored = error_metrics(one_step, keys)
    out = with_all_series(features.select(*keys).distinct(), scored, keys)
    return out.select(
        F.lit("NAIVE").alias("model"), *keys, F.lit(None).cast("int").alias("model_version"),
        F.lit(days).cast("int").alias("backtest_days"), "observations", "mae", "rmse", "mape",
    )


def common_scale_backtest(features: DataFrame, returns: DataFrame, days: int = BACKTEST_DAYS,
                          keys: Sequence[str] = KEYS) -> DataFrame:
    """Score the baseline on the ARMA backtest's returns, predicting a zero return."""
    test = trailing_rows(returns.select(*keys, "date", "log_return"), days, keys)
    scored = test.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"), F.avg(F.abs("log_return")).alias("mae"),
        F.sqrt(F.avg(F.col("log_return") * F.col("log_return"))).alias("rmse"),
    )
    out = with_all_series(features.select(*keys).distinct(), scored, keys)
    return out.select(F.lit("NAIVE").alias("model"), *keys, "observations", "mae", "rmse")


def metrics_struct() -> F.Column:
    """The stored nested form of a backtest's scores."""
    return F.struct(
        F.col("mae").cast("double").alias("mae"), F.col("rmse").cast("double").alias("rmse"),
        F.col("mape").cast("double").alias("mape"),
        F.col("observations").cast("bigint").alias("observations"),
    )

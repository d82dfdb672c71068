"""ARMA(1,1) return models as Spark jobs: fit per series, rescore, forecast returns.

Fitting needs an iterative likelihood search, which built-in expressions cannot
express, so each series becomes one ``applyInPandas`` group running the NumPy
kernels of ``quotecast.functions.arma``. A group holds one series' training
returns, bounded by the training window (at most one row per calendar day of
five years). Data is hash-partitioned by series into an explicit number of
partitions first, so adaptive execution cannot merge the small shuffle into a
single task and serialise all fits. Forecasting from a fitted model is plain
column arithmetic and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions import arma as kernels

KEYS = ("pair",)
FIT_COLUMNS = ("status", "n_obs", "phi", "theta", "sigma2", "loglik", "next_mean", "next_var_ratio")
FIT_TYPES = ("string", "bigint", "double", "double", "double", "double", "double", "double")
STATE_COLUMNS = ("sigma2", "loglik", "next_mean", "next_var_ratio")


def _schema(keys: Sequence[str], names, types, key_types=None) -> str:
    key_types = key_types or ["string"] * len(keys)
    cols = [f"{k} {t}" for k, t in zip(keys, key_types)] + [f"{n} {t}" for n, t in zip(names, types)]
    return ", ".join(cols)


def fit_partitions(df: DataFrame) -> int:
    """Partitions for per-series model work: a few per core of the cluster."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def series_arrays(df: DataFrame, keys: Sequence[str], values: Sequence[str], order_by: str = "date",
                  where: dict[str, Column] | None = None) -> DataFrame:
    """One row per series holding its values as arrays in ``order_by`` order.

    The grouping runs as a partial-then-final aggregate. A series here is a
    training window or a test slice, so every array is bounded by the window
    length. ``where`` maps extra array names to row filters (for example the
    training and test parts of a holdout split).
    """
    parts = where or {"": F.lit(True)}
    aggs = []
    for suffix, cond in parts.items():
        entries = F.array_sort(F.collect_list(F.when(cond, F.struct(
            F.col(order_by).alias("k"), *[F.col(v).alias(v) for v in values]))))
        aggs.append(entries.alias(f"_e{suffix}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = list(keys)
    for suffix in parts:
        cols.append(F.transform(f"_e{suffix}", lambda e: e["k"]).alias(f"{order_by}{suffix}"))
        cols += [F.transform(f"_e{suffix}", _field(v)).alias(f"{v}{suffix}") for v in values]
    return grouped.select(*cols)


def _field(name: str):
    return lambda e: e[name]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over an explicit partition count.

    Adaptive execution never merges such a shuffle, so CPU-heavy per-series work
    runs on every core however small the input is in bytes.
    """
    return df.repartition(fit_partitions(df))


def fit_arma(returns: DataFrame, keys: Sequence[str] = KEYS, value: str = "log_return",
             order_by: str = "date") -> DataFrame:
    """Maximum-likelihood ARMA(1,1) per group of ``keys``; returns in ``order_by`` order.

    One output row per group with status, n_obs, phi, theta, sigma2, loglik,
    next_mean and next_var_ratio; fewer than ten returns or constant returns give
    status 'failed' with NULL parameters.
    """
    return fit_arma_arrays(series_arrays(returns, keys, [value], order_by), keys, value)


def fit_arma_arrays(series: DataFrame, keys: Sequence[str] = KEYS, value: str = "log_return") -> DataFrame:
    """``fit_arma`` for series that are arrays already, one row each."""
    keys = list(keys)
    key_types = [dict(series.dtypes)[k] for k in keys]
    rows = spread(series.select(*keys, value))

    def fit(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                row = {k: getattr(rec, k) for k in keys}
                row.update(kernels.fit_arma11(getattr(rec, value)))
                out.append(row)
            yield pd.DataFrame(out, columns=keys + list(FIT_COLUMNS))

    return rows.mapInPandas(fit, _schema(keys, FIT_COLUMNS, FIT_TYPES, key_types))


def rescore_arma(returns: DataFrame, models: DataFrame, keys: Sequence[str] = KEYS,
                 value: str = "log_return") -> DataFrame:
    """Likelihood, variance and end state of stored coefficients on current returns, no refit.

    ``models`` holds one row per series with ``phi`` and ``theta``. Series
    without returns get ``n_obs_now = 0`` and NULL state.
    """
    keys = list(keys)
    arrays = series_arrays(returns, keys, [value])
    rows = spread(models.select(*keys, "phi", "theta").join(arrays, keys, "left"))

    def score(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                xs = getattr(rec, value)
                xs = [] if xs is None else xs
                row = {k: getattr(rec, k) for k in keys}
                row["n_obs_now"] = len(xs)
                row.update(kernels.evaluate(xs, float(rec.phi), float(rec.theta)))
                out.append(row)
            yield pd.DataFrame(out, columns=keys + ["n_obs_now", *STATE_COLUMNS])

    key_types = [dict(returns.dtypes)[k] for k in keys]
    return rows.mapInPandas(
        score, _schema(keys, ["n_obs_now", *STATE_COLUMNS], ["bigint"] + ["double"] * 4, key_types))


def usable(models: DataFrame) -> DataFrame:
    """Models whose coefficients and end state are all present."""
    cond = F.lit(True)
    for c in ("phi", "theta", "sigma2", "next_mean", "next_var_ratio"):
        cond = cond & F.col(c).isNotNull()
    return models.where(cond)


def step_mean(step: Column) -> Column:
    """h-step conditional mean from the end state: next_mean * phi^(h-1)."""
    return F.col("next_mean") * F.pow(F.col("phi"), step - 1)


def step_variance(step: Column) -> Column:
    """h-step forecast variance of the ARMA(1,1) from its end state."""
    k = F.pow(F.col("phi"), 2 * (step - 1))
    phi, theta = F.col("phi"), F.col("theta")
    return F.col("sigma2") * (
        1 + F.pow(phi + theta, 2) * (1 - k) / (1 - phi * phi) + k * (F.col("next_var_ratio") - 1))


def forecast_returns(models: DataFrame, horizon: int = 14, z: float = kernels.Z_80,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Return forecasts for steps 1..horizon with a normal interval of half-width z * std_error."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    steps = usable(models).select(*keys, "version", "phi", "theta", "sigma2", "next_mean", "next_var_ratio",
                                  F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    h = F.col("_h")
    with_moments = steps.select(
        *keys, "version", h.cast("bigint").alias("step"), step_mean(h).alias("mean"),
        F.sqrt(step_variance(h)).alias("std_error"),
    )
    return with_moments.select(
        "*", (F.col("mean") - z * F.col("std_error")).alias("lower"),
        (F.col("mean") + z * F.col("std_error")).alias("upper"),
    )

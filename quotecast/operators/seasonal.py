"""The seasonal ARMA(1,1) x (1,1)_26 model as Spark jobs: fit per series, forecast."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions import seasonal as kernels
from quotecast.functions.arma import Z_80
from quotecast.operators.arma import series_arrays, spread
from quotecast.operators.backtests import BACKTEST_DAYS, error_metrics, with_all_series
from quotecast.operators.forecasts import forecast_arma
from quotecast.operators.series import trailing_rows

KEYS = ("pair",)
#: Name of this model in stored backtests and forecasts.
SEASONAL = "SEASONAL"
PERIOD = 26
FIT_SCHEMA = ("status string, n_obs bigint, phi double, theta double, seasonal_phi double, "
              "seasonal_theta double, sigma2 double, loglik double, state array<double>, "
              "state_cov array<double>, path array<double>, path_var array<double>")
FIT_COLUMNS = ("status", "n_obs", "phi", "theta", "seasonal_phi", "seasonal_theta", "sigma2", "loglik",
               "state", "state_cov", "path", "path_var")


def fit_seasonal(returns: DataFrame, period: int = PERIOD, keys: Sequence[str] = KEYS,
                 value: str = "log_return", ahead: int = 0) -> DataFrame:
    """Fit the seasonal model to each series' returns in date order; one row per series.

    ``path`` and ``path_var`` hold means and variances of the next ``ahead`` returns, NULL for failed fits.
    """
    keys = list(keys)
    key_types = [dict(returns.dtypes)[k] for k in keys]
    rows = spread(series_arrays(returns, keys, [value]))

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                row = {k: getattr(rec, k) for k in keys}
                fitted = kernels.fit(getattr(rec, value), period)
                params = [fitted[c] for c in ("phi", "theta", "seasonal_phi", "seasonal_theta")]
                row.update(fitted, path=None, path_var=None)
                if fitted["status"] == "ok":
                    mean, ratio = kernels.path_moments(getattr(rec, value), params, period, ahead)
                    row.update(path=mean.tolist(), path_var=(ratio * fitted["sigma2"]).tolist())
                out.append(row)
            yield pd.DataFrame(out, columns=keys + list(FIT_COLUMNS))

    schema = ", ".join([f"{k} {t}" for k, t in zip(keys, key_types)] + [FIT_SCHEMA])
    return rows.mapInPandas(run, schema)


def backtest_seasonal(fits: DataFrame, returns: DataFrame, days: int = BACKTEST_DAYS) -> DataFrame:
    """Score each fit on its series' latest ``days`` returns, the i-th predicted by the i-th mean after training.

    ``fits`` comes from ``fit_seasonal`` with ``ahead=days``. Adds observations, mae, rmse and mape, which repeats
    mae, to the fits that succeeded.
    """
    usable = fits.where(F.col("status") == "ok")
    test = trailing_rows(returns.select("pair", "date", "log_return"), days)
    rows = test.join(usable.select("pair", "path"), "pair").select(
        "pair", F.col("log_return").alias("actual"), F.get("path", (F.col("step") - 1).cast("int")).alias("predicted"))
    return with_all_series(usable, error_metrics(rows, relative_mape=False))


def summed_prices(fits: DataFrame, last_obs: DataFrame, run_ts, horizon: int = 14, z: float = Z_80) -> DataFrame:
    """Prices for steps 1..horizon from the last close, with the band that sums each step's own return bounds.

    ``fits`` comes from ``fit_seasonal`` with ``ahead`` of at least ``horizon``.
    """
    steps = fits.select("pair", F.posexplode(F.arrays_zip("path", "path_var")).alias("at", "m")).where(F.col("at") < horizon)
    mean, half = F.col("m.path"), z * F.sqrt("m.path_var")
    returns = steps.select("pair", (F.col("at") + 1).cast("bigint").alias("step"), mean.alias("mean"), (mean - half).alias("lower"), (mean + half).alias("upper"))
    return forecast_arma(returns, last_obs, run_ts, SEASONAL)


def forecast_seasonal(models: DataFrame, last_obs: DataFrame, horizon: int = 14, z: float = Z_80,
                      period: int = PERIOD) -> DataFrame:
    """Return and price forecasts for steps 1..horizon from each fitted seasonal model.

    Price bounds use the variance of the summed returns, so they are proper
    intervals for the price at each step.
    """
    usable = models.where(F.col("status") == "ok").join(last_obs.select("pair", "last_close"), "pair")

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                mean, var, cum_var = kernels.forecast(rec["phi"], rec["theta"], rec["seasonal_phi"],
                                                      rec["seasonal_theta"], rec["sigma2"], rec["state"],
                                                      rec["state_cov"], period, horizon)
                cum_mean = np.cumsum(mean)
                for h in range(horizon):
                    se, cse = float(np.sqrt(var[h])), float(np.sqrt(cum_var[h]))
                    out.append({"pair": rec["pair"], "version": rec["version"], "step": h + 1,
                                "mean": float(mean[h]), "std_error": se,
                                "lower": float(mean[h]) - z * se, "upper": float(mean[h]) + z * se,
                                "price_mean": rec["last_close"] * float(np.exp(cum_mean[h])),
                                "price_lower": rec["last_close"] * float(np.exp(cum_mean[h] - z * cse)),
                                "price_upper": rec["last_close"] * float(np.exp(cum_mean[h] + z * cse))})
            yield pd.DataFrame(out, columns=["pair", "version", "step", "mean", "std_error", "lower", "upper",
                                             "price_mean", "price_lower", "price_upper"])

    schema = ("pair string, version int, step bigint, mean double, std_error double, lower double, upper double, "
              "price_mean double, price_lower double, price_upper double")
    return usable.mapInPandas(run, schema)

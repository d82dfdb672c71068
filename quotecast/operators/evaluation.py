"""Honest model evaluation: holdout refits and rolling forecast origins.

Both refit the ARMA model on data before each forecast origin, so no test return
informs the model that predicts it. Each refit is a row or group of its own, so
refits run in parallel across the cluster and none holds more than one training
window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions import arma as kernels
from quotecast.functions import seasonal
from quotecast.operators.arma import fit_partitions, series_arrays, spread
from quotecast.operators.seasonal import PERIOD

KEYS = ("pair",)


def holdout_split(returns: DataFrame, days: int = 180, years: int = 5,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Mark each return as test (the latest ``days``), train, or unused.

    Training returns are dated before the first test date, in a calendar-year
    window ending at the last of them.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    ranked = returns.withColumn("_rank", F.row_number().over(newest))
    per_series = Window.partitionBy(*keys)
    first_test = F.min(F.when(F.col("_rank") <= days, F.col("date"))).over(per_series)
    marked = ranked.withColumn("_first_test", first_test)
    last_train = F.max(F.when(F.col("date") < F.col("_first_test"), F.col("date"))).over(per_series)
    marked = marked.withColumn("_last_train", last_train)
    role = (
        F.when(F.col("_rank") <= days, F.lit("test"))
        .when((F.col("date") < F.col("_first_test"))
              & (F.year("date") > F.year("_last_train") - years), F.lit("train"))
    )
    return marked.select(*keys, "date", "log_return", role.alias("role")).where(F.col("role").isNotNull())


def holdout_backtest(returns: DataFrame, days: int = 180, years: int = 5,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Refit on returns before the test slice, forecast the slice in one shot, score it."""
    keys = list(keys)
    split = holdout_split(returns, days, years, keys)
    data = split.repartition(fit_partitions(returns), *keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"].sort_values("date")["log_return"].to_numpy(dtype=float)
        test = pdf[pdf["role"] == "test"].sort_values("date")["log_return"].to_numpy(dtype=float)
        cols = keys + ["n_train", "n_test", "phi", "theta", "loglik", "mae", "rmse"]
        if len(test) == 0:
            return pd.DataFrame([], columns=cols)
        fit = kernels.fit_arma11(train)
        if fit["status"] != "ok":
            return pd.DataFrame([], columns=cols)
        mean, _ = kernels.forecast_moments(fit["phi"], fit["theta"], fit["sigma2"], fit["next_mean"],
                                           fit["next_var_ratio"], len(test))
        err = test - mean
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n_train=len(train), n_test=len(test), phi=fit["phi"], theta=fit["theta"],
                   loglik=fit["loglik"], mae=float(abs(err).mean()), rmse=float((err ** 2).mean() ** 0.5))
        return pd.DataFrame([row], columns=cols)

    key_types = [dict(returns.dtypes)[k] for k in keys]
    schema = ", ".join([f"{k} {t}" for k, t in zip(keys, key_types)]
                       + ["n_train bigint", "n_test bigint", "phi double", "theta double", "loglik double",
                          "mae double", "rmse double"])
    return data.groupBy(*keys).applyInPandas(run, schema)


def holdout_forecasts(returns: DataFrame, last_obs: DataFrame, horizon: int = 14, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compare baseline, ARMA and seasonal model on the holdout returns and forecast prices with each.

    The models are fitted as in ``holdout_backtest``, which also says which series have rows. Prices start from the last
    close and follow the means after training and test returns together, at the fitted coefficients. ``selected`` marks the
    least mae; ties go to the simpler model.
    """
    keys = list(keys)
    roles = {f"_{r}": F.col("role") == r for r in ("train", "test")}
    rows = spread(series_arrays(holdout_split(returns, keys=keys), keys, ["log_return"], where=roles).join(last_obs.select(*keys, "last_close"), keys))
    columns = [*keys, "model", "step", "n_train", "n_test", "phi", "theta", "seasonal_phi", "seasonal_theta", "loglik", "mae", "selected", "price"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                train, test = (np.asarray(rec[f"log_return_{r}"], dtype=float) for r in ("train", "test"))
                fits = {"SARIMA": kernels.fit_arma11(train), "SEASONAL": seasonal.fit(train, end_state=False)}
                if len(test) == 0 or any(fit["status"] != "ok" for fit in fits.values()):
                    continue
                found = {"NAIVE": ([None] * 5, np.zeros(len(test)), np.zeros(horizon))}
                for model, fit in fits.items():
                    params = [fit.get(c) for c in ("phi", "theta", "seasonal_phi", "seasonal_theta")]
                    known = [0.0 if p is None else p for p in params]
                    paths = [seasonal.path_moments(x, known, PERIOD, h)[0] for x, h in ((train, len(test)), (np.r_[train, test], horizon))]
                    found[model] = ([*params, fit["loglik"]], *paths)
                mae = {model: float(np.abs(test - mean).mean()) for model, (_, mean, _) in found.items()}
                best = min(mae, key=mae.get)
                for model, (figures, _, path) in found.items():
                    for h, price in enumerate(rec["last_close"] * np.exp(np.cumsum(path))):
                        out.append([*(rec[k] for k in keys), model, h + 1, len(train), len(test), *figures, mae[model], model == best, price])
            yield pd.DataFrame(out, columns=columns).astype({c: float for c in columns[len(keys) + 4:len(keys) + 10]})

    types = dict(returns.dtypes)
    return rows.mapInPandas(run, ", ".join(
        [*(f"{k} {types[k]}" for k in keys), "model string, step bigint, n_train bigint, n_test bigint, phi double, theta double, seasonal_phi double, "
         "seasonal_theta double, loglik double, mae double, selected boolean, price double"]))


def forecast_blocks(returns: DataFrame, days: int = 180, horizon: int = 14, years: int = 5,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Cut each series' latest ``days`` returns into blocks of ``horizon``, each with the training returns before it.

    A block's origin is the date of the return before it; its training returns lie in the calendar-year window that
    ends there. One row per block holds ``train`` and ``test`` as arrays, cut from the one array of the series.
    """
    series = series_arrays(returns, keys, ["log_return"]).withColumn("_n", F.size("date"))
    starts = F.sequence(F.greatest(F.col("_n") - days, F.lit(0)), F.col("_n") - 1, F.lit(horizon))
    blocks = series.select("*", F.explode(starts).alias("_start")).where(F.col("_start") > 0)
    blocks = blocks.withColumn("origin", F.get("date", F.col("_start") - 1))
    first = F.size(F.filter("date", lambda d: F.year(d) <= F.year("origin") - years))  # dates ascend
    return blocks.select(*keys, "origin", F.slice("log_return", first + 1, F.greatest(F.col("_start") - first, F.lit(0))).alias("train"),
                         F.slice("log_return", F.col("_start") + 1, F.lit(horizon)).alias("test"))


def rolling_origin_scores(returns: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Score the ARMA model, refitted at each origin, and the zero baseline on every block of ``forecast_blocks``.

    Blocks whose training returns are fewer than ten or all equal have no row.
    """
    keys = list(keys)
    blocks = forecast_blocks(returns, keys=keys)
    figures = ["phi", "theta", "loglik", "sarima_mae", "sarima_rmse", "naive_mae", "naive_rmse"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                fit, test = kernels.fit_arma11(rec["train"]), np.asarray(rec["test"], dtype=float)
                if fit["status"] != "ok":
                    continue
                mean, _ = kernels.forecast_moments(fit["phi"], fit["theta"], fit["sigma2"], fit["next_mean"], fit["next_var_ratio"], len(test))
                scores = [v for e in (test - mean, test) for v in (np.abs(e).mean(), np.sqrt((e * e).mean()))]
                out.append([*(rec[k] for k in keys), rec["origin"], len(rec["train"]), len(test), fit["phi"], fit["theta"], fit["loglik"], *scores])
            yield pd.DataFrame(out, columns=[*keys, "origin", "n_train", "n_test", *figures])

    types = dict(returns.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "origin date, n_train bigint, n_test bigint", *(f"{f} double" for f in figures)])
    return spread(blocks).mapInPandas(run, schema)


def scores_over_origins(scores: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series and model: origins, scored returns, and mae and rmse over the returns of all blocks."""
    long = scores.select(*keys, "n_test", F.explode(F.array(*[
        F.struct(F.lit(m.upper()).alias("model"), F.col(f"{m}_mae").alias("mae"), F.col(f"{m}_rmse").alias("rmse")) for m in ("sarima", "naive")])).alias("s"))
    total = F.sum("n_test")
    return long.groupBy(*keys, "s.model").agg(
        F.count(F.lit(1)).alias("origins"), total.alias("observations"), (F.sum(F.col("s.mae") * F.col("n_test")) / total).alias("mae"),
        F.sqrt(F.sum(F.col("s.rmse") * F.col("s.rmse") * F.col("n_test")) / total).alias("rmse"))

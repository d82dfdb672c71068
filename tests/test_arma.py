"""ARMA kernels and model jobs: golden values, dense Gaussian checks, optimality, registry."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.functions import arma as kernels
from quotecast.operators import arma, backtests, bars, forecasts, selection, series
from quotecast.plans import models
from quotecast.sources.tables import read_table

# A made-up nine-bar history spanning two weekends, with one invalid bar (high < low on the 10th).
GOLDEN = [
    ("2024-01-03", 1.00, 1.12, 0.99, 1.10), ("2024-01-04", 1.10, 1.22, 1.09, 1.20),
    ("2024-01-05", 1.20, 1.26, 1.18, 1.25), ("2024-01-08", 1.25, 1.27, 1.19, 1.20),
    ("2024-01-09", 1.20, 1.31, 1.19, 1.30), ("2024-01-10", 1.30, 1.20, 1.35, 1.28),
    ("2024-01-11", 1.28, 1.36, 1.27, 1.35), ("2024-01-12", 1.35, 1.41, 1.33, 1.40),
    ("2024-01-15", 1.40, 1.42, 1.37, 1.38),
]


def golden_snapshots(spark):
    rows = [("EUR_USD", "2024-01-16", d, o, h, lo, c, "EUR", "USD", "forex", "daily") for d, o, h, lo, c in GOLDEN]
    return spark.createDataFrame(rows, "pair string, ingest_date string, date string, open double, high double, "
                                       "low double, close double, from_symbol string, to_symbol string, "
                                       "market string, frequency string")


def dense_loglik(x, phi, theta):
    n = len(x)
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (phi + theta) * (1 + phi * theta) / (1 - phi ** 2)
    lags = np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    cov = np.where(lags == 0, g0, g1 * phi ** np.maximum(lags - 1, 0))
    sigma2 = x @ np.linalg.solve(cov, x) / n
    return sigma2, -0.5 * n * (math.log(2 * math.pi * sigma2) + 1) - 0.5 * np.linalg.slogdet(cov)[1]


def simulate(phi, theta, n, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 0.01, n + 200)
    x = np.zeros(n + 200)
    for t in range(1, n + 200):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[200:]


def test_golden_features_and_baseline(spark):
    feats = bars.daily_features(golden_snapshots(spark)).orderBy("date").toPandas()
    assert [str(d) for d in feats["date"]] == ["2024-01-04", "2024-01-05", "2024-01-08", "2024-01-09",
                                               "2024-01-11", "2024-01-12"]
    assert np.allclose(feats["log_return"], [0.087011, 0.040822, -0.040822, 0.080043, 0.037740, 0.036368],
                       atol=1e-6)
    assert list(feats["gap_days"]) == [1, 1, 3, 1, 2, 1]
    assert np.allclose(feats["target_return_1d"], [0.040822, -0.040822, 0.080043, 0.037740, 0.036368,
                                                   -0.014389], atol=1e-6)
    f = bars.daily_features(golden_snapshots(spark))
    cal = series.daily_calendar(f).orderBy("date").toPandas()
    assert len(cal) == 9 and cal["close"].isna().sum() == 3
    rets = series.calendar_log_returns(f).orderBy("date").toPandas()
    assert np.allclose(rets["log_return"], [0.040822, 0.080043, 0.036368], atol=1e-6)
    last = series.last_observation(f).first()
    assert str(last["last_date"]) == "2024-01-12" and last["last_close"] == pytest.approx(1.40)
    naive = backtests.backtest_naive(f, series.naive_one_step(f)).first()
    assert naive["observations"] == 3
    assert naive["mae"] == pytest.approx(0.066667, abs=1e-6)
    assert naive["rmse"] == pytest.approx(0.070711, abs=1e-6)
    assert naive["mape"] == pytest.approx(0.050879, abs=1e-6)


def test_golden_model_forecast_and_selection(spark):
    f = bars.daily_features(golden_snapshots(spark))
    x = series.calendar_log_returns(f).orderBy("date").toPandas()["log_return"].to_numpy()
    state = kernels.evaluate(x, 0.5, 0.2)
    assert state["sigma2"] == pytest.approx(0.001386878, abs=1e-9)
    assert state["loglik"] == pytest.approx(5.354685, abs=1e-6)
    assert state["next_mean"] == pytest.approx(0.015301174, abs=1e-9)
    assert state["next_var_ratio"] == pytest.approx(1.000024881, abs=1e-9)
    model = spark.createDataFrame([("EUR_USD", 1, 0.5, 0.2, state["sigma2"], state["next_mean"],
                                    state["next_var_ratio"])],
                                  "pair string, version int, phi double, theta double, sigma2 double, "
                                  "next_mean double, next_var_ratio double")
    rets = arma.forecast_returns(model, 3).orderBy("step").toPandas()
    assert np.allclose(rets["mean"], [0.015301, 0.007651, 0.003825], atol=1e-6)
    assert np.allclose(rets["std_error"], [0.037241, 0.045458, 0.047290], atol=1e-6)
    run_ts = datetime(2024, 1, 16, 12, tzinfo=timezone.utc)
    prices = forecasts.forecast_arma(arma.forecast_returns(model, 3), series.last_observation(f), run_ts)
    p = prices.orderBy("step").toPandas()
    assert np.allclose(p["mean"], [1.421586, 1.432504, 1.437994], atol=1e-6)
    assert np.allclose(p["lower"], [1.355332, 1.288450, 1.217331], atol=1e-6)
    assert np.allclose(p["upper"], [1.491079, 1.592663, 1.698656], atol=1e-6)
    scored = backtests.backtest_arma(model, series.calendar_log_returns(f))
    sarima = scored.first()
    assert sarima["observations"] == 3
    assert sarima["mae"] == pytest.approx(0.043485, abs=1e-6)
    assert sarima["rmse"] == pytest.approx(0.048135, abs=1e-6)
    assert sarima["mape"] == sarima["mae"]
    naive = backtests.backtest_naive(f, series.naive_one_step(f))
    current = naive.unionByName(scored)
    best = selection.select_best(current).first()
    assert best["selected_model"] == "SARIMA"


@pytest.mark.parametrize("phi,theta", [(0.5, 0.2), (-0.7, 0.4), (0.95, -0.9), (0.0, 0.0), (-0.3, -0.9999)])
def test_vectorised_likelihood_matches_dense_gaussian(phi, theta):
    x = simulate(0.3, 0.2, 80, seed=1)
    s, log_r, _, _ = kernels.innovations(x, [phi], [theta])
    ll = kernels.profile_loglik(s, log_r, len(x))[0]
    sigma2, dense = dense_loglik(x, phi, theta)
    assert s[0] / len(x) == pytest.approx(sigma2, rel=1e-9)
    assert ll == pytest.approx(dense, rel=1e-9)
    scalar = kernels.evaluate(x, phi, theta)
    assert scalar["loglik"] == pytest.approx(dense, rel=1e-9)


def test_parameters_are_recovered():
    fit = kernels.fit_arma11(simulate(0.6, -0.3, 3000, seed=7))
    assert fit["status"] == "ok"
    assert fit["phi"] == pytest.approx(0.6, abs=0.08)
    assert fit["theta"] == pytest.approx(-0.3, abs=0.08)


@pytest.mark.parametrize("seed", range(6))
def test_fit_attains_the_grid_maximum(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.01, 150) if seed % 2 else simulate(0.4 * (seed - 2), 0.3, 150, seed)
    fit = kernels.fit_arma11(x)
    axis = np.linspace(-0.9999, 0.9999, 121)
    pg, tg = (a.ravel() for a in np.meshgrid(axis, axis, indexing="ij"))
    s, log_r, _, _ = kernels.innovations(x, pg, tg)
    assert fit["loglik"] >= np.nanmax(kernels.profile_loglik(s, log_r, len(x))) - 1e-7


def test_short_or_constant_series_fail():
    assert kernels.fit_arma11(np.full(50, 0.001))["status"] == "failed"
    short = kernels.fit_arma11(np.arange(9) * 0.001)
    assert short["status"] == "failed" and short["phi"] is None


def test_training_registers_once_per_run(spark, odd):
    run_ts = "2025-02-01T00:00:00+00:00"
    first = models.train_arma_models(spark, odd, run_ts).toPandas()
    again = models.train_arma_models(spark, odd, run_ts).toPandas()
    assert len(first) == len(again) == first["pair"].nunique()
    registry = read_table(spark, odd, "model_versions").groupBy("pair").agg(F.max("version").alias("v")).toPandas()
    expected = dict(zip(registry["pair"], registry["v"] + 1))
    for row in first.itertuples():
        assert row.version == expected.get(row.pair, 1)
        if row.status == "ok":
            assert row.n_obs >= 10 and -1 < row.phi < 1 and -1 < row.theta < 1
        else:
            assert row.phi is None or pd.isna(row.phi)
    assert sorted(first["version"]) == sorted(again["version"])


def test_rescore_matches_numpy(spark, sf001):
    got = models.rescore_models(spark, sf001).toPandas().set_index("pair")
    feats = bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots"))
    rets = series.training_returns(feats).toPandas()
    latest = models.Run(spark, sf001).latest_models().toPandas().set_index("pair")
    for pair, row in got.iterrows():
        x = rets[rets.pair == pair].sort_values("date")["log_return"].to_numpy()
        want = kernels.evaluate(x, latest.loc[pair, "phi"], latest.loc[pair, "theta"])
        assert row["n_obs_now"] == len(x)
        assert row["loglik_now"] == pytest.approx(want["loglik"], rel=1e-9)
        assert row["next_mean_now"] == pytest.approx(want["next_mean"], rel=1e-7, abs=1e-12)


def test_return_quantiles_rank_error(spark, sf001):
    got = series.return_quantiles(bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots")))
    feats = bars.daily_features(read_table(spark, sf001, "fx_daily_snapshots")).toPandas()
    for row in got.collect():
        values = np.sort(feats[feats.pair == row["pair"]]["log_return"].to_numpy())
        n = len(values)
        assert row["n"] == n
        qs = [row[c] for c in ("q01", "q05", "q50", "q95", "q99")]
        assert qs == sorted(qs)
        for q, v in zip((0.01, 0.05, 0.5, 0.95, 0.99), qs):
            rank = np.searchsorted(values, v, side="right")
            assert abs(rank - q * n) <= 0.01 * n + 1


@pytest.mark.parametrize("low, high", [(0.9, 0.9999), (0.05, 0.3), (0.0, 1e-6), (0.0, 0.9999)])
def test_linear_scan_matches_the_plain_recursion(low, high):
    rng = np.random.default_rng(11)
    k, n = 6, 2000
    a = rng.uniform(low, high, (k, n)) * rng.choice([-1.0, 1.0], (k, n))
    b = rng.normal(0.0, 0.01, (k, n))
    y = kernels.linear_scan(a, b)
    expected = np.zeros((k, n + 1))
    for t in range(n):
        expected[:, t + 1] = a[:, t] * expected[:, t] + b[:, t]
    scale = np.max(np.abs(expected)) + 1e-300
    if high <= 1e-6:
        # Coefficients below 1e-8 are floored to 1e-8, which moves y by at most 1e-8 of its size.
        assert np.max(np.abs(y - expected)) <= 2e-8 * scale
    else:
        assert np.max(np.abs(y - expected)) <= 1e-12 * scale


@pytest.mark.parametrize("level", [0.0, 0.2])
def test_fit_reaches_the_supremum_at_the_edge(level):
    """A constant level in white noise is best explained where phi and -theta approach 1 together."""
    x = level + np.random.default_rng(3).normal(size=500)
    fit = kernels.fit_arma11(x)
    edge = 1 - np.logspace(-7, -0.3, 40)
    axis = np.concatenate([-edge, np.linspace(-0.5, 0.5, 11), edge])
    phi, theta = (a.ravel() for a in np.meshgrid(axis, axis))
    s, log_r, _, _ = kernels.innovations(x, phi, theta)
    best = kernels.profile_loglik(s, log_r, x.size).max()
    assert fit["loglik"] >= best - 1e-6 * abs(best)


def test_fit_reaches_the_supremum_beside_an_alternating_level():
    """A made-up level that changes sign every step is best explained where phi and -theta approach -1 together."""
    x = np.random.default_rng(11).normal(size=300) + 0.5 * (-1.0) ** np.arange(300)
    fit = kernels.fit_arma11(x)
    phi, theta = (a.ravel() for a in np.meshgrid(-1 + np.logspace(-9, -5, 9), 1 - np.logspace(-6, -2, 41)))
    s, log_r, _, _ = kernels.innovations(x, phi, theta)
    best = kernels.profile_loglik(s, log_r, x.size).max()
    assert fit["loglik"] >= best - 1e-6 * abs(best)


@pytest.mark.parametrize("theta", [0.0, 0.4, -0.97, 0.99999, -0.99999])
def test_likelihood_from_the_sums_of_one_theta_holds_for_every_phi(theta):
    x = simulate(0.3, 0.2, 400, seed=2)
    phi, thetas = np.array([-0.9999, -0.4, 0.0, 0.5, 0.98]), np.full(5, theta)
    s, log_r, _, _ = kernels.innovations(x, phi, thetas)
    sums = kernels.theta_sums(kernels.lagged_products(x), thetas)
    assert np.allclose(kernels.ridge_loglik(x.size, sums, thetas, phi + thetas), kernels.profile_loglik(s, log_r, x.size), rtol=1e-9)

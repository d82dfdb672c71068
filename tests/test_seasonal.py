"""Seasonal ARMA kernels: exact likelihood, residual recursion and forecast consistency."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quotecast.functions import seasonal as S
from quotecast.operators import series as ser
from quotecast.operators.arma import series_arrays
from quotecast.plans import models

PERIOD = 26


def residuals_by_loop(x, params, s):
    phi, theta, sphi, stheta = params
    e = np.zeros(len(x))
    for t in range(len(x)):
        w = x[t] - (phi * x[t - 1] if t >= 1 else 0) - (sphi * x[t - s] if t >= s else 0) \
            + (phi * sphi * x[t - s - 1] if t >= s + 1 else 0)
        e[t] = w - (theta * e[t - 1] if t >= 1 else 0) - (stheta * e[t - s] if t >= s else 0) \
            - (theta * stheta * e[t - s - 1] if t >= s + 1 else 0)
    return e


def test_residuals_match_the_plain_recursion():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 0.01, 200)
    params = rng.uniform(-0.95, 0.95, (6, 4))
    assert np.allclose(S.residuals(x, params, PERIOD), [residuals_by_loop(x, p, PERIOD) for p in params], rtol=1e-10)


@pytest.mark.parametrize("n", [10, 26, 27, 60, 300])
def test_likelihood_and_mean_path_match_the_kalman_filter(n):
    rng = np.random.default_rng(n)
    x = rng.normal(0, 0.01, n)
    params = np.r_[rng.uniform(-0.95, 0.95, (6, 4)), [[0, 0, 0, 0], [0.999, -0.99, 0, 0.5]]]
    for p, value in zip(params, S.profile_loglik(x, params, PERIOD)):
        T, R = S.state_space(*S.polynomials(*p, PERIOD))
        _, loglik, state, cov = S.kalman(x, T, R)
        assert value == pytest.approx(loglik, rel=1e-8)
        path, ratios = [], []
        for _ in range(40):
            path.append(state[0])
            ratios.append(cov[0, 0])
            state, cov = T @ state, T @ cov @ T.T + np.outer(R, R)
        mean, ratio = S.path_moments(x, p, PERIOD, 40)
        assert np.allclose(mean, path, atol=1e-9) and np.allclose(ratio, ratios, rtol=1e-7)


@pytest.mark.parametrize("n", [10, 26, 27, 28, 400])
def test_sums_shared_by_all_ar_coefficients_give_the_same_likelihood(n):
    rng = np.random.default_rng(n)
    x = rng.normal(0, 0.01, n)
    ma, ar = np.r_[np.tanh(rng.normal(0, 1.5, (5, 2))), [[-0.99999, 0.9999]]], np.r_[np.tanh(rng.normal(0, 1.5, (20, 2))), [[0.99999, -0.9999]]]
    rows = np.repeat(np.arange(len(ma)), len(ar))
    phi, sphi = np.tile(ar, (len(ma), 1)).T
    found = S.SharedSums(x, *ma.T, PERIOD).loglik(rows, phi, sphi)
    assert np.allclose(found, S.profile_loglik(x, np.stack([phi, ma[rows, 0], sphi, ma[rows, 1]], axis=1), PERIOD), rtol=1e-7)


def test_no_other_start_climbs_higher():
    rng = np.random.default_rng(7)
    x = rng.normal(0, 0.01, 260) + np.tile(rng.normal(0, 0.004, 26), 10)
    fitted = S.fit(x, PERIOD)
    unit = x / np.sqrt(np.mean(x * x))
    starts = np.c_[rng.uniform(-0.99, 0.99, 24), rng.uniform(-0.5, 0.5, 24), rng.uniform(-0.99, 0.99, 24), rng.uniform(-0.5, 0.5, 24)]
    other = S.climb(unit, starts, PERIOD)[1] - len(x) * math.log(math.sqrt(np.mean(x * x)))
    assert fitted["loglik"] >= other - 1e-5 * abs(other)


@pytest.mark.parametrize("params", [(0.3, 0.2, 0.5, -0.3), (-0.6, 0.4, -0.2, 0.7), (0.9, -0.5, 0.8, 0.1)])
def test_kalman_likelihood_matches_dense_gaussian(params):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.01, 90)
    T, R = S.state_space(*S.polynomials(*params, PERIOD))
    sigma2, loglik, _, _ = S.kalman(x, T, R)
    p0 = S.stationary_covariance(T, R)
    gammas, tk = [], np.eye(T.shape[0])
    for _ in range(len(x)):
        gammas.append((tk @ p0)[0, 0])
        tk = T @ tk
    cov = np.array([[gammas[abs(i - j)] for j in range(len(x))] for i in range(len(x))])
    s2 = x @ np.linalg.solve(cov, x) / len(x)
    dense = -0.5 * len(x) * (math.log(2 * math.pi * s2) + 1) - 0.5 * np.linalg.slogdet(cov)[1]
    assert sigma2 == pytest.approx(s2, rel=1e-9)
    assert loglik == pytest.approx(dense, rel=1e-9)


def test_fit_and_forecast_are_consistent():
    rng = np.random.default_rng(3)
    n, burn = 700, 300
    ar, ma = S.polynomials(0.3, 0.2, 0.5, -0.3, PERIOD)
    e = rng.normal(0, 0.01, n + burn)
    x = np.zeros(n + burn)
    for t in range(PERIOD + 2, n + burn):
        x[t] = ar @ x[t - 1:t - PERIOD - 2:-1] + e[t] + ma @ e[t - 1:t - PERIOD - 2:-1]
    fit = S.fit(x[burn:], PERIOD)
    assert fit["status"] == "ok"
    assert fit["seasonal_phi"] == pytest.approx(0.5, abs=0.2)
    mean, var, cum_var = S.forecast(fit["phi"], fit["theta"], fit["seasonal_phi"], fit["seasonal_theta"],
                                    fit["sigma2"], fit["state"], fit["state_cov"], PERIOD, 14)
    assert var[0] == pytest.approx(cum_var[0])
    assert np.all(np.diff(cum_var) > 0)
    assert np.all(var >= fit["sigma2"] * (1 - 1e-9))


def test_short_and_constant_series_fail():
    assert S.fit(np.random.default_rng(0).normal(size=9), PERIOD)["status"] == "failed"
    assert S.fit(np.full(40, 0.1), PERIOD)["status"] == "failed"
    assert S.fit(np.random.default_rng(0).normal(size=10), PERIOD)["status"] == "ok"


def test_seasonal_backtest_scores_the_mean_path(spark, sf0001):
    scored = {r["pair"]: r for r in models.seasonal_backtest(spark, sf0001).collect()}
    run = models.Run(spark, sf0001)
    trained = {r["pair"]: r["log_return"] for r in series_arrays(ser.training_returns(run.features(), 5), ["pair"], ["log_return"]).collect()}
    recent = {r["pair"]: r["log_return"][-180:] for r in series_arrays(run.returns(), ["pair"], ["log_return"]).collect()}
    assert set(scored) == {p for p, x in trained.items() if len(x) >= 10 and len(set(x)) > 1}
    prices = models.forecast_seasonal_prices(spark, sf0001).where("step = 14").collect()
    assert {r["pair"] for r in prices} == set(scored) and all(r["lower"] < r["mean"] < r["upper"] for r in prices)
    for pair, r in scored.items():
        params = (r["phi"], r["theta"], r["seasonal_phi"], r["seasonal_theta"])
        assert r["loglik"] == pytest.approx(S.profile_loglik(np.array(trained[pair]), np.array([params]), PERIOD)[0], rel=1e-6)
        errors = np.array(recent[pair]) - S.path_moments(trained[pair], params, PERIOD, len(recent[pair]))[0]
        assert (r["observations"], r["mae"], r["mape"]) == (len(errors), pytest.approx(np.abs(errors).mean()), r["mae"])
        assert r["rmse"] == pytest.approx(np.sqrt((errors ** 2).mean()))

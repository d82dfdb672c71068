"""The next-day regression and the replay of past runs against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.functions.arma import evaluate, fit_arma11
from quotecast.functions.regression import least_squares
from quotecast.operators import bars as ops
from quotecast.operators import series as ser
from quotecast.operators.arma import series_arrays
from quotecast.operators.regression import FEATURES, TARGET, regress_next_return
from quotecast.operators.replay import replay_forecasts
from quotecast.plans import bars, evaluation, models


def test_least_squares_decides_rank_whatever_the_units():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(50, 3)) * [1, 1e-7, 1e8] + [0, 1, 5e8], rng.normal(size=50)
    direct = np.linalg.lstsq(np.c_[np.ones(50), (x - [0, 1, 5e8]) / [1, 1e-7, 1e8]], y, rcond=None)[0]
    found = least_squares(x, y)
    assert np.allclose(found[1:] * [1, 1e-7, 1e8], direct[1:], rtol=1e-6)
    assert least_squares(np.c_[x, x[:, 0] + 2 * x[:, 1]], y) is None
    assert least_squares(np.c_[x, np.full(50, 0.1)], y) is None
    assert least_squares(x[:3], y[:3]) is None


def test_regression_scores_and_scaled_prices(spark, sf001):
    found = {r["pair"]: r for r in evaluation.next_day_return_regression(spark, sf001).collect()}
    features = bars.current_features(spark, sf001)
    for pair, own in features.toPandas().sort_values("date").groupby("pair"):
        train, test = own[:-180], own[-180:]
        if pair in found:
            r, x = found[pair], np.c_[np.ones(len(train)), train[list(FEATURES)].astype(float)]
            b = np.linalg.lstsq(x, train[TARGET], rcond=None)[0]
            errors = test[TARGET] - np.c_[np.ones(len(test)), test[list(FEATURES)].astype(float)] @ b
            assert (r["n_train"], r["n_test"]) == (len(train), len(test))
            assert (r["mae"], r["naive_mae"]) == (pytest.approx(errors.abs().mean(), rel=1e-6), pytest.approx(test[TARGET].abs().mean()))
        else:
            assert len(train) < 6
    scaled = features.withColumns({c: F.col(c) * 1e6 for c in ("range", "body")})
    for r in regress_next_return(scaled).collect():
        assert all(r[c] == pytest.approx(found[r["pair"]][c], rel=1e-9) for c in ("mae", "rmse", "naive_mae", "naive_rmse"))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_replayed_runs_know_only_their_day(spark, request, scale):
    root = request.getfixturevalue(scale)
    snapshots = bars.snapshots(spark, root)
    found = evaluation.replay_daily_forecasts(spark, root).toPandas()
    assert not found.duplicated(["pair", "ingest_date", "step"]).any()
    closes = {(r["pair"], r["date"]): r["close"] for r in bars.filter_valid_bars(spark, root).collect()}
    days = sorted({r["ingest_date"] for r in snapshots.select("ingest_date").distinct().collect()})
    for day in (days[0], days[len(days) // 2]):
        known = snapshots.where(F.col("ingest_date") <= day)
        today = {r["pair"] for r in snapshots.where(F.col("ingest_date") == day).select("pair").distinct().collect()}
        features = ops.daily_features(known)
        last = {r["pair"]: r for r in ser.last_observation(features).collect()}
        returns = ser.training_returns(features).toPandas().sort_values("date").groupby("pair")["log_return"].apply(list).to_dict()
        rows = found[found["ingest_date"] == day]
        assert set(rows["pair"]) <= today & set(last)
        for pair in today & set(last):
            own, fit = rows[rows["pair"] == pair], fit_arma11(returns.get(pair, []))
            target = {h: np.datetime64(last[pair]["last_date"]) + h for h in range(1, 15)}
            assert sorted(own["step"]) == [h for h in target if (pair, target[h].item()) in closes]
            for r in own.itertuples():
                assert r.n_obs == len(returns.get(pair, [])) and r.actual == closes[pair, target[r.step].item()]
                assert (r.naive == last[pair]["last_close"]) if r.step <= 10 else np.isnan(r.naive)
                if fit["phi"] is not None:
                    path = sum(fit["next_mean"] * fit["phi"] ** i for i in range(r.step))
                    assert r.sarima == pytest.approx(last[pair]["last_close"] * np.exp(path), rel=1e-9)
                else:
                    assert np.isnan(r.sarima) and np.isnan(r.phi)


def test_later_snapshots_change_only_what_followed(spark, sf0001):
    snapshots = bars.snapshots(spark, sf0001)
    cut = snapshots.agg(F.max("ingest_date")).first()[0]
    before = snapshots.where(F.col("ingest_date") < cut)
    columns = ["pair", "ingest_date", "step", "n_obs", "phi", "theta", "loglik", "sarima", "naive"]
    early = {tuple(map(str, r)) for r in replay_forecasts(before, ops.clean_bars(before)).select(columns).collect()}
    late = {tuple(map(str, r)) for r in replay_forecasts(snapshots, ops.clean_bars(snapshots)).where(F.col("ingest_date") < cut).select(columns).collect()}
    known = {r[:3] for r in early} & {r[:3] for r in late}
    assert known and {r for r in early if r[:3] in known} == {r for r in late if r[:3] in known}


def test_rolling_origins_and_holdout_match_direct_fits(spark, sf0001):
    run = models.Run(spark, sf0001)
    series = {r["pair"]: r for r in series_arrays(run.returns(), ["pair"], ["log_return"]).collect()}
    found = {(r["pair"], r["origin"]): r for r in models.rolling_origin_scores(spark, sf0001).collect()}
    expected, errors = set(), {}
    for pair, r in series.items():
        days, x = np.array(r["date"]), np.array(r["log_return"])
        for start in range(max(len(x) - 180, 0), len(x), 14):
            train = x[:start][[d.year > days[start - 1].year - 5 for d in days[:start]]]
            fit = fit_arma11(train)
            if fit["status"] != "ok":
                continue
            test = x[start:start + 14]
            error = test - fit["next_mean"] * fit["phi"] ** np.arange(len(test))
            expected.add((pair, days[start - 1]))
            errors.setdefault((pair, "SARIMA"), []).extend(error)
            errors.setdefault((pair, "NAIVE"), []).extend(test)
            own = found[pair, days[start - 1]]
            assert (own["n_train"], own["n_test"]) == (len(train), len(test))
            assert own["sarima_mae"] == pytest.approx(np.abs(error).mean()) and own["naive_rmse"] == pytest.approx(np.sqrt((test ** 2).mean()))
    assert set(found) == expected
    for r in models.rolling_origin_backtest(spark, sf0001).collect():
        all_errors = np.array(errors.pop((r["pair"], r["model"])))
        assert (r["observations"], r["mae"], r["rmse"]) == (len(all_errors), pytest.approx(np.abs(all_errors).mean()), pytest.approx(np.sqrt((all_errors ** 2).mean())))
    assert not errors

    for r in models.holdout_backtest_arma(spark, sf0001).collect():
        days, x = np.array(series[r["pair"]]["date"]), np.array(series[r["pair"]]["log_return"])
        train = x[:-180][[d.year > days[-181].year - 5 for d in days[:-180]]]
        fit = fit_arma11(train)
        error = x[-180:] - fit["next_mean"] * fit["phi"] ** np.arange(180)
        assert (r["n_train"], r["n_test"], r["mae"]) == (len(train), 180, pytest.approx(np.abs(error).mean()))


def test_error_quantiles_lie_within_the_rank_bound(spark, sf001):
    errors = models.forecast_accuracy_realized(spark, sf001)
    relative = errors.toPandas().assign(relative=lambda t: t["abs_error"] / t["actual"])
    exact = relative.groupby(["model", "step"])["relative"].apply(lambda x: np.sort(x.dropna()))
    quantiles = models.approx_error_quantiles(spark, sf001)
    for r in quantiles.collect():
        own = exact[r["model"], r["step"]]
        for p, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert own[max(int((p - 0.02) * len(own)) - 1, 0)] <= value <= own[min(int((p + 0.02) * len(own)) + 1, len(own) - 1)]


def test_the_holdout_winner_forecasts_from_all_returns(spark, sf0001):
    rows = models.forecast_holdout_winner(spark, sf0001).toPandas()
    run = models.Run(spark, sf0001)
    series = {r["pair"]: r["log_return"] for r in series_arrays(run.returns(), ["pair"], ["log_return"]).collect()}
    close = {r["pair"]: r["last_close"] for r in ser.last_observation(run.features()).collect()}
    scored = {r["pair"]: r for r in models.holdout_backtest_arma(spark, sf0001).collect()}
    assert set(rows["pair"]) == set(scored) and len(rows) == 3 * 14 * len(scored)
    for pair, own in rows.groupby("pair"):
        first = own[own["step"] == 1].set_index("model")
        assert first["selected"].sum() == 1 and first["mae"].idxmin() == first["selected"].idxmax()
        assert first.loc["SARIMA", "mae"] == pytest.approx(scored[pair]["mae"]) and first.loc["SARIMA", "loglik"] == pytest.approx(scored[pair]["loglik"])
        assert (own[own["model"] == "NAIVE"]["price"] == close[pair]).all()
        used = np.array(series[pair])[-(scored[pair]["n_train"] + scored[pair]["n_test"]):]
        state = evaluate(used, first.loc["SARIMA", "phi"], first.loc["SARIMA", "theta"])
        path = np.cumsum(state["next_mean"] * first.loc["SARIMA", "phi"] ** np.arange(14))
        assert np.allclose(own[own["model"] == "SARIMA"].sort_values("step")["price"], close[pair] * np.exp(path), rtol=1e-9)

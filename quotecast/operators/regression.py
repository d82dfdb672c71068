"""Predicting the next bar's return from a day's features, per series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotecast.functions.regression import least_squares
from quotecast.operators.arma import series_arrays, spread

KEYS = ("pair",)
FEATURES = ("log_return", "gap_days", "range", "body")
TARGET = "target_return_1d"
TEST_ROWS = 180


def regress_next_return(features: DataFrame, test_rows: int = TEST_ROWS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least squares of each series' label on its features, scored on the latest ``test_rows`` rows.

    The earlier rows train the model. Next to its errors stand those of predicting no change. Series without training
    rows, or whose training rows leave the coefficients undetermined, have no row. One row per series holds its whole
    history as arrays, at most one value per calendar day.
    """
    keys = list(keys)
    rows = spread(series_arrays(features, keys, [*FEATURES, TARGET]))
    names = ["intercept", *(f"b_{f}" for f in FEATURES), "mae", "rmse", "naive_mae", "naive_rmse"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                x, y = np.stack([np.asarray(rec[f], dtype=float) for f in FEATURES], axis=1), np.asarray(rec[TARGET], dtype=float)
                train = max(len(y) - test_rows, 0)
                found = least_squares(x[:train], y[:train])
                if found is None:
                    continue
                test = y[train:]
                errors = test - found[0] - x[train:] @ found[1:]
                scores = [f(e) for e in (errors, test) for f in (lambda e: np.abs(e).mean(), lambda e: np.sqrt((e * e).mean()))]
                out.append([*(rec[k] for k in keys), train, len(test), *found, *scores])
            yield pd.DataFrame(out, columns=[*keys, "n_train", "n_test", *names])

    types = dict(features.dtypes)
    return rows.mapInPandas(run, ", ".join([*(f"{k} {types[k]}" for k in keys), "n_train bigint", "n_test bigint", *(f"{n} double" for n in names)]))

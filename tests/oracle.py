"""Compare a Spark job's result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotecast.schemas import TABLES


def run_duckdb(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if v is pd.NaT:
        return "NULL"
    if isinstance(v, (pd.Timestamp, np.datetime64, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize() and isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            return ts.strftime("%Y-%m-%d")
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    return str(v)


def _dates_as_text(series: pd.Series, kind: str) -> list[str]:
    out = []
    for v in series:
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            out.append("NULL")
            continue
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        out.append(ts.strftime("%Y-%m-%d") if kind == "date" else ts.isoformat())
    return out


def assert_matches(result: DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9):
    """Same columns in order, and the same multiset of rows (floats within tolerance)."""
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    fields = {f.name: f.dataType for f in result.schema.fields}
    floats = [c for c, t in fields.items() if isinstance(t, (T.DoubleType, T.FloatType))]
    others = [c for c in got.columns if c not in floats]

    def prepare(df: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(index=range(len(df)))
        for c in others:
            t = fields[c]
            if isinstance(t, T.DateType):
                out[c] = _dates_as_text(df[c], "date")
            elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                out[c] = _dates_as_text(df[c], "ts")
            else:
                out[c] = [_norm(v) for v in df[c]]
        for c in floats:
            out[c] = pd.to_numeric(df[c], errors="coerce").astype(float).to_numpy()
        rounded = [out[c].round(6) for c in floats]
        sort_frame = pd.concat([out[others]] + rounded, axis=1) if rounded else out[others]
        order = sort_frame.sort_values(list(sort_frame.columns), na_position="first").index
        return out.loc[order].reset_index(drop=True)

    g, e = prepare(got), prepare(expected)
    for c in others:
        bad = g[c] != e[c]
        assert not bad.any(), f"column {c}: first mismatch {g.loc[bad].head(3).to_dict('records')} vs " \
                              f"{e.loc[bad].head(3).to_dict('records')}"
    for c in floats:
        a, b = g[c].to_numpy(), e[c].to_numpy()
        ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c}: {a[~ok][:5]} vs {b[~ok][:5]}"

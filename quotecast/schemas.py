"""Declared schemas of the stored tables, so no job infers types from data."""

from __future__ import annotations

from pyspark.sql import types as T

QUOTE_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("function", T.StringType()),
    T.StructField("from_symbol", T.StringType()),
    T.StructField("to_symbol", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("outputsize", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

FX_DAILY_SNAPSHOTS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("ingest_date", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("from_symbol", T.StringType()),
    T.StructField("to_symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("frequency", T.StringType()),
])

INTRADAY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("train_years", T.IntegerType()),
    T.StructField("order", T.ArrayType(T.IntegerType())),
    T.StructField("seasonal_order", T.ArrayType(T.IntegerType())),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("next_mean", T.DoubleType()),
    T.StructField("next_var_ratio", T.DoubleType()),
])

METRICS = T.StructType([
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("observations", T.LongType()),
])

BACKTESTS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("backtest_days", T.IntegerType()),
    T.StructField("metrics", METRICS),
    T.StructField("run_timestamp", T.TimestampType()),
])

FORECASTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("step", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

SELECTIONS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("selected_model", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("selected_at", T.TimestampType()),
])

TABLES = {
    "quote_payloads": QUOTE_PAYLOADS,
    "fx_daily_snapshots": FX_DAILY_SNAPSHOTS,
    "intraday_bars": INTRADAY_BARS,
    "model_versions": MODEL_VERSIONS,
    "backtests": BACKTESTS,
    "forecasts": FORECASTS,
    "selections": SELECTIONS,
}

FEATURES = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("from_symbol", T.StringType()),
    T.StructField("to_symbol", T.StringType()),
    T.StructField("ingest_date", T.StringType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("log_return", T.DoubleType()),
    T.StructField("gap_days", T.IntegerType()),
    T.StructField("range", T.DoubleType()),
    T.StructField("body", T.DoubleType()),
    T.StructField("target_return_1d", T.DoubleType()),
])

STORED_BACKTESTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("backtest_days", T.IntegerType()),
    T.StructField("metrics", METRICS),
    T.StructField("run_timestamp", T.TimestampType()),
])

REPORT = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("winner", T.StringType()),
])

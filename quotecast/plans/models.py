"""Modelling jobs: train and register, score, select, forecast, report and evaluate.

All jobs share one run time (``run_ts``). By default it is the last second of
the newest snapshot's UTC day. A job run again at the same run time computes
its result from the tables as they are now and replaces what it stored before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.operators import arma
from quotecast.operators import backtests as bt
from quotecast.operators import evaluation
from quotecast.operators import forecasts as fc
from quotecast.operators import registry as reg
from quotecast.operators import report
from quotecast.operators import seasonal, selection
from quotecast.operators import series as ser
from quotecast.functions.parsing import utc_date
from quotecast.plans import bars as bar_plans
from quotecast.schemas import FORECASTS, MODEL_VERSIONS, REPORT, SELECTIONS, STORED_BACKTESTS
from quotecast.session import history_root, latest_ingest_run, run_timestamp, store_root
from quotecast.sources import sinks
from quotecast.sources.tables import read_table, source_digest

TRAIN_YEARS = 5
ARMA_ORDER = (1, 0, 1)
NO_SEASON = (0, 0, 0, 0)
UNSCORED = T.StructType([T.StructField(c, T.StringType()) for c in ("pair", "model", "reason")])
METRIC_COLUMNS = ("model", "pair", "model_version", "backtest_days", "observations", "mae", "rmse", "mape")


class Run:
    """The tables and store of one job run over a root folder."""

    #: Runs of one service share their history tables; other services don't see them.
    service = "jobs"

    def __init__(self, spark: SparkSession, root: str, run_ts: datetime | str | None = None):
        self.spark = spark
        self.root = root
        self.store = store_root(spark, root)
        self.history = f"{history_root(spark, root)}/{self.service}"
        self.snapshots = read_table(spark, root, "fx_daily_snapshots")
        self._digest = None
        self.run_ts = latest_ingest_run(self.snapshots) if run_ts is None else run_timestamp(run_ts)

    @property
    def digest(self) -> str:
        """Digest of the stored snapshot files, which keys the tables built from them."""
        if self._digest is None:
            self._digest = source_digest(self.spark, self.root, "fx_daily_snapshots")
        return self._digest

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def features(self) -> DataFrame:
        return bar_plans.current_features(self.spark, self.root, self.digest)

    def clean(self) -> DataFrame:
        return bar_plans.current_clean_bars(self.spark, self.root, self.digest)

    def returns(self) -> DataFrame:
        return ser.calendar_log_returns(self.features())

    def latest_models(self) -> DataFrame:
        return reg.latest_models(self.table("model_versions"))

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    @property
    def name(self) -> str:
        """Names the run's folder in every history table."""
        return self.run_ts.strftime("%Y%m%dT%H%M%S.%f")

    def publish(self, table: str, rows: DataFrame, schema: T.StructType, partition_cols=(), sort_cols=()) -> DataFrame:
        """Store what this run computed in a history table and return exactly that."""
        return sinks.replace_run(rows, f"{self.history}/{table}", self.name, schema, partition_cols, sort_cols)

    def with_earlier(self, given: DataFrame, table: str, schema: T.StructType, own: bool = False) -> DataFrame:
        """A given table plus what runs of this service stored, this run only if ``own``."""
        stored = sinks.read_runs(self.spark, f"{self.history}/{table}", schema, None if own else self.name)
        return given if stored is None else given.unionByName(stored)

    def registry(self, own: bool = False) -> DataFrame:
        """The model registry: the given versions plus those of other runs, and of this one if ``own``."""
        return self.with_earlier(self.table("model_versions"), "model_registry", MODEL_VERSIONS, own)


# ---------------------------------------------------------------- training


def model_rows(fits: DataFrame, series: DataFrame, registry: DataFrame, run_ts) -> DataFrame:
    """Registry rows of a training run: one per series with data, at its next version."""
    versions = reg.next_model_version(registry).select("pair", "next_version")
    all_series = series.select("pair").distinct().join(fits, "pair", "left")
    rows = all_series.join(versions, "pair", "left")
    return rows.select(
        "pair", F.lit("SARIMA").alias("model"),
        F.coalesce("next_version", F.lit(1)).cast("int").alias("version"),
        F.lit(TRAIN_YEARS).cast("int").alias("train_years"),
        F.array(*[F.lit(x) for x in ARMA_ORDER]).cast("array<int>").alias("order"),
        F.array(*[F.lit(x) for x in NO_SEASON]).cast("array<int>").alias("seasonal_order"),
        F.lit(run_ts).cast("timestamp").alias("trained_at"),
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        "phi", "theta", "sigma2", "loglik", "next_mean", "next_var_ratio",
    )


def register_models(run: Run, rows: DataFrame) -> DataFrame:
    """Store this run's fits in the model registry; earlier versions stay."""
    return run.publish("model_registry", rows, MODEL_VERSIONS)


def train_arma_models(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Fit each pair's ARMA(1,1) on its training returns and register it as the next version.

    A repeated run fits the returns as they are now, under the same version numbers.
    """
    run = Run(spark, root, run_ts)
    feats = run.features()
    fits = arma.fit_arma(ser.training_returns(feats, TRAIN_YEARS))
    return register_models(run, model_rows(fits, feats, run.registry(), run.run_ts))


def rescore_models(spark: SparkSession, root: str) -> DataFrame:
    """Re-evaluate each pair's latest stored model on today's training returns, without refitting."""
    run = Run(spark, root)
    models = run.latest_models().where(F.col("phi").isNotNull() & F.col("theta").isNotNull())
    scored = arma.rescore_arma(ser.training_returns(run.features(), TRAIN_YEARS), models)
    return models.select("pair", "version", F.col("loglik").alias("stored_loglik")).join(scored, "pair").select(
        "pair", "version", "n_obs_now", F.col("sigma2").alias("sigma2_now"), F.col("loglik").alias("loglik_now"),
        F.col("next_mean").alias("next_mean_now"), F.col("next_var_ratio").alias("next_var_ratio_now"),
        "stored_loglik",
    )


# ---------------------------------------------------------------- backtests


def store_backtests(run: Run, results: DataFrame, kind: str) -> DataFrame:
    """Store this run's backtests of one kind in place of an earlier attempt; return them flattened."""
    rows = results.select(
        "model", "pair", F.col("model_version").cast("int"), F.col("backtest_days").cast("int"),
        bt.metrics_struct().alias("metrics"), F.lit(run.run_ts).cast("timestamp").alias("run_timestamp"),
    )
    return run.publish(f"backtests_{kind}", rows, STORED_BACKTESTS).select(
        "model", "pair", "model_version", "backtest_days", F.col("metrics.observations").alias("observations"),
        F.col("metrics.mae").alias("mae"), F.col("metrics.rmse").alias("rmse"),
        F.col("metrics.mape").alias("mape"),
    )


def backtest_arma(spark: SparkSession, root: str) -> DataFrame:
    """Score each pair's latest model on its last 180 returns and store the result."""
    run = Run(spark, root)
    return store_backtests(run, bt.backtest_arma(run.latest_models(), run.returns()), "arma")


def arma_backtest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The actual and predicted returns behind each pair's ARMA backtest."""
    run = Run(spark, root)
    return bt.arma_test_rows(run.latest_models(), run.returns())


def backtest_naive(spark: SparkSession, root: str) -> DataFrame:
    """Score the last-value baseline over the last 180 calendar days and store the result."""
    run = Run(spark, root)
    feats = run.features()
    return store_backtests(run, bt.backtest_naive(feats, ser.naive_one_step(feats)), "naive")


def common_scale_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Score the zero-return baseline on the ARMA backtest's returns."""
    run = Run(spark, root)
    feats = run.features()
    return bt.common_scale_backtest(feats, ser.calendar_log_returns(feats))


# ---------------------------------------------------------------- selection


def publish_selection(run: Run, chosen: DataFrame) -> DataFrame:
    """Store this run's winners in the selection history and return them."""
    return run.publish("selections", chosen, SELECTIONS)


def select_current(run: Run, backtests: DataFrame) -> DataFrame:
    """Publish the winners by current mae; pairs that lack a score are stored as ``unscored`` with the reason."""
    current = reg.latest_backtests(backtests)
    run.publish("unscored", reg.missing_candidates(current, current), UNSCORED)
    return publish_selection(run, selection.selection_rows(selection.select_best(current), run.run_ts))


def select_models(spark: SparkSession, root: str) -> DataFrame:
    """Pick each pair's winner by the lower current mae and publish it to the selection history."""
    run = Run(spark, root)
    return select_current(run, run.table("backtests"))


def select_models_common_scale(spark: SparkSession, root: str) -> DataFrame:
    """Pick each pair's winner with both models scored on the same recent returns."""
    run = Run(spark, root)
    feats = run.features()
    rets = ser.calendar_log_returns(feats)
    return selection.select_common_scale(
        bt.common_scale_backtest(feats, rets), bt.backtest_arma(run.latest_models(), rets))


# ---------------------------------------------------------------- forecasts


def store_forecasts(run: Run, forecast: DataFrame, kind: str) -> DataFrame:
    """Store this run's forecasts of one kind by model, pair and run date; return them."""
    return run.publish(f"forecasts_{kind}", forecast, FORECASTS, ["model", "pair", "run_date"], ["step"])


def forecast_naive(spark: SparkSession, root: str) -> DataFrame:
    """Repeat each pair's last close 10 days ahead and store it."""
    run = Run(spark, root)
    return store_forecasts(run, fc.forecast_naive(ser.last_observation(run.features()), run.run_ts), "naive")


def forecast_arma(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each pair's price 14 days ahead from its latest ARMA model and store it."""
    run = Run(spark, root)
    rets = arma.forecast_returns(run.latest_models(), fc.ARMA_HORIZON)
    prices = fc.forecast_arma(rets, ser.last_observation(run.features()), run.run_ts)
    return store_forecasts(run, prices, "arma")


def build_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Assemble and store the forecast-versus-actual table of each pair."""
    run = Run(spark, root)
    fetched = report.report_forecasts(reg.active_selection(run.table("selections")),
                                      reg.current_forecasts(run.table("forecasts")))
    table = report.forecast_report(ser.daily_calendar(run.features()), fetched)
    return store_report(run, table)


def store_report(run: Run, table: DataFrame) -> DataFrame:
    """Store this run's report by pair and run date; return it."""
    rows = table.withColumn("run_date", utc_date(F.lit(run.run_ts).cast("timestamp")))
    return run.publish("report", rows, REPORT, ["pair", "run_date"], ["kind", "date"]).select("pair", "date", "kind", "value", "lower", "upper", "winner")


def forecast_accuracy_realized(spark: SparkSession, root: str) -> DataFrame:
    """Score stored forecasts against the closes that arrived afterwards."""
    run = Run(spark, root)
    return fc.realized_accuracy(reg.current_forecasts(run.table("forecasts")), run.clean())


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often realised closes fell inside the stored band, per model and step."""
    return fc.interval_coverage(forecast_accuracy_realized(spark, root))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of realised relative errors per model and step."""
    return fc.error_quantiles(forecast_accuracy_realized(spark, root))


# ---------------------------------------------------------------- evaluation


def holdout_backtest_arma(spark: SparkSession, root: str) -> DataFrame:
    """Refit on data before the last 180 returns and score a one-shot forecast of them."""
    run = Run(spark, root)
    return evaluation.holdout_backtest(run.returns())


ORIGIN_SCORES = ("pair string, origin date, n_train bigint, n_test bigint, phi double, theta double, loglik double, "
                 "sarima_mae double, sarima_rmse double, naive_mae double, naive_rmse double")


def rolling_origin_scores(spark: SparkSession, root: str) -> DataFrame:
    """Both models from forecast origins every 14 returns in the last 180, refitting at each; scores are stored per pair too."""
    run = Run(spark, root)
    scores = run.publish("rolling_origins", evaluation.rolling_origin_scores(run.returns()), T.StructType.fromDDL(ORIGIN_SCORES))
    total = evaluation.scores_over_origins(scores)
    store_backtests(run, total.select("model", "pair", F.lit(None).cast("int").alias("model_version"), F.lit(bt.BACKTEST_DAYS).alias("backtest_days"),
                                      "observations", "mae", "rmse", F.col("mae").alias("mape")), "rolling")
    return scores


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per pair and model, the scores over all rolling forecast origins."""
    return evaluation.scores_over_origins(evaluation.rolling_origin_scores(Run(spark, root).returns()))


# ---------------------------------------------------------------- seasonal model

SEASONAL_ORDER = (1, 0, 1, 26)
SEASONAL_MODELS = T.StructType(MODEL_VERSIONS.fields[:9] + [
    T.StructField("phi", T.DoubleType()), T.StructField("theta", T.DoubleType()),
    T.StructField("seasonal_phi", T.DoubleType()), T.StructField("seasonal_theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()), T.StructField("loglik", T.DoubleType()),
    T.StructField("state", T.ArrayType(T.DoubleType())), T.StructField("state_cov", T.ArrayType(T.DoubleType())),
])


def fit_seasonal_arma(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Fit ARMA(1,1) x seasonal ARMA(1,1) with period 26 to each pair's training returns; register it.

    Versions continue the pair's numbering in the model registry; fits are kept
    in the seasonal registry with their end state and state covariance, which
    forecasting needs. A rerun of the same run registers nothing twice.
    """
    run = Run(spark, root, run_ts)
    feats = run.features()
    fits = seasonal.fit_seasonal(ser.training_returns(feats, TRAIN_YEARS))
    numbered = T.StructType([f for f in SEASONAL_MODELS.fields if f.name in ("pair", "version")])
    registry = run.registry(own=True).select("pair", "version")
    versions = run.with_earlier(registry, "seasonal_registry", numbered).groupBy("pair").agg((F.max("version") + 1).alias("next_version"))
    rows = feats.select("pair").distinct().join(fits, "pair", "left").join(versions, "pair", "left").select(
        "pair", F.lit("SARIMA").alias("model"), F.coalesce("next_version", F.lit(1)).cast("int").alias("version"),
        F.lit(TRAIN_YEARS).cast("int").alias("train_years"),
        F.array(*[F.lit(v) for v in ARMA_ORDER]).cast("array<int>").alias("order"),
        F.array(*[F.lit(v) for v in SEASONAL_ORDER]).cast("array<int>").alias("seasonal_order"),
        F.lit(run.run_ts).cast("timestamp").alias("trained_at"),
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        "phi", "theta", "seasonal_phi", "seasonal_theta", "sigma2", "loglik", "state", "state_cov",
    )
    return run.publish("seasonal_registry", rows, SEASONAL_MODELS)


SEASONAL_FITS = T.StructType([*[f for f in SEASONAL_MODELS.fields if f.name in ("pair", "version", "status", "n_obs")], *SEASONAL_MODELS.fields[9:],
                              *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("path", "path_var")]])
COEFFICIENTS = ("phi", "theta", "seasonal_phi", "seasonal_theta", "sigma2", "loglik")


def current_seasonal_fits(run: Run) -> DataFrame:
    """The seasonal model of each pair's training returns as they are now, with the means of the next 180 returns.

    Stored before use, so that scoring and forecasting don't fit twice. Pairs that can't be fitted are left out.
    """
    fits = seasonal.fit_seasonal(ser.training_returns(run.features(), TRAIN_YEARS), ahead=bt.BACKTEST_DAYS)
    return run.publish("seasonal_fits", fits.where(F.col("status") == "ok"), SEASONAL_FITS)


def seasonal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the seasonal model to each pair, score it on the latest 180 returns and store the result as model SEASONAL."""
    run = Run(spark, root)
    fits = current_seasonal_fits(run)
    scored = seasonal.backtest_seasonal(fits, run.returns())
    results = scored.select(F.lit(seasonal.SEASONAL).alias("model"), "pair", F.lit(None).cast("int").alias("model_version"),
                            F.lit(bt.BACKTEST_DAYS).alias("backtest_days"), "observations", "mae", "rmse", "mape")
    stored = store_backtests(run, results, "seasonal")
    return fits.select("pair", "n_obs", *COEFFICIENTS).join(stored.select("pair", "observations", "mae", "rmse", "mape"), "pair")


def forecast_seasonal_prices(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each pair's price 14 days ahead from its seasonal model, with summed bounds, and store it."""
    run = Run(spark, root)
    fits = current_seasonal_fits(run)
    prices = store_forecasts(run, seasonal.summed_prices(fits, ser.last_observation(run.features()), run.run_ts), "seasonal")
    return prices.select("pair", "step", "mean", "lower", "upper").join(fits.select("pair", *COEFFICIENTS), "pair")


HOLDOUT_FORECASTS = ("pair string, model string, step bigint, n_train bigint, n_test bigint, phi double, theta double, seasonal_phi double, "
                     "seasonal_theta double, loglik double, mae double, selected boolean, price double")


def forecast_holdout_winner(spark: SparkSession, root: str) -> DataFrame:
    """Select each pair's model by its errors on held-out returns, forecast prices with all three, and store both."""
    run = Run(spark, root)
    found = evaluation.holdout_forecasts(run.returns(), ser.last_observation(run.features()))
    stored = run.publish("holdout_forecasts", found, T.StructType.fromDDL(HOLDOUT_FORECASTS))
    winners = stored.where("selected and step = 1").select("pair", F.col("model").alias("selected_model"), F.col("mae").alias("metric_value"))
    # A run folder of its own, so that the run's selection by stored backtests stays.
    sinks.replace_run(selection.selection_rows(winners, run.run_ts), f"{run.history}/selections", f"{run.name}-holdout", SELECTIONS)
    prices = stored.select("model", "pair", utc_date(F.lit(run.run_ts).cast("timestamp")).alias("run_date"), F.lit(run.run_ts).cast("timestamp").alias("run_timestamp"),
                           "step", F.col("price").alias("mean"))
    store_forecasts(run, prices, "holdout")
    return stored


def forecast_seasonal(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Return and price forecasts 14 steps ahead from each pair's seasonal fit of this run."""
    run = Run(spark, root, run_ts)
    fitted = fit_seasonal_arma(spark, root, run_ts)
    return seasonal.forecast_seasonal(fitted, ser.last_observation(run.features()), fc.ARMA_HORIZON)

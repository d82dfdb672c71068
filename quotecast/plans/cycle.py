"""The whole daily cycle for every pair, resumable after a stop.

Stages run in order: ingest the day's quote responses into raw snapshots,
rebuild features from all snapshots, train and register models, run both
backtests, select winners, forecast with both models, and assemble the report.
Every stage writes its result to the store and then leaves a marker in the
attempt's folder; a restarted run skips marked stages and reads their stored
result, so stages also cut the lineage of the next one. An attempt is only
continued while it is the latest one and its input and run time are the same.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import arma
from quotecast.operators import backtests as bt
from quotecast.operators import forecasts as fc
from quotecast.operators import registry as reg
from quotecast.operators import report
from quotecast.operators import series as ser
from quotecast.plans import bars as bar_plans
from quotecast.plans import models as model_plans
from quotecast.plans.payloads import read_raw_snapshots, write_raw_snapshots
from quotecast.schemas import FORECASTS, SELECTIONS
from quotecast.session import latest_ingest_run, run_timestamp
from quotecast.sources import payloads as payload_ops
from quotecast.sources import sinks
from quotecast.sources.tables import is_directory, source_digest

STAGES = ("ingest", "features", "train", "backtests", "select", "forecasts", "report")


#: Tables whose change makes a repeated run start over.
INPUTS = ("quote_payloads", "fx_daily_snapshots", "model_versions", "forecasts", "selections")


class Cycle(model_plans.Run):
    """A daily run: stored snapshots plus those ingested today, one run time, stage markers."""

    service = "daily"

    def __init__(self, spark: SparkSession, root: str, run_ts: datetime | str | None = None):
        super().__init__(spark, root, run_ts=datetime(1970, 1, 1))
        self.store = f"{self.store}/daily"
        self.run_dir = self.path(f"attempts/{self.current_attempt(f'{source_digest(spark, root, *INPUTS)} {run_ts}')}")
        self.given_snapshots = self.snapshots
        self._run_ts = run_ts

    def resolve_run_ts(self) -> None:
        """After ingest: the run time defaults to the end of the newest snapshot's day."""
        self.run_ts = run_timestamp(self._run_ts) if self._run_ts is not None else latest_ingest_run(self.snapshots)

    def current_attempt(self, purpose: str) -> str:
        """The latest attempt if it had the same input and run time, else a new one.

        History tables hold one result per run time, so what an earlier attempt left there may have been
        replaced since, even if its input is back.
        """
        latest = sinks.read_stored(self.spark, self.path("latest_attempt"), "purpose string, attempt string")
        row = None if latest is None else latest.first()
        if row is not None and row["purpose"] == purpose:
            return row["attempt"]
        attempt = uuid.uuid4().hex
        sinks.overwrite_table(self.spark.createDataFrame([(purpose, attempt)], "purpose string, attempt string"), self.path("latest_attempt"))
        return attempt

    def marker(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}.done"

    def published(self, table: str, schema) -> DataFrame:
        """What this run stored in a history table."""
        return sinks.read_run(self.spark, f"{self.history}/{table}", self.name, schema)

    def done(self, stage: str) -> bool:
        return is_directory(self.spark, self.marker(stage))

    def mark(self, stage: str) -> None:
        self.spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").parquet(self.marker(stage))

    def features(self) -> DataFrame:
        return bar_plans.read_features(self.spark, f"{self.run_dir}/features")

    def forecasts_table(self) -> DataFrame:
        return self.with_earlier(self.table("forecasts"), "forecasts_both", FORECASTS, own=True)

    def selections_table(self) -> DataFrame:
        return self.with_earlier(self.table("selections"), "selections", SELECTIONS, own=True)


def stage(cycle: Cycle, name: str, work) -> None:
    if not cycle.done(name):
        work()
        cycle.mark(name)


def daily_forecast_run(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Run (or resume) the daily cycle over the tables under ``root``; return the report."""
    cycle = Cycle(spark, root, run_ts)
    raw_path = f"{cycle.run_dir}/raw_snapshots"

    # Ingest is keyed by fetch day, so rerunning it replaces the same partitions.
    write_raw_snapshots(payload_ops.daily_snapshot_rows(cycle.table("quote_payloads")), raw_path)
    ingested = read_raw_snapshots(spark, raw_path).drop("request_id")
    cycle.snapshots = cycle.given_snapshots.unionByName(ingested)
    cycle.resolve_run_ts()
    cycle.mark("ingest")

    stage(cycle, "features", lambda: bar_plans.rebuild_features(cycle.snapshots, f"{cycle.run_dir}/features"))

    def train() -> None:
        feats = cycle.features()
        fits = arma.fit_arma(ser.training_returns(feats, model_plans.TRAIN_YEARS))
        model_plans.register_models(cycle, model_plans.model_rows(fits, feats, cycle.registry(), cycle.run_ts))
    stage(cycle, "train", train)

    def backtests() -> None:
        feats = cycle.features()
        latest = reg.latest_models(cycle.registry(own=True))
        results = bt.backtest_arma(latest, ser.calendar_log_returns(feats)).unionByName(
            bt.backtest_naive(feats, ser.naive_one_step(feats)))
        model_plans.store_backtests(cycle, results, "both")
    stage(cycle, "backtests", backtests)

    def select() -> None:
        model_plans.select_current(cycle, cycle.published("backtests_both", model_plans.STORED_BACKTESTS))
    stage(cycle, "select", select)

    def forecasts() -> None:
        last = ser.last_observation(cycle.features())
        latest = reg.latest_models(cycle.registry(own=True))
        prices = fc.forecast_arma(arma.forecast_returns(latest, fc.ARMA_HORIZON), last, cycle.run_ts)
        model_plans.store_forecasts(cycle, prices.unionByName(fc.forecast_naive(last, cycle.run_ts)), "both")
    stage(cycle, "forecasts", forecasts)

    def build_report() -> None:
        fetched = report.report_forecasts(reg.active_selection(cycle.selections_table()),
                                          reg.current_forecasts(cycle.forecasts_table()))
        model_plans.store_report(cycle, report.forecast_report(ser.daily_calendar(cycle.features()), fetched))
    stage(cycle, "report", build_report)

    return cycle.published("report", model_plans.REPORT).select("pair", "date", "kind", "value", "lower", "upper", "winner")

"""Past forecast runs, each from only the snapshots known on its day.

A bar's copies in later snapshots are mostly equal, so each bar is first reduced to its changes. A change holds from
its snapshot until the next one; a run sees the changes that hold on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.parsing import iso_date
from quotecast.operators import arma
from quotecast.operators import bars as ops
from quotecast.operators import series as ser
from quotecast.operators.forecasts import ARMA_HORIZON, NAIVE_HORIZON

RUN = ("pair", "ingest_date")


def bar_changes(snapshots: DataFrame) -> DataFrame:
    """Each bar's changes over the snapshots: its prices from ``known_from`` on, until before ``known_until`` (NULL: still).

    Within one snapshot, and among equally new copies, the preferred copy is that of ``dedupe_bars``.
    """
    dated = snapshots.select("pair", "ingest_date", iso_date("date").alias("date"), *ops.PRICES).where(F.col("date").isNotNull())
    copies = Window.partitionBy("pair", "date", "ingest_date").orderBy(*ops.newest_copy_order())
    one = dated.withColumn("_rank", F.row_number().over(copies)).where(F.col("_rank") == 1).drop("_rank")
    history = Window.partitionBy("pair", "date").orderBy("ingest_date")
    prices = F.struct(*ops.PRICES)
    changed = one.withColumn("_before", F.lag(prices).over(history)).where(F.col("_before").isNull() | ~prices.eqNullSafe(F.col("_before")))
    return changed.select("pair", "date", *ops.PRICES, F.col("ingest_date").alias("known_from"), F.lead("ingest_date").over(history).alias("known_until"))


def bars_per_run(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """The clean bars that each run (pair, ingest_date) knew."""
    days = runs.groupBy("pair").agg(F.array_sort(F.collect_set("ingest_date")).alias("days"))  # one entry per snapshot day
    known = F.filter("days", lambda d: (d >= F.col("known_from")) & (F.col("known_until").isNull() | (d < F.col("known_until"))))
    valid = ops.filter_valid_bars(changes)
    return valid.join(days, "pair").select("pair", F.explode(known).alias("ingest_date"), "date", *ops.PRICES)


def replay_forecasts(snapshots: DataFrame, clean: DataFrame, years: int = 5) -> DataFrame:
    """Both models' price forecasts of every past run beside the closes that followed.

    ``clean`` holds the clean bars of all snapshots. Runs with equal training returns share one fit.
    """
    runs = snapshots.select(*RUN).distinct()
    features = ops.drop_incomplete(ops.bar_features(bars_per_run(bar_changes(snapshots), runs), RUN)).select(*RUN, "date", "close")
    last = ser.last_observation(features, RUN)
    trained = arma.series_arrays(ser.training_returns(features, years, RUN), RUN, ["log_return"]).select(*RUN, "log_return", F.sha2(F.array_join("log_return", " "), 256).alias("training"))
    distinct = trained.groupBy("training").agg(F.any_value("log_return").alias("log_return"))
    fits = arma.fit_arma_arrays(distinct, ["training"])
    fitted = last.join(trained.select(*RUN, "training"), list(RUN), "left").join(fits, "training", "left")
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(ARMA_HORIZON))).alias("h")).withColumn("target_date", F.date_add("last_date", F.col("h")))
    total = F.aggregate(F.sequence(F.lit(1), F.col("h")), F.lit(0.0), lambda s, i: s + F.col("next_mean") * F.pow("phi", i - 1))
    actual = clean.select("pair", F.col("date").alias("target_date"), F.col("close").alias("actual"))
    return steps.join(actual, ["pair", "target_date"]).select(
        *RUN, F.col("h").cast("bigint").alias("step"), "target_date", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"), "phi", "theta", "loglik",
        (F.col("last_close") * F.exp(total)).alias("sarima"), F.when(F.col("h") <= NAIVE_HORIZON, F.col("last_close")).alias("naive"), "actual")

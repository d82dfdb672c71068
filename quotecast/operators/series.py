"""Series views of the feature table: calendar, training window, model returns, baselines.

All are window or aggregate operators partitioned by the series keys. After
cleaning a series holds at most one row per calendar day of its history, so a
pair's partition is bounded by the length of that history, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("pair",)


def _by_date(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def daily_calendar(features: DataFrame, keys: Sequence[str] = KEYS, value: str = "close") -> DataFrame:
    """One row per calendar day from each series' first to last feature date; gaps stay NULL.

    Each feature row expands into the days up to the next feature row, with its
    value on the first of them. This needs no join back to the features and
    reuses the partitioning of the per-series window.
    """
    nxt = F.lead("date").over(_by_date(keys))
    spans = features.select(
        *keys, "date", F.col(value).alias("_value"),
        F.sequence(F.col("date"), F.coalesce(F.date_sub(nxt, 1), F.col("date"))).alias("_days"),
    )
    return spans.select(*keys, "_value", F.posexplode("_days").alias("_pos", "_day")).select(
        *keys, F.col("_day").alias("date"),
        F.when(F.col("_pos") == 0, F.col("_value")).alias(value),
    )


def training_window(series: DataFrame, years: int = 5, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows whose calendar year is greater than the year of the series' last date minus ``years``."""
    last_year = F.year(F.max("date").over(Window.partitionBy(*keys)))
    return (series.withColumn("_last_year", last_year)
            .where(F.year("date") > F.col("_last_year") - years).drop("_last_year"))


def calendar_log_returns(features: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Log returns between adjacent calendar days that both have a close.

    Returns across weekends and other gaps are dropped, unlike the stored
    bar-to-bar ``log_return``. Computed from consecutive feature rows, which is
    the same as differencing the daily calendar.
    """
    w = _by_date(keys)
    prev_date = F.lag("date").over(w)
    prev_close = F.lag("close").over(w)
    r = features.select(
        *keys, "date",
        F.when(F.datediff("date", prev_date) == 1, F.ln("close") - F.ln(prev_close)).alias("log_return"),
    )
    return r.where(F.col("log_return").isNotNull())


def training_returns(features: DataFrame, years: int = 5, keys: Sequence[str] = KEYS) -> DataFrame:
    """Model input: calendar log returns whose date and the day before lie in the training window.

    The window is the last feature date's calendar year and the ``years - 1``
    before it. Both windows share one partitioning, so this is a single shuffle.
    """
    w = _by_date(keys)
    last_year = F.year(F.max("date").over(Window.partitionBy(*keys)))
    r = features.select(
        *keys, "date",
        F.when(F.datediff("date", F.lag("date").over(w)) == 1,
               F.ln("close") - F.ln(F.lag("close").over(w))).alias("log_return"),
        (last_year - years).alias("_floor"),
    )
    return r.where(
        F.col("log_return").isNotNull() & (F.year(F.date_sub("date", 1)) > F.col("_floor"))
    ).drop("_floor")


def naive_one_step(features: DataFrame, days: int = 180, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each close of the last ``days`` calendar days with the previous calendar day's close.

    The slice is dated after ``last_date - days``; the slice's first day and the
    day after any gap have no prediction.
    """
    w = _by_date(keys)
    last_date = F.max("date").over(Window.partitionBy(*keys))
    prev_date = F.lag("date").over(w)
    paired = features.select(
        *keys, "date", F.col("close").alias("actual"), F.lag("close").over(w).alias("predicted"),
        prev_date.alias("_prev_date"), F.date_sub(last_date, days).alias("_start"),
    )
    return paired.where(
        (F.datediff("date", "_prev_date") == 1) & (F.col("_prev_date") > F.col("_start"))
        & F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    ).select(*keys, "date", "actual", "predicted")


def last_observation(features: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each series' latest feature date and its close: where both forecasts start."""
    return features.groupBy(*keys).agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))


def trailing_rows(df: DataFrame, n: int, keys: Sequence[str] = KEYS, order: str = "date") -> DataFrame:
    """The latest ``n`` rows of each series, numbered oldest first as ``step``.

    ``row_number() <= n`` runs as a per-partition group limit before the shuffle.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    tail = df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n)
    oldest = Window.partitionBy(*keys).orderBy(order)
    return tail.drop("_rank").withColumn("step", F.row_number().over(oldest).cast("bigint"))


def return_quantiles(features: DataFrame, probs: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
                     accuracy: int = 10000, keys: Sequence[str] = KEYS,
                     value: str = "log_return") -> DataFrame:
    """Approximate quantiles of a value per series with Spark's mergeable quantile sketch.

    ``percentile_approx`` with accuracy A has rank error at most n / A, well inside
    a 1% bound, and builds partial sketches before the shuffle.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    names = ["q" + f"{p:.2f}"[2:] for p in probs]
    agg = features.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])

"""Intraday bars: one trustworthy bar per symbol, interval and timestamp, and daily views.

Deduplication is keyed by (symbol, interval, timestamp), so a busy symbol spreads
over all tasks; the daily views group by (symbol, interval, date), which bounds
a group by the bars of one trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.parsing import iso_timestamp_text

KEYS = ("symbol", "interval", "timestamp")
PRICES = ("open", "high", "low", "close")
COLUMNS = ("symbol", "interval", "timestamp", "open", "high", "low", "close", "volume")


def best_copy_order() -> list[Column]:
    """Preference among copies of one bar: greatest volume, then higher close, open, high, low; NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in ("volume", "close", "open", "high", "low")]


def valid_intraday(c: str = "close") -> Column:
    """All four prices present and above 0, and high >= low."""
    cond = F.lit(True)
    for p in PRICES:
        cond = cond & F.col(p).isNotNull() & (F.col(p) > 0)
    return F.coalesce(cond & (F.col("high") >= F.col("low")), F.lit(False))


def normalise_timestamps(raw: DataFrame) -> DataFrame:
    """'T' separators read as spaces; rows whose timestamp is not a real one are dropped."""
    return raw.withColumn("timestamp", iso_timestamp_text("timestamp")).where(F.col("timestamp").isNotNull())


def clean_intraday(raw: DataFrame) -> DataFrame:
    """The winning copy of each bar, kept only if valid; a bar whose winner is invalid is absent."""
    w = Window.partitionBy(*KEYS).orderBy(*best_copy_order())
    best = normalise_timestamps(raw).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.where(valid_intraday()).select(*COLUMNS)


def daily_bars(clean: DataFrame) -> DataFrame:
    """One bar per symbol, interval and local date: first open, last close, extremes, volume, count."""
    day = F.to_date(F.substring("timestamp", 1, 10))
    return clean.withColumn("date", day).groupBy("symbol", "interval", "date").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def realized_volatility(clean: DataFrame) -> DataFrame:
    """Sum of squared log returns between consecutive bars of each day, and its square root."""
    day = F.to_date(F.substring("timestamp", 1, 10))
    with_day = clean.withColumn("date", day)
    w = Window.partitionBy("symbol", "interval", "date").orderBy("timestamp")
    rets = with_day.select("symbol", "interval", "date",
                           F.ln(F.try_divide(F.col("close"), F.lag("close").over(w))).alias("r"))
    agg = rets.groupBy("symbol", "interval", "date").agg(
        F.count("r").alias("n_returns"), F.sum(F.col("r") * F.col("r")).alias("_rv"))
    rv = F.when(F.col("n_returns") > 0, F.col("_rv"))
    return agg.select("symbol", "interval", "date", "n_returns", rv.alias("realized_variance"),
                      F.sqrt(rv).alias("realized_vol"))


def intraday_features(clean: DataFrame) -> DataFrame:
    """Returns, gaps, candle measures and the next bar's return of each clean bar, per symbol and interval.

    Neighbours are looked up within a day. A day's first and last bar get theirs from a table with one row per day, so a
    busy symbol spreads over as many tasks as it has days. A series' first and last bar, which lack a neighbour, are
    dropped.
    """
    series, day = ["symbol", "interval"], F.substring("timestamp", 1, 10)
    bar = F.struct("timestamp", "close")
    bars = clean.withColumn("_day", day)
    ends = bars.groupBy(*series, "_day").agg(F.min(bar).alias("first"), F.max(bar).alias("last"))
    days = Window.partitionBy(*series).orderBy("_day")
    borders = ends.select(*series, "_day", F.lag("last").over(days).alias("_before"), F.lead("first").over(days).alias("_after"))
    within = Window.partitionBy(*series, "_day").orderBy("timestamp")
    rows = bars.join(borders, [*series, "_day"]).withColumns({
        "_before": F.coalesce(F.lag(bar).over(within), F.col("_before")), "_after": F.coalesce(F.lead(bar).over(within), F.col("_after"))})
    gap = F.expr("timestampdiff(SECOND, cast(_before.timestamp as timestamp_ntz), cast(timestamp as timestamp_ntz))")
    return rows.where(F.col("_before").isNotNull() & F.col("_after").isNotNull()).select(
        *COLUMNS, F.col("_before.close").alias("prev_close"), F.ln(F.col("close") / F.col("_before.close")).alias("log_return"),
        gap.cast("bigint").alias("gap_seconds"), (F.col("high") - F.col("low")).alias("range"), (F.col("close") - F.col("open")).alias("body"),
        F.ln(F.col("_after.close") / F.col("close")).alias("target_return"))

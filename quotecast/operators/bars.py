"""Daily bar cleaning: parse dates, pick one copy per bar, validate, derive features.

Raw snapshots repeat a pair's whole history on every ingest day, so one pair can
hold a large share of all raw rows. Everything that touches raw rows is keyed by
``(pair, date)`` or finer and so spreads a hot pair over all tasks. Only after
deduplication, when a pair has at most one row per calendar day of its fixed
history, do operators partition by pair alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.parsing import is_nan_safe, iso_date

KEYS = ("pair",)
PRICES = ("open", "high", "low", "close")
#: Most snapshot rows that one task sorts or groups, on average.
TASK_ROWS = 200_000


def task_count(rows: DataFrame) -> int:
    """Number of partitions that keeps each at about ``TASK_ROWS`` rows, so that a task needs no more memory when the input grows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def valid_prices(o: Column | str = "open", h: Column | str = "high",
                 lo: Column | str = "low", c: Column | str = "close") -> Column:
    """The bar validity rule: open > 0, high >= low, close > 0, none NULL or NaN.

    ``high = low`` passes; ``low > 0`` and open/close inside the range are not
    checked. Never NULL.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in (o, h, lo, c)]
    present = F.lit(True)
    for x in cols:
        present = present & x.isNotNull() & ~is_nan_safe(x)
    o, h, lo, c = cols
    return F.coalesce(present & (o > 0) & (h >= lo) & (c > 0), F.lit(False))


def cast_bar_dates(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot row with ``bar_date``: the parsed ISO date, or NULL."""
    return snapshots.select(
        "pair", "ingest_date", "date", iso_date("date").alias("bar_date"),
        *PRICES,
    )


def newest_copy_order() -> list[Column]:
    """Preference among copies of one bar: newest snapshot, then higher close, open, high, low.

    Spark orders NaN above every number; ``desc_nulls_last`` puts NULL below all.
    """
    return [F.col("ingest_date").desc()] + [F.col(c).desc_nulls_last() for c in ("close", "open", "high", "low")]


def dedupe_bars(snapshots: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep the newest copy of each bar; drop rows whose date is not a real ISO date.

    Validation comes afterwards, so an invalid newest copy still wins here.
    The rows are dealt by ``(*keys, date)`` before anything is sorted, as one file can
    hold far more rows than a task should sort.
    """
    dated = snapshots.withColumn("_bar_date", iso_date("date")).where(F.col("_bar_date").isNotNull())
    dated = dated.drop("date").withColumnRenamed("_bar_date", "date")
    return newest_copies(dated.repartition(task_count(snapshots), *keys, "date"), keys)


def newest_copies(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The preferred copy of each bar, from rows whose ``date`` is a date."""
    w = Window.partitionBy(*keys, "date").orderBy(*newest_copy_order())
    return bars.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Drop bars failing the validity rule; use after ``dedupe_bars``."""
    return bars.where(valid_prices())


def clean_bars(snapshots: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``dedupe_bars`` then ``filter_valid_bars``: the trusted daily bars."""
    return filter_valid_bars(dedupe_bars(snapshots, keys))


def bar_features(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add bar-to-bar features over clean bars, per series in date order.

    ``prev_close`` is the previous clean bar's close however long the gap,
    ``log_return = ln(close / prev_close)``, ``gap_days`` the days since that bar,
    ``range = high - low``, ``body = close - open`` and ``target_return_1d`` the
    next bar's log return.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    prev_close = F.lag("close").over(w)
    with_returns = bars.select(
        "*",
        prev_close.alias("prev_close"),
        F.ln(F.try_divide(F.col("close"), prev_close)).alias("log_return"),
        F.datediff(F.col("date"), F.lag("date").over(w)).cast("int").alias("gap_days"),
        (F.col("high") - F.col("low")).alias("range"),
        (F.col("close") - F.col("open")).alias("body"),
    )
    return with_returns.withColumn("target_return_1d", F.lead("log_return").over(w))


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drop rows without a return or a label: each series' first and last clean bar."""
    return features.where(
        F.col("log_return").isNotNull() & ~is_nan_safe("log_return")
        & F.col("target_return_1d").isNotNull() & ~is_nan_safe("target_return_1d")
    )


FEATURE_COLUMNS = (
    "pair", "date", "open", "high", "low", "close", "from_symbol", "to_symbol", "ingest_date",
    "prev_close", "log_return", "gap_days", "range", "body", "target_return_1d",
)


def daily_features(snapshots: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The feature table from raw snapshots: clean bars, features, incomplete rows dropped."""
    return features_of_clean(clean_bars(snapshots, keys).repartition(task_count(snapshots), *keys), keys)


def features_of_clean(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The feature table from clean bars."""
    return drop_incomplete(bar_features(bars, keys)).select(*FEATURE_COLUMNS)


def bar_quality_report(snapshots: DataFrame) -> DataFrame:
    """Per pair and snapshot: rows, bad dates, weekend dates, invalid prices and exact repeats.

    Rows are first grouped by all their columns (Spark groups NULL with NULL and
    NaN with NaN), which both finds exact repeats and shrinks the data before the
    per-snapshot aggregate.
    """
    distinct = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("_n"))
    bar_date = iso_date("date")
    flags = distinct.select(
        "pair", "ingest_date", "_n",
        bar_date.isNull().alias("_bad_date"),
        (bar_date.isNotNull() & F.dayofweek(bar_date).isin(1, 7)).alias("_weekend"),
        (~valid_prices()).alias("_invalid"),
    )

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("_n")).otherwise(0)).cast("bigint")

    return flags.groupBy("pair", "ingest_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        weighted("_bad_date").alias("bad_dates"),
        weighted("_weekend").alias("weekend_dates"),
        weighted("_invalid").alias("invalid_prices"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Bars whose close took at least two values across snapshots, first and last delivered."""
    rows = (
        snapshots.select("pair", "ingest_date", iso_date("date").alias("date"), "close")
        .where(F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))
        .repartition(task_count(snapshots), "pair", "date").distinct()
    )
    per_bar = rows.groupBy("pair", "date").agg(
        F.size(F.collect_set("ingest_date")).cast("bigint").alias("snapshots"),  # a bar has few copies
        F.size(F.collect_set("close")).cast("bigint").alias("distinct_closes"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.min_by("close", F.struct(F.col("ingest_date"), -F.col("close"))).alias("first_close"),
        F.max("ingest_date").alias("last_ingest_date"),
        F.max_by("close", F.struct("ingest_date", "close")).alias("last_close"),
    )
    return per_bar.where(F.col("distinct_closes") >= 2).select(
        "pair", "date", "snapshots", "distinct_closes", "first_ingest_date", "first_close",
        "last_ingest_date", "last_close",
    )


def late_arriving_bars(snapshots: DataFrame) -> DataFrame:
    """Bars missing from at least one snapshot of their pair taken after the bar's date.

    Expected snapshots are counted with a running count over the pair's snapshot
    days merged with its bar dates, not by pairing bars with snapshots, so the
    work per pair is linear in its bars plus its snapshots.
    """
    dated = snapshots.select(
        "pair", "ingest_date", F.try_to_date("ingest_date", "yyyy-MM-dd").alias("_ingest_day"),
        iso_date("date").alias("date"),
    )
    snaps = dated.select("pair", "ingest_date", "_ingest_day").distinct()
    tasks = task_count(snapshots)
    held = (
        dated.where(F.col("date").isNotNull()).select("pair", "date", "ingest_date", "_ingest_day")
        .repartition(tasks, "pair", "date").distinct()
        .groupBy("pair", "date").agg(
            F.min("ingest_date").alias("first_seen"),
            F.count(F.when(F.col("_ingest_day") > F.col("date"), 1)).alias("_held"),
        )
    )
    events = held.select(
        "pair", F.col("date").alias("_day"), F.lit(0).alias("_is_snap"), "date", "first_seen", "_held",
    ).unionByName(
        snaps.select(
            "pair", F.col("_ingest_day").alias("_day"), F.lit(1).alias("_is_snap"),
            F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("first_seen"),
            F.lit(None).cast("bigint").alias("_held"),
        )
    ).repartition(tasks, "pair")
    upto = Window.partitionBy("pair").orderBy(F.col("_day"), F.col("_is_snap").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("pair")
    counted = events.select(
        "*",
        (F.sum("_is_snap").over(total) - F.sum("_is_snap").over(upto)).alias("expected"),
    ).where(F.col("_is_snap") == 0)
    return counted.select(
        "pair", "date", "first_seen", F.col("expected").cast("bigint").alias("expected"),
        (F.col("expected") - F.col("_held")).cast("bigint").alias("missed"),
    ).where(F.col("missed") > 0)


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Per pair and snapshot: rows, distinct valid dates, their range and the symbols."""
    bar_date = iso_date("date")
    return snapshots.groupBy("pair", "ingest_date").agg(
        F.min("from_symbol").alias("from_symbol"),
        F.min("to_symbol").alias("to_symbol"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(bar_date).alias("valid_dates"),
        F.min(bar_date).alias("first_date"),
        F.max(bar_date).alias("last_date"),
    )


def ingest_row_counts(snapshots: DataFrame, clean: DataFrame, features: DataFrame) -> DataFrame:
    """Per pair: raw rows, snapshots, clean bars and feature rows, zero when a stage leaves none."""
    raw = snapshots.groupBy("pair").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("ingest_date").alias("snapshots"))
    kept = clean.groupBy("pair").agg(F.count(F.lit(1)).alias("clean_bars"))
    feats = features.groupBy("pair").agg(F.count(F.lit(1)).alias("feature_rows"))
    return raw.join(kept, "pair", "left").join(feats, "pair", "left").select(
        "pair", "raw_rows", "snapshots",
        F.coalesce("clean_bars", F.lit(0)).cast("bigint").alias("clean_bars"),
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
    )


def series_summary(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series: date range, bar count and mean and sample spread of bar-to-bar log returns."""
    w = Window.partitionBy(*keys).orderBy("date")
    rets = clean.select(*keys, "date", F.ln(F.try_divide(F.col("close"), F.lag("close").over(w))).alias("r"))
    return rets.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count("r").alias("returns"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("stddev_return"),
    )


def missing_weekdays(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weekdays strictly inside each series' clean history that have no clean bar.

    Each clean bar expands the days up to the next clean bar, so no calendar is
    joined back: a gap's weekdays come from the bar before it.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    nxt = F.lead("date").over(w)
    spans = clean.select(*keys, "date", nxt.alias("_next")).where(
        F.col("_next").isNotNull() & (F.datediff("_next", "date") > 1))
    days = spans.select(
        *keys, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))
    return days.where(~F.dayofweek("date").isin(1, 7))

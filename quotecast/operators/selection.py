"""Model selection per series from current backtest scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions.parsing import is_nan_safe

KEYS = ("pair",)
# Candidates in priority order: an exact tie goes to the first.
CANDIDATES = ("NAIVE", "SARIMA")


def candidate_scores(current: DataFrame, metric: str = "mae",
                     models: Sequence[str] = CANDIDATES) -> DataFrame:
    """The usable score of each candidate, with its priority; NULL and NaN scores are removed."""
    prio = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model"))
    return current.select("pair", "model", F.col(metric).alias("score"), prio.alias("priority")).where(
        (F.col("priority") > 0) & F.col("score").isNotNull() & ~is_nan_safe("score"))


def select_best(current: DataFrame, metric: str = "mae", models: Sequence[str] = CANDIDATES) -> DataFrame:
    """Winner per pair by the lowest score among pairs scored by every candidate.

    Pairs lacking a usable score for some candidate get no row (they are listed
    by ``missing_candidates``) and do not stop the others.
    """
    scores = candidate_scores(current, metric, models)
    per_pair = scores.groupBy("pair").agg(
        F.count_distinct("model").alias("_n"),
        F.min_by(F.struct("model", "score"), F.struct("score", "priority")).alias("_best"),
    )
    return per_pair.where(F.col("_n") == len(models)).select(
        "pair", F.col("_best.model").alias("selected_model"), F.col("_best.score").alias("metric_value"))


def selection_rows(best: DataFrame, run_ts, metric: str = "mae") -> DataFrame:
    """Selection history rows: winner, metric, value, model location and the run's time."""
    return best.select(
        "pair", "selected_model", F.lit(metric).alias("metric"), F.col("metric_value").cast("double"),
        F.concat(F.lit("models/"), F.lower("selected_model"), F.lit("/"), F.col("pair"), F.lit("/latest"))
        .alias("model_path"),
        F.lit(run_ts).cast("timestamp").alias("selected_at"),
    )


def select_common_scale(naive: DataFrame, sarima: DataFrame) -> DataFrame:
    """Winner per pair with both models scored on the same returns; a tie goes to NAIVE."""
    n = naive.select("pair", F.col("mae").alias("naive_mae"))
    s = sarima.select("pair", F.col("mae").alias("sarima_mae"))
    both = n.join(s, "pair").where(F.col("naive_mae").isNotNull() & F.col("sarima_mae").isNotNull())
    return both.select(
        "pair",
        F.when(F.col("sarima_mae") < F.col("naive_mae"), F.lit("SARIMA")).otherwise(F.lit("NAIVE"))
        .alias("selected_model"),
        "naive_mae", "sarima_mae",
    )

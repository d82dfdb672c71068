"""Toxicity by a classifier chain of linear models.

Categories are predicted in a fixed order. The model of each category sees which words and word
beginnings a text has, and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the row (out-of-fold predictions), nor were their features
chosen by it, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import stored
from quotecast.llm.words import WordHasher, ascii_words, pieces

TRAIN_ROWS = 10_000
FEATURES = 20_000
#: Standard deviations from chance at which a feature's labels are fully trusted. The penalty of others grows with
#: the power 2 * CAUTION, so that the rare words of a language with few labels count, but chance finds hardly do.
SURE = 5.0
CAUTION = 6
FOLDS = 3
BEGINNINGS = (4, 5, 6, 7)
PENALTY = 0.02


def word_features(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) of every word and of its first 4 to 7 bytes; repeats are kept."""
    _, starts, ends, hashes, first = hasher(data, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, of = [hashes], [texts]
    for n in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > n)
        found.append(hasher.spans(starts[longer], starts[longer] + n))
        of.append(texts[longer])
    return np.concatenate(of), np.concatenate(found)


@dataclass
class Chain:
    """Fitted models: sorted feature hashes; per category a bias, weights and weights of earlier probabilities."""

    categories: list[str]
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    models: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def predict(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Probabilities (n x categories) of n texts with features ``columns`` at ``rows``."""
        out = np.zeros((n, len(self.models)))
        for i, (weights, tail) in enumerate(self.models):
            out[:, i] = sigmoid(np.bincount(rows, weights[columns], n) + tail[0] + out[:, :i] @ tail[1:])
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, width: int, dense: np.ndarray, target: np.ndarray, trust: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression with an L2 penalty on 0/1 features at (rows, columns) and some dense columns.

    A feature counts as its ``trust`` (0 to 1) instead of 1, so it needs a larger weight for the same effect.
    """
    n, size = len(target), width + 1 + dense.shape[1]
    parameters, speed, scale = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        score = np.bincount(rows, (trust * parameters[:width])[columns], n) + parameters[width] + dense @ parameters[width + 1:]
        error = sigmoid(score) - target
        slope = np.r_[trust * np.bincount(columns, error[rows], width), error.sum(), error @ dense]
        slope += PENALTY * np.r_[parameters[:width], 0, parameters[width + 1:]]
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        parameters -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return trust * parameters[:width], parameters[width:]


def train(labelled: DataFrame, categories: list[str]) -> Chain:
    """Fit a chain on rows with a text and a 0/1 column per category, in the order given.

    ``labelled`` should be a bounded sample (see ``sample_labels``): its selected features are fitted on the
    driver. Rows with a null text or label are left out; without rows the chain predicts 0.
    """
    rows = stored(labelled.select(F.lower("text").alias("text"), *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)]).dropna().dropDuplicates()
                  .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")))
    names = [f"y{i}" for i in range(len(categories))]
    sums = ", ".join(f"{y} double" for y in names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_words())
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                texts, found = word_features(hasher, data, offsets)
                values, index = np.unique(found, return_inverse=True)
                once = np.unique(index.astype(np.int64) * part.num_rows + texts)
                index, texts = once // part.num_rows, once % part.num_rows
                pairs, index = np.unique(index * FOLDS + np.asarray(part.column("fold"))[texts], return_inverse=True)
                totals = [np.bincount(index, np.asarray(part.column(y))[texts], len(pairs)) for y in names]
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)[pairs // FOLDS]), pa.array((pairs % FOLDS).astype(np.int32)),
                                                  pa.array(np.bincount(index, minlength=len(pairs)).astype(float)), *map(pa.array, totals)], ["feature", "fold", "n", *names])

    # Sums without the rows of each fold in turn, and last over all rows.
    without = [F.sum(F.when(F.col("fold") != k, F.col(c)).otherwise(0.0)).alias(f"{c}_{k}") for k in range(FOLDS + 1) for c in ("n", *names)]
    total = rows.withColumn("n", F.lit(1.0)).agg(*without).first()
    if not total[f"n_{FOLDS}"]:
        return Chain(categories)
    counts = stored(rows.mapInArrow(count, f"feature bigint, fold int, n double, {sums}").groupBy("feature").agg(*without))
    chosen = []
    for k in range(FOLDS + 1):
        n, surprise = F.col(f"n_{k}"), []
        for y in names:
            share = total[f"{y}_{k}"] / max(total[f"n_{k}"], 1)
            surprise.append((F.abs(F.col(f"{y}_{k}") - n * share) / F.sqrt(F.greatest(n, F.lit(1.0)) * max(share * (1 - share), 1e-9))).alias(y))
        chosen.append(counts.select("feature", *surprise).orderBy(F.greatest(F.lit(0.0), *names).desc(), "feature").limit(FEATURES).toPandas())
    hashes = [c["feature"].to_numpy(np.int64).view(np.uint64) for c in chosen]
    shared = np.unique(np.concatenate(hashes))

    def trust(y: str, k: int) -> np.ndarray:
        """Trust in every feature by the rows outside fold ``k``; 0 for those not chosen by them."""
        out = np.zeros(len(shared))
        out[np.searchsorted(shared, hashes[k])] = np.minimum(chosen[k][y].to_numpy() / SURE, 1) ** CAUTION
        return out

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, columns in selected(batches, shared):
            ends = pa.array(np.searchsorted(texts, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(columns, pa.int32())), part.column("fold"), *[part.column(y) for y in names]], ["columns", "fold", *names])

    table = rows.orderBy(F.xxhash64("text"), "text").mapInArrow(encode, f"columns array<int>, fold int, {sums}").toPandas()
    sizes = table["columns"].map(len).to_numpy()
    of, columns = np.repeat(np.arange(len(table)), sizes), np.concatenate([*table["columns"], np.zeros(0, np.int32)]).astype(np.int64)
    fold, width = table["fold"].to_numpy(), len(shared)
    final = np.isin(shared, hashes[FOLDS])
    chain, earlier = Chain(categories, shared[final]), np.zeros((len(table), 0))
    for y in names:
        target, ahead = table[y].to_numpy(), np.zeros(len(table))
        for k in range(FOLDS):
            inside = fold != k
            place = np.cumsum(inside) - 1
            weights, tail = fit_linear(place[of[inside[of]]], columns[inside[of]], width, earlier[inside], target[inside], trust(y, k))
            ahead[~inside] = sigmoid(np.bincount(of, weights[columns], len(table)) + tail[0] + earlier @ tail[1:])[~inside]
        weights, tail = fit_linear(of, columns, width, earlier, target, trust(y, FOLDS))
        chain.models.append((weights[final], tail))
        earlier = np.c_[earlier, ahead]
    return chain


def selected(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, text number, feature number): which selected features each text has, each once, by text."""
    hasher = WordHasher(ascii_words())
    maybe = np.zeros(1 << 20, bool)
    maybe[(features >> np.uint64(44)).astype(np.int64)] = True
    for batch in batches:
        for part, data, offsets in pieces(batch, "text"):
            texts, found = word_features(hasher, data, offsets)
            hit = np.flatnonzero(maybe[(found >> np.uint64(44)).astype(np.int64)])
            texts, found = texts[hit], found[hit]
            at = np.minimum(np.searchsorted(features, found), max(len(features) - 1, 0))
            same = features[at] == found if len(features) else np.zeros(0, bool)
            once = np.unique(texts[same] * max(len(features), 1) + at[same])
            yield part, once // max(len(features), 1), once % max(len(features), 1)


def sample_labels(labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """A sample of at most ``rows`` labels, chosen by the hash of doc_id, small enough to broadcast."""
    return F.broadcast(labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *[c for c in labels.columns]).limit(rows))


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """Add ``p_<category>`` for every category of the chain to the other columns.

    Whole texts are judged, whatever their length. A null or empty text has the probabilities of a text without known words.
    Earlier columns of the same names are replaced.
    """
    added = [f"p_{c}" for c in chain.categories]
    rows = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    schema = type(rows.schema)([*rows.schema.fields])
    for name in added:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def lowered() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pc.utf8_lower(batch.column("text"))], [*(f"c{i}" for i in range(batch.num_columns)), "text"])

        for part, texts, columns in selected(lowered(), model.features):
            found = model.predict(texts, columns, part.num_rows) if model.models else np.zeros((part.num_rows, len(added)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *[pa.array(found[:, i]) for i in range(len(added))]], [f.name for f in schema.fields])

    return rows.mapInArrow(run, schema)

"""Language identification by prediction by partial matching (PPM) over UTF-8 bytes.

For each language the byte counts after every context of up to ``ORDER`` bytes are frozen into a
model. A byte seen after its longest context costs ``-log2(count / (total + distinct))`` bits; an
unseen one costs the escape and then what it costs after the next shorter context, with the mass
of the bytes already ruled out shared among the rest. The language whose model codes the whole
text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.words import pieces

ORDER = 3
TRAIN_DOCUMENTS = 1000
UNKNOWN = "und"


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the ORDER bytes before it in its text (0 before the start) as one integer."""
    codes = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.uint32)
        earlier[back:] = data[:-back] if len(data) > back else 0
        for first in range(back):  # no context reaches into the text before
            at = offsets[:-1] + first
            earlier[at[at < offsets[1:]]] = 0
        codes |= earlier << np.uint32(8 * back)
    return codes


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count byte grams by language within the task."""
    for batch in batches:
        for rows, data, offsets in pieces(batch, "text"):
            codes = byte_grams(data, offsets)
            names, index = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
            of_byte = np.repeat(index, np.diff(offsets))
            for i, name in enumerate(names):
                grams, counts = np.unique(codes[of_byte == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())], ["lang", "gram", "n"])


class ContextTree:
    """Frozen statistics of one language: code lengths of bytes after contexts of up to ORDER bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[np.ndarray, ...]] = []
        for order in range(ORDER + 1):
            known, index = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(index, counts, len(known))
            contexts, of = np.unique(self._context(known, order), return_inverse=True)
            total, distinct = np.bincount(of, n, len(contexts)), np.bincount(of, minlength=len(contexts))
            ruled_out = np.bincount(of, 2.0 ** -self.bits(known, order - 1), len(contexts))
            escape = distinct / (total + distinct) / np.maximum(1 - ruled_out, 1e-9)
            self.levels.append((known, -np.log2(n / (total + distinct)[of]), contexts, -np.log2(escape)))

    @staticmethod
    def _context(grams: np.ndarray, order: int) -> np.ndarray:
        return (grams & np.uint32((1 << 8 * (order + 1)) - 1)) >> np.uint32(8)

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length in bits of the last byte of each gram after its ``order`` bytes of context."""
        if order < 0:
            return np.full(len(grams), 8.0)
        known, cost, contexts, escape = self.levels[order]
        own = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        seen = known[at] == own
        out = cost[at]
        if not seen.all():
            rest = grams[~seen]
            context = self._context(rest, order)
            where = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[~seen] = self.bits(rest, order - 1) + np.where(contexts[where] == context, escape[where], 0)
        return out


def train(labelled: DataFrame, documents: int = TRAIN_DOCUMENTS) -> dict[str, ContextTree]:
    """Fit a context tree per language from whole texts.

    ``documents`` bounds the number of different texts per language; they are chosen by their hash, so the
    choice doesn't depend on order or partitions. Copies count once. Rows without a text or language are left out.
    """
    rows = labelled.where("text is not null and text != '' and lang is not null").select("lang", "text", F.xxhash64("text").alias("text_hash"))
    order = Window.partitionBy("lang").orderBy("text_hash")
    chosen = rows.select("lang", "text_hash").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    sample = rows.join(F.broadcast(chosen), ["lang", "text_hash"], "left_semi").select("lang", "text").distinct()
    table = (sample.mapInArrow(count_grams, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())  # bounded by the sample
    return {lang: ContextTree(own["gram"].to_numpy(np.uint32), own["n"].to_numpy(np.float64)) for lang, own in sorted(table.groupby("lang"))}


def identify(documents: DataFrame, models: dict[str, ContextTree]) -> DataFrame:
    """Predict the language of every whole text; adds lang_pred, score and bits to the other columns but text.

    ``score`` is the probability of the predicted language among the learned ones when all are
    equally likely beforehand; ``bits`` the code length under it. A text that is null or has no letter, or a call
    without models, gives ``und`` with score 0. Equal code lengths go to the first name in order.
    """
    names = sorted(models)
    rows = documents.drop("lang_pred", "score", "bits").withColumn("_letters", F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)))
    table = {}
    if names:
        grams = np.unique(np.concatenate([models[x].levels[-1][0] for x in names]))
        table = {"grams": grams, "bits": np.stack([models[x].bits(grams) for x in names]).astype(np.float32), "models": [models[x] for x in names]}
    shared = documents.sparkSession.sparkContext.broadcast(table)
    kept = [f for f in rows.schema.fields if f.name not in ("text", "_letters")]
    schema = type(rows.schema)([*kept]).add("lang_pred", "string").add("score", "double").add("bits", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                total = np.zeros((max(1, len(names)), part.num_rows))
                if names and len(data):
                    codes = byte_grams(data, offsets)
                    at = np.minimum(np.searchsorted(model["grams"], codes), len(model["grams"]) - 1)
                    new = np.flatnonzero(model["grams"][at] != codes)
                    unseen, index = np.unique(codes[new], return_inverse=True)
                    filled = np.flatnonzero(np.diff(offsets))
                    for i, tree in enumerate(model["models"]):
                        cost = model["bits"][i][at]
                        if len(new):
                            cost[new] = tree.bits(unseen)[index]
                        total[i, filled] = np.add.reduceat(cost, offsets[filled], dtype=np.float64)
                best = total.argmin(axis=0)
                least = total.min(axis=0)
                score = 1 / np.exp2(np.maximum(least - total, -1000)).sum(axis=0)
                letters = np.array(part.column("_letters").to_pylist(), bool) & bool(names)
                labels = [names[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in kept], pa.array(labels, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(least)],
                    [*[f.name for f in kept], "lang_pred", "score", "bits"])

    return rows.mapInArrow(run, schema)

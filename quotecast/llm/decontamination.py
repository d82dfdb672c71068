"""Benchmark decontamination by winnowed word fingerprints.

Documents and benchmark items are cut into words, and every run of ``GRAM`` words is hashed.
Of each ``WINDOW - GRAM + 1`` neighbouring hashes the smallest is kept as a fingerprint
(winnowing), so any ``WINDOW`` words that a document shares with an item share a fingerprint
at the same place. Fingerprints are joined, and each match is extended word by word to both
sides, which makes the result exact. Items shorter than a window match as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import drop_rows, text_hash
from quotecast.llm.words import WordHasher, ascii_words, grams, pieces

WINDOW = 10
GRAM = 5
FILTER_BITS = 25
BROADCAST_CONTEXTS = 200_000

PRINTS = pa.list_(pa.struct([
    ("need", pa.int32()), ("key", pa.int64()), ("before", pa.list_(pa.string())),
    ("after", pa.list_(pa.string())), ("at", pa.list_(pa.int32())),
]))
PRINTS_DDL = "array<struct<need int, key bigint, before array<string>, after array<string>, at array<int>>>"


def winnow(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the k-gram hashes that are smallest in some window lying within one text.

    Equal smallest hashes are all kept, so the choice depends only on the words of a window.
    """
    span = WINDOW - GRAM + 1
    n = max(0, len(codes) - span + 1)
    low = codes[:n].copy()
    for j in range(1, span):
        np.minimum(low, codes[j:j + n], out=low)
    low[~starts_within(n, first, WINDOW)] = 0  # mixed hashes are practically never 0
    chosen = np.zeros(len(codes), bool)
    for j in range(span):
        chosen[j:j + n] |= codes[j:j + n] == low
    return np.flatnonzero(chosen)


def starts_within(n: int, first: np.ndarray, length: int) -> np.ndarray:
    """Which of the first n word positions begin ``length`` words of one text."""
    ok = np.ones(n + 1, np.int32)
    ok[:] = 0
    lo = np.minimum(first[:-1], n)
    hi = np.minimum(np.maximum(first[1:] - length + 1, first[:-1]), n)
    np.add.at(ok, lo, 1)
    np.add.at(ok, hi, -1)
    return np.cumsum(ok[:-1]) > 0


def fingerprints(short: list[int], bits: np.ndarray | None, whole_items: bool):
    """Build the task function that adds ``n_words`` and ``prints`` to rows with a text.

    ``short`` lists the lengths of items below a window; ``bits`` is the fixed-size filter of
    keys worth keeping (None keeps all); ``whole_items`` takes short texts as one window.
    """

    def keep(keys: np.ndarray) -> np.ndarray:
        if bits is None:
            return np.ones(len(keys), bool)
        slot = keys >> np.uint64(64 - FILTER_BITS)
        return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_words())
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                mapped, starts, ends, hashes, first = hasher(data, offsets)
                counts = np.diff(first)
                found = []
                codes = grams(hashes, GRAM)
                at = winnow(codes, first)
                at = at[keep(codes[at])]
                found.append((WINDOW, at, codes[at]))
                for n in short:
                    codes = grams(hashes, n)
                    ok = starts_within(len(codes), first, n)
                    at = np.flatnonzero(ok & keep(codes))
                    if whole_items:
                        at = at[counts[np.searchsorted(first, at, "right") - 1] == n]
                    found.append((n, at, codes[at]))
                prints: list[dict] = [{} for _ in range(rows.num_rows)]

                def words(a: int, b: int) -> tuple[str, ...]:
                    return tuple(mapped[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") for i in range(a, b))

                for need, at, keys in found:
                    texts = np.searchsorted(first, at, "right") - 1
                    for p, key, t in zip(at.tolist(), keys.view(np.int64).tolist(), texts.tolist()):
                        lo, hi = int(first[t]), int(first[t + 1])
                        side = WINDOW - GRAM if need == WINDOW else 0
                        context = (need, key, words(max(lo, p - side), p)[::-1], words(p, min(hi, p + need)))
                        prints[t].setdefault(context, []).append(p - lo)
                column = [[{"need": c[0], "key": c[1], "before": c[2], "after": c[3], "at": at} for c, at in x.items()] for x in prints]
                kept = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "text"]
                names = [name for name in rows.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64()), pa.array(column, PRINTS)], [*names, "n_words", "prints"])

    return run


def shared_words(a: str, b: str) -> F.Column:
    """Number of equal leading elements of two arrays."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same).cast("bigint"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    Returns one row per row of ``documents``: doc_id, text_hash, n_words, spans (sorted
    word ranges ``[start, end)``, which may overlap), n_hit (words inside any span) and items (sorted distinct
    item_ids as strings). A window is 10 consecutive words of an item; an item of 1 to 9 words is
    one window. Null and wordless texts have no words and no hits; rows with a repeated or null
    doc_id keep rows of their own; an empty benchmark hits nothing. Extra columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    prints = (items.mapInArrow(fingerprints(list(range(1, WINDOW)), None, True), f"item string, n_words bigint, prints {PRINTS_DDL}")
              .where("item is not null")
              .select("item", F.explode("prints").alias("p"))
              .groupBy("p.need", "p.key", F.col("p.before").alias("item_before"), F.col("p.after").alias("item_after"))
              .agg(F.sort_array(F.collect_set("item")).alias("items")))
    slots = (prints.select("need", F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("slot")).groupBy(F.expr("slot div 32768").alias("block"))
             .agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits"), F.collect_set("need").alias("needs"), F.count("*").alias("n")).collect())
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)  # at most 1024 blocks of 4 KiB, whatever the benchmark holds
    for row in slots:
        bits[row["block"] * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    short = sorted({n for row in slots for n in row["needs"]} - {WINDOW})
    shared = spark.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fingerprints(short, shared.value, False)(batches)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash"), "text")
    scanned = numbered.mapInArrow(scan, f"row bigint, doc_id bigint, text_hash bigint, n_words bigint, prints {PRINTS_DDL}")
    if sum(row["n"] for row in slots) <= BROADCAST_CONTEXTS:
        prints = F.broadcast(prints)
    matched = (scanned.select("row", "doc_id", "text_hash", "n_words", F.explode_outer("prints").alias("p"))
               .select("row", "doc_id", "text_hash", "n_words", "p.*")
               .join(prints, ["need", "key"], "left")
               .withColumns({"left": shared_words("before", "item_before"), "right": shared_words("after", "item_after")})
               .withColumn("hit", F.coalesce(F.col("left") + F.col("right") >= F.col("need"), F.lit(False)))
               .select("row", "doc_id", "text_hash", "n_words", F.when(F.col("hit"), F.transform("at", lambda at: F.struct(
                   (at - F.col("left")).alias("start"), (at + F.col("right")).alias("end")))).alias("spans"),
                   F.when(F.col("hit"), F.col("items")).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")))
    return (matched.groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"), F.first("n_words").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "text_hash", "n_words", "spans", covered["n"].alias("n_hit"), "items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no window with the benchmark; columns and texts stay as they are."""
    return drop_rows(documents, find_contamination(documents, benchmark).where("n_hit > 0"))

"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts anywhere else. Every such
string holds an anchor: the smallest hash among its runs of ``CORE`` bytes, at the same place in
every copy. So text around an anchor needs a look only if the anchor's core is repeated. Where the
whole surroundings of an anchor are repeated too, all strings around it are; where they are not (at
the edges of copies), each string is counted by its own hash. Everything is a count or a join on
hashes, so a passage may have any number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import stored, text_hash
from quotecast.llm.words import MULTIPLIER, WordHasher, pieces

LENGTH = 400
CORE = 200
BROADCAST_RUNS = 1_000_000


class ByteHasher(WordHasher):
    """Hashes any byte ranges of a piece of text."""

    def load(self, data: np.ndarray) -> None:
        self._grow(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])


def anchors(hasher: ByteHasher, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: (text, anchor, first start, last start)."""
    size = int(offsets[-1])
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    bits = np.uint64(size.bit_length())
    places = np.arange(size - CORE + 1)
    low = hasher.spans(places, places + CORE) >> bits << bits | places.astype(np.uint64)
    width, step = LENGTH - CORE + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    anchor = (low & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + LENGTH <= offsets[text + 1]
    starts, text, anchor = starts[inside], text[inside], anchor[inside]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) if len(starts) else starts
    last = np.r_[new[1:], len(starts)] - 1
    return text[new], anchor[new], starts[new], starts[last]


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of strings: its anchor's core, its whole surroundings, and where it lies."""
    hasher = ByteHasher(np.zeros(256, np.uint8))
    for batch in batches:
        for rows, data, offsets in pieces(batch, "text"):
            hasher.load(data)
            text, anchor, first, last = anchors(hasher, offsets)
            around = hasher.spans(first, last + LENGTH) + (anchor - first).astype(np.uint64) * MULTIPLIER
            yield pa.RecordBatch.from_arrays([
                *rows.select(["doc_id", "text_hash"]).take(pa.array(text)).columns, pa.array(hasher.spans(anchor, anchor + CORE).view(np.int64)), pa.array(around.view(np.int64)),
                pa.array(first - offsets[text], pa.int64()), pa.array(last - offsets[text], pa.int64())], ["doc_id", "text_hash", "core", "around", "first", "last"])


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every string that begins in one of the ``runs`` of a text."""
    hasher = ByteHasher(np.zeros(256, np.uint8))
    for batch in batches:
        for rows, data, offsets in pieces(batch, "text"):
            hasher.load(data)
            for i, runs in enumerate(rows.column("runs").to_pylist()):
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
                codes = hasher.spans(starts + offsets[i], starts + offsets[i] + LENGTH)
                number = np.full(len(starts), rows.column("no")[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(codes.view(np.int64)), pa.array(starts, pa.int64())], ["no", "string", "first"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the strings that begin in ``spans`` from each text."""
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            text = (batch.column("text")[i].as_py() or "").encode()
            edges = np.zeros(len(text) + 1, np.int64)
            for run in batch.column("spans")[i].as_py() or []:
                edges[run["first"]] += 1
                edges[run["last"] + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))] if out else []
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove repeated strings from every text, as UTF-8 bytes.

    Returns one row per row of ``documents``: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept
    (the remaining bytes) and kept_sha256. Strings are judged on the input and never cross documents; overlapping
    copies count. Null and short texts lose nothing; repeated rows are copies of each other.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash"), "text")
    place, key = "doc_id bigint, text_hash bigint, ", ["doc_id", "text_hash"]
    # Scanning the texts again is cheaper than keeping what comes of it: hashes don't compress.
    runs = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(find_anchors, place + "core bigint, around bigint, first bigint, last bigint")
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("lo"), F.max("around").alias("hi")).where("n > 1").select("core", (F.col("lo") == F.col("hi")).alias("alike"))
    shared = stored(runs.join(cores, "core").drop("core"))
    mixed = shared.where("not alike")
    here = F.struct(*key, "first")
    decided = mixed.groupBy("around").agg(F.count("*").alias("n"), F.min(here).alias("one"))
    mixed = stored(mixed.join(decided, "around"))
    span = F.struct("first", "last")
    edges = mixed.where(here == F.col("one"))  # one run of each kind, so that edges meet the inside of copies
    edges = stored(edges.groupBy(*key).agg(F.collect_list(span).alias("runs")).withColumn("no", F.monotonically_increasing_id()))
    few = edges.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0] <= BROADCAST_RUNS
    strings = join_texts(texts, F.broadcast(edges) if few else edges, "inner").mapInArrow(hash_strings, "no bigint, string bigint, first bigint")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    found = strings.join(again, "string").join(edges.select("no", *key), "no").select(*key, "first", F.col("first").alias("last"))
    found = found.union(shared.where("alike").select(*key, "first", "last")).union(mixed.where("n > 1").select(*key, "first", "last"))
    spans = found.groupBy(*key).agg(F.collect_set(span).alias("spans"))
    return join_texts(texts, spans, "left").mapInArrow(cut_spans, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def join_texts(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join lists to the texts they belong to; null doc_ids match each other."""
    named = lists.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return texts.join(named, texts["doc_id"].eqNullSafe(named["_id"]) & texts["text_hash"].eqNullSafe(named["_hash"]), how).drop("_id", "_hash")

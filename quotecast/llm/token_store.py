"""Token ids in grammar-compressed shards (Re-Pair) with random access by document.

A store is a Parquet dataset with one row per shard: documents in ascending doc_id order, their
lengths, a grammar and the compressed ids. Frequent pairs of neighbouring ids are replaced by new
symbols, repeatedly, until no pair is frequent. Each rule keeps how many ids it stands for, so a
reader finds the symbols that hold a document without expanding those before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm.words import MULTIPLIER, pieces

END_ID = 2
FIRST_SYMBOL = 1 << 24
LEAST_COUNT = 8
SLOT_BITS = 20
SHARD_BYTES = 4 << 20
CACHED_WORDS = 800_000
SEPARATOR = "\x01"
#: ASCII signs but the apostrophe, which can be part of a token with letters.
SIGN = r"[!-&(-/:-@\[-`{-~]"

SCHEMA = ("part int, piece int, doc_ids array<bigint>, lengths binary, rules binary, rule_lengths binary, symbols binary, n_ids bigint")


class WordEncoder:
    """Encodes whole texts with a tokenizer that folds case and never joins characters across white space.

    Each distinct word between blanks is encoded once, from its letters, digits and signs. Those not met before
    are encoded together, with a separator that forms a token of its own.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = self.plain.encode_special_tokens = True
        self.plain.normalizer = None  # ASCII in lower case is normal already
        self.known: dict[str, bytes] = {"": b""}
        self.mark = self._ids(self.tokenizer, SEPARATOR)

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode(self, tokenizer: Tokenizer, new: list[str]) -> None:
        plain = [w for w in new if SEPARATOR not in w]
        for start in range(0, len(plain), 1000):
            words = plain[start:start + 1000]
            ids = self._ids(tokenizer, f" {SEPARATOR} ".join(words))
            cuts = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
            if len(cuts) == len(words) - 1:
                ends = [*cuts.tolist(), len(ids)]
                begins = [0, *(cuts + 1).tolist()] if len(words) > 1 else [0]
                self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(words, begins, ends))
            else:
                self.known.update((w, self._ids(tokenizer, w).tobytes()) for w in words)
        self.known.update((w, self._ids(tokenizer, w).tobytes()) for w in new if SEPARATOR in w)

    def _units(self, units: list[str]) -> list[bytes]:
        new = [u for u in units if u not in self.known]
        self._encode(self.plain, [u for u in new if u.isascii() and u == u.lower()])
        self._encode(self.tokenizer, [u for u in new if u not in self.known])
        return [self.known[u] for u in units]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. New ones are cut where the tokenizer always cuts; no cut is next to an apostrophe."""
        new = [w for w in words if w not in self.known]
        cut = pa.array([w.lower() if w.isascii() else w for w in new], pa.large_string())
        for pattern, spaced in ((f"([A-Za-z])({SIGN})", r"\1 \2"), (f"({SIGN})([A-Za-z])", r"\1 \2"), ("([0-9])", r" \1 ")):
            cut = pc.replace_substring_regex(cut, pattern, spaced)
        ids, lengths = joined(cut, self._units)
        data, ends = ids.tobytes(), (4 * np.cumsum(lengths)).tolist()
        self.known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends], ends))))
        return [self.known[w] for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths): the ids of all texts one after another, each text closed with END_ID, and their number per text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        plain, lengths = joined(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), self._words)
        ids = np.full(len(plain) + len(texts), END_ID, np.uint32)
        ids[np.arange(len(plain)) + np.repeat(np.arange(len(texts)), lengths)] = plain
        return ids, lengths + 1


def joined(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, lengths) of texts from the ids of their parts between blanks; ``encode`` gets each distinct part once."""
    split = pc.split_pattern(texts, " ")
    parts = split.flatten().dictionary_encode()
    encoded = encode(parts.dictionary.to_pylist())
    sizes = np.array([len(x) // 4 for x in encoded], np.int64)
    which = parts.indices.to_numpy()
    counts = sizes[which]
    ends = np.r_[0, np.cumsum(counts)]
    places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
    ids = np.frombuffer(b"".join(encoded), np.uint32)[places]
    return ids, np.diff(ends[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]])


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, shared by the tasks that one Python worker runs."""
    return WordEncoder(definition)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: return (symbols, rules as rows of two symbols, ids that each rule stands for)."""
    symbols, rules, sizes = ids.astype(np.uint64), [np.zeros((0, 2), np.uint64)], np.zeros(0, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        slots = (pairs * MULTIPLIER >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        most = np.bincount(slots, minlength=1 << SLOT_BITS)  # pairs may share a slot, so no pair is more frequent than this
        places = np.flatnonzero((most >= max(LEAST_COUNT, most.max() // 8))[slots])
        likely = pairs[places]
        ordered = np.sort(likely)
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[first, len(ordered)])
        if not len(places) or counts.max() < LEAST_COUNT:
            break
        chosen = ordered[first[counts >= max(LEAST_COUNT, counts.max() // 8)]]
        at = np.minimum(np.searchsorted(chosen, likely), len(chosen) - 1)
        hit = chosen[at] == likely
        places, at = places[hit], at[hit]
        run = np.arange(len(places))
        begin = np.maximum.accumulate(np.where(np.r_[True, np.diff(places) != 1], run, 0))
        apart = (run - begin) % 2 == 0  # of overlapping pairs every second one
        taken = places[apart]
        symbols[taken] = at[apart].astype(np.uint64) + np.uint64(FIRST_SYMBOL + len(sizes))
        kept = np.ones(len(symbols), bool)
        kept[taken + 1] = False
        symbols = symbols[kept]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1)
        rules.append(new)
        sizes = np.r_[sizes, spans(new, sizes).sum(axis=1)]
    return symbols.astype(np.uint32), np.concatenate(rules).astype(np.uint32), sizes


def spans(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    rule = symbols >= FIRST_SYMBOL
    out[rule] = sizes[symbols[rule].astype(np.int64) - FIRST_SYMBOL]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Ids of a run of symbols: replace all rules by their two symbols until none is left."""
    symbols = symbols.astype(np.uint32)
    while (rule := symbols >= FIRST_SYMBOL).any():
        places = np.cumsum(1 + rule) - 1 - rule
        out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
        out[places[~rule]] = symbols[~rule]
        pair = rules[symbols[rule].astype(np.int64) - FIRST_SYMBOL]
        out[places[rule]], out[places[rule] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode every whole text, close each with END_ID and write the store to ``path``.

    A null text counts as empty. Rows with a null doc_id come first; rows with the same doc_id follow
    each other in the order of their texts. Extra columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, piece = word_encoder(definition.value), 0
        for batch in batches:
            for rows, _, _ in pieces(batch, "text", SHARD_BYTES):
                ids, lengths = encoder(rows.column("text"))
                symbols, rules, sizes = compress(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "piece": piece, "doc_ids": rows.column("doc_id").to_pylist(), "lengths": lengths.tobytes(),
                    "rules": rules.tobytes(), "rule_lengths": sizes.tobytes(), "symbols": symbols.tobytes(), "n_ids": len(ids)}], ROW)
                piece += 1

    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


ROW = pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("rules", pa.binary()),
                 ("rule_lengths", pa.binary()), ("symbols", pa.binary()), ("n_ids", pa.int64())])


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian bytes) and ids_crc32.

    With ``first`` or ``last`` only documents in that range of doc_ids are decoded.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # one row per written partition
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("piece")) - F.col("n_ids")
    starts = shards.select("part", "piece", "n_ids").withColumn("inside", inside).join(F.broadcast(before), "part").select("part", "piece", (F.col("before") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths = row["doc_ids"], np.frombuffer(row["lengths"], np.int64)
                rules, sizes = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["rule_lengths"], np.int64)
                symbols, offsets = np.frombuffer(row["symbols"], np.uint32), np.r_[0, np.cumsum(lengths)]
                wanted = [i for i, d in enumerate(doc_ids) if (first is None or d is not None and d >= first) and (last is None or d is not None and d <= last)]
                if not wanted:
                    continue
                ends = np.cumsum(spans(symbols, sizes))
                lo, hi = offsets[wanted[0]], offsets[wanted[-1] + 1]
                a, b = np.searchsorted(ends, lo, "right"), np.searchsorted(ends, hi, "left") + 1
                shift = (ends[a - 1] if a else 0)
                ids = expand(symbols[a:b], rules)
                texts = [ids[offsets[i] - shift:offsets[i + 1] - shift].tobytes() for i in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[i] for i in wanted], pa.int64()), pa.array(offsets[wanted] + row["start"]), pa.array(lengths[wanted]),
                    pa.array(texts, pa.binary()), pa.array([zlib.crc32(x) for x in texts], pa.int64())], ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return shards.join(F.broadcast(starts), ["part", "piece"]).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary, ids_crc32 bigint")

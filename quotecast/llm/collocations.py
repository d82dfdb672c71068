"""Phrases of two to five words that occur together far more often than their parts suggest.

A phrase is scored at each cut into two parts by count * words / (count of first part * count of rest);
the weakest cut counts. No phrase that starts with a word w can score above words / count(w), as the rest
of a phrase occurs at least as often as the phrase. So phrases are grown from the rarest first words
on, which have the highest bounds: a first frontier gives the score that the last listed phrase reaches
at least, and a second one adds every word whose bound still reaches that score. Then the list is settled.

All counts are exact and made by Spark's grouping. What a task needs to know of other tasks' counts
comes as bit filters of fixed size, which let a few phrases too many through and never one too few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.tables import small, stored
from quotecast.llm.words import WordHasher, mix, pieces

LONGEST = 5
LEAST_COUNT = 100
LISTED = 2000
#: Part of a language's word occurrences that the first frontier starts from.
FIRST_SHARE = 1 / 8
#: Bits of each filter (8 MB).
FILTER_BITS = 26
TURN = 13


def phrase_bytes() -> tuple[np.ndarray, np.ndarray]:
    """(what each byte counts as in a word, 0 between words; whether it ends a piece of text)."""
    table, ends = np.arange(256).astype(np.uint8), np.zeros(256, bool)
    table[0] = 255  # a NUL inside a word; 255 never occurs in UTF-8
    table[65:91] += 32
    ends[list(b".,;:!?\n\v\f\r")] = True
    table[ends] = 0
    table[list(b" \t")] = 0
    return table, ends


class PhraseReader:
    """Reads the words of texts with what surrounds them; equal words of two languages differ."""

    def __init__(self):
        table, self.ends = phrase_bytes()
        self.hasher = WordHasher(table)
        self.salts: dict[str, int] = {}

    def salt(self, lang: str) -> int:
        if lang not in self.salts:
            self.salts[lang] = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        return self.salts[lang]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (langs, text of each word, bytes, starts, ends, words, run): ``run`` counts the words from each one to the end of its piece."""
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                mapped, starts, ends, hashes, first = self.hasher(data, offsets)
                if not len(hashes):
                    continue
                langs = rows.column("lang").to_pylist()
                of = np.repeat(np.arange(len(langs)), np.diff(first))
                words = mix(hashes ^ np.array([self.salt(x) for x in langs], np.uint64)[of])
                words[words == 0] = 1  # 0 stands for no word
                breaks = np.r_[0, np.cumsum(self.ends[data])]
                last = np.r_[(of[1:] != of[:-1]) | (breaks[starts[1:]] != breaks[ends[:-1]]), True]
                stops = np.flatnonzero(last)
                yield langs, of, mapped, starts, ends, words, stops[np.searchsorted(stops, np.arange(len(words)))] - np.arange(len(words)) + 1


def turned(x: np.ndarray, places: int) -> np.ndarray:
    places %= 64
    return x if not places else x << np.uint64(places) | x >> np.uint64(64 - places)


def slot(words: Column, length: int) -> Column:
    """Filter position of a phrase (array of word hashes) of at most ``length`` words."""
    found = F.lit(0).cast("bigint")
    for i in range(length):
        word = F.coalesce(F.get(words, F.lit(i)), F.lit(0))
        found = found.bitwiseXOR(word if not i else F.shiftleft(word, TURN * i).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * i)))
    return F.shiftrightunsigned(found, 64 - FILTER_BITS)


def bit_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """Bits of the phrases (column ``phrase``) by ``slot``. Its size doesn't depend on their number."""
    at = phrases.select(slot(F.col("phrase"), length).alias("slot"))
    bits = at.groupBy(F.shiftright("slot", 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[bits.column("i").to_numpy()] = bits.column("bits").to_numpy()
    return table.view(np.uint8)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first of each different key in that order, how often it occurs)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return order, first, np.diff(np.r_[first, len(keys)])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, of, mapped, starts, ends, words, _ in PhraseReader()(batches):
        order, first, n = tally(words)
        at = order[first]
        text = mapped.tobytes().replace(b"\xff", b"\0")
        spelled = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        yield pa.RecordBatch.from_arrays([
            pa.array([langs[i] for i in of[at].tolist()], pa.string()), pa.array(words[at].view(np.int64)),
            pa.array(spelled, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "spelled", "n"])


def phrase_rows(words: np.ndarray, at: np.ndarray, length: int) -> pa.ListArray:
    values = words[at[:, None] + np.arange(length)].ravel().view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), pa.array(values))


def count_pairs(frontier: np.ndarray, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts pairs of a frontier word and a common word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, words, left in PhraseReader()(batches):
            at = np.flatnonzero((left > 1) & holds(frontier, words))
            at = at[holds(common, words[at + 1])]
            order, first, n = tally(mix(words[at] ^ turned(words[at + 1], TURN)))
            at = at[order[first]]
            yield pa.RecordBatch.from_arrays([pa.array(words[at].view(np.int64)), pa.array(words[at + 1].view(np.int64)), pa.array(n, pa.int64())], ["a", "b", "n"])
    return run


def count_longer(frontier: np.ndarray, common: np.ndarray, pairs: np.ndarray, open_words: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Grows frequent pairs to phrases of 3 to LONGEST words, as long as every word and every counted pair in them is frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, words, left in PhraseReader()(batches):
            after = np.r_[words[1:], np.uint64(0)]
            joined = (left > 1) & (holds(pairs, words ^ turned(after, TURN)) | holds(open_words, words) & holds(common, after))
            at = np.flatnonzero(joined & holds(frontier, words))
            keys = words[at] ^ turned(words[at + 1], TURN)
            for length in range(3, LONGEST + 1):
                grows = joined[at + length - 2]
                at, keys = at[grows], keys[grows]
                keys = keys ^ turned(words[at + length - 1], TURN * (length - 1))
                order, first, n = tally(mix(keys))
                yield pa.RecordBatch.from_arrays([phrase_rows(words, at[order[first]], length), pa.array(n, pa.int64())], ["phrase", "n"])
    return run


def look_up(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the wanted phrases, with the least and greatest word before and after them (0: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, words, left in PhraseReader()(batches):
            previous = np.r_[np.uint64(0), np.where(left[:-1] > 1, words[:-1], np.uint64(0))].view(np.int64)
            following = np.r_[np.where(left[:-1] > 1, words[1:], np.uint64(0)), np.uint64(0)].view(np.int64)
            keys = words
            for length in range(2, LONGEST + 1):
                keys = keys[:len(words) - length + 1] ^ turned(words[length - 1:], TURN * (length - 1))
                at = np.flatnonzero(holds(wanted, keys) & (left[:len(keys)] >= length))
                if not len(at):
                    continue
                order, first, n = tally(mix(keys[at]))
                at = at[order]
                around = [f.reduceat(x, first) for x in (previous[at], following[at + length - 1]) for f in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([phrase_rows(words, at[first], length), pa.array(n, pa.int64()), *map(pa.array, around)],
                                                 ["phrase", "n", "b0", "b1", "a0", "a1"])
    return run


def weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of the weakest cut to phrases (phrase, a, lang, n); ties go to the first cut."""
    cuts = phrases.select("phrase", "a", "lang", "n", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(part), F.col("a").alias(name)), part)
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    return cuts.groupBy("phrase", "a", "lang", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("phrase", "a", "lang", "n", "cut.l", "cut.r", "cut.score")


def first_frontier(common: DataFrame, share: float) -> DataFrame:
    """Add ``inside``: whether a word is among the rarest, which make up ``share`` of their language's occurrences."""
    sizes = common.groupBy("lang", "n", "a").agg((F.count("*") * F.col("a")).alias("covered"))
    covered = F.sum("covered").over(Window.partitionBy("lang").orderBy("a"))
    limits = sizes.withColumn("sum", covered).where(F.col("sum") <= share * F.col("n")).groupBy("lang").agg(F.max("a").alias("limit"))
    return common.join(small(stored(limits)), "lang", "left").withColumn("inside", F.col("a") <= F.coalesce("limit", F.lit(0))).drop("limit")


def next_frontier(words: DataFrame, settled: DataFrame | None, listed: int) -> DataFrame:
    """The words outside the first frontier whose phrases can still reach their language's last listed score."""
    rest = words.where("not inside")
    if settled is None:
        return rest
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    last = settled.withColumn("place", place).where(F.col("place") <= listed).where(F.col("place") == listed)
    rest = rest.join(small(stored(last.select("lang", F.col("score").alias("least")))), "lang", "left")
    return rest.where(F.expr("1000 * n div a") >= F.coalesce("least", F.lit(0))).drop("least")


def starting_with(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases whose first word is one of ``words``, with the columns lang and n of that word."""
    return phrases.join(words.select("word", "lang", "n"), F.get("phrase", F.lit(0)) == F.col("word")).drop("word")


def expand(texts: DataFrame, words: DataFrame, frontier: DataFrame, known_pairs: DataFrame | None, least_count: int) -> tuple[DataFrame, DataFrame]:
    """Grow the phrases that start with a frontier word: (frequent pairs so far, scored phrases that no longer one covers)."""
    inside = bit_filter(frontier, 1)
    unopened = words.where("not inside").join(frontier.select("word"), "word", "left_anti")
    found = texts.mapInArrow(count_pairs(inside, bit_filter(words, 1)), "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") >= least_count).select(F.array("a", "b").alias("phrase"), F.col("n").alias("a"))
    found = stored(starting_with(found, frontier))
    pairs = found if known_pairs is None else known_pairs.union(found)
    longer = texts.mapInArrow(count_longer(inside, bit_filter(words, 1), bit_filter(pairs, 2), bit_filter(unopened, 1)), "phrase array<bigint>, n bigint")
    longer = longer.groupBy("phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count)
    phrases = stored(found.unionByName(starting_with(longer, frontier)))

    ends = F.transform(F.sequence(F.lit(2), F.size("phrase")), lambda k: F.slice("phrase", k, F.size("phrase")))
    ends = phrases.select(F.explode(ends).alias("phrase")).where(F.size("phrase") > 1)
    wanted = stored(phrases.select("phrase").union(ends).distinct())
    seen = texts.mapInArrow(look_up(bit_filter(wanted, LONGEST)), "phrase array<bigint>, n bigint, b0 bigint, b1 bigint, a0 bigint, a1 bigint")
    seen = seen.groupBy("phrase").agg(F.sum("n").alias("a"), F.min("b0").alias("b0"), F.max("b1").alias("b1"), F.min("a0").alias("a0"), F.max("a1").alias("a1"))
    seen = stored(seen.join(wanted, "phrase", "left_semi"))
    # A longer phrase occurs as often exactly if the same word always stands before or after this one.
    covered = (F.size("phrase") < LONGEST) & (((F.col("b0") == F.col("b1")) & (F.col("b0") != 0)) | ((F.col("a0") == F.col("a1")) & (F.col("a0") != 0)))
    left = phrases.join(seen.where(~covered).select("phrase"), "phrase", "left_semi")
    return pairs, stored(weakest_cut(left, seen.select("phrase", "a").union(words.select("phrase", "a"))))


def mine_phrases(documents: DataFrame, listed: int = LISTED, least_count: int = LEAST_COUNT, first_share: float = FIRST_SHARE) -> DataFrame:
    """Each language's best ``listed`` phrases: (lang, rank, phrase, a, l, r, n, score).

    ``documents`` needs text and lang; other columns don't matter. A null lang counts as ``und``, a null text
    as empty. ASCII capitals are folded; words are divided by spaces and tabs, and no phrase goes beyond one of
    ``.,;:!?`` or a line break. Repeated rows count each time. A phrase must occur ``least_count`` times; it is
    left out if a longer one that contains it occurs as often. Ties are ordered by count, then by the phrase's bytes.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    every = stored(texts.mapInArrow(count_words, "lang string, word bigint, spelled binary, n bigint")
                   .groupBy("lang", "word").agg(F.min("spelled").alias("spelled"), F.sum("n").alias("a")))
    totals = small(stored(every.groupBy("lang").agg(F.sum("a").alias("n"))))
    common = every.where(F.col("a") >= least_count).join(totals, "lang").select("lang", "word", F.array("word").alias("phrase"), "a", "n")
    words = stored(first_frontier(stored(common), first_share))

    pairs = settled = None
    for turn in range(2):
        frontier = stored(next_frontier(words, settled, listed) if turn else words.where("inside"))
        if not frontier.isEmpty():
            pairs, scored = expand(texts, words, frontier, pairs, least_count)
            settled = scored if settled is None else settled.union(scored)
    if settled is None:
        return documents.sparkSession.createDataFrame([], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")

    # Only ties at the last place need their spelling, so the list is cut by score and count first.
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = stored(settled.withColumn("place", place).where(F.col("place") <= listed))
    spelled = best.select("phrase", F.posexplode("phrase").alias("i", "word")).join(every.select("word", "spelled"), "word")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("i", "spelled"))).alias("w"))
    named = best.join(spelled, "phrase").withColumn("phrase", F.array_join(F.transform("w", lambda w: w["spelled"].cast("string")), " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return named.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Near-duplicate documents by weighted MinHash of TF-IDF weighted word shingles.

Shingles are runs of five words. A shingle's weight in a document is its count times a damped
inverse document frequency. Improved consistent weighted sampling draws one (shingle, level) per
hash function, so two documents draw alike with a probability equal to their weighted Jaccard
similarity. Draws are joined in bands; documents that share a band are verified exactly, but for those
of which fewer than ``LEAST_DRAWS`` of the 80 draws agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.linkage import crowded, group
from quotecast.llm.tables import drop_rows, small, stored, text_hash
from quotecast.llm.words import WordHasher, ascii_words, grams, pieces

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 5
FREQUENCY_BITS = 18
#: Power of the inverse document frequency. At 1, a passage that very many documents share would
#: weigh less than one edited word, and the copies of a widely copied text would no longer be near.
DAMPING = 0.1
#: Draws of which four bits agree. At a similarity of 0.8 that are 65 on average; less than 48 would be
#: five standard deviations off.
LEAST_DRAWS = 48
#: Bytes of text drawn at once, so that the arrays stay in the processor's cache.
DRAW_BYTES = 1 << 20
DRAW_BITS = 16
#: Shingles below this height are looked at first. It changes the speed only.
LIKELY = -4.5
HASH_BITS = 44


def shingles(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text number, hash of 44 bits, count), sorted by text and hash.

    A text of 1 to 4 words has one shingle, all its words.
    """
    _, _, _, hashes, first = hasher(data, offsets)
    counts = np.diff(first)
    each = np.maximum(counts - SHINGLE + 1, 0)
    codes = grams(np.r_[hashes, np.zeros(SHINGLE - 1, np.uint64)], SHINGLE) if len(hashes) else hashes
    texts = np.repeat(np.arange(len(counts)), each)
    starts = np.repeat(first[:-1] - np.r_[0, np.cumsum(each)[:-1]], each) + np.arange(each.sum())
    codes = codes[starts]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            texts = np.r_[texts, short]
            codes = np.r_[codes, grams(hashes, n)[first[short]]]
    keys = np.sort(texts.astype(np.uint64) << np.uint64(HASH_BITS) | codes >> np.uint64(64 - HASH_BITS))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    n = np.diff(np.r_[new, len(keys)])
    keys = keys[new]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), n


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents per slot of shingle hashes, summed within the task."""
    hasher = WordHasher(ascii_words())
    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for batch in batches:
        for _, data, offsets in pieces(batch, "text"):
            _, codes, _ = shingles(hasher, data, offsets)
            total += np.bincount((codes >> np.uint64(HASH_BITS - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["slot", "n"])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Logarithm of the damped inverse document frequency per slot, from all documents.

    The table has a fixed size. Shingles that share a slot share its count, so rare shingles all
    look about equally rare, while a shingle in a large part of the documents stands out.
    """
    rows = texts.mapInArrow(count_documents, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << FREQUENCY_BITS)
    n[rows["slot"]] = rows["n"]
    documents = max(texts.count(), 1)
    return (DAMPING * np.log(1 + np.log((1 + documents) / (1 + np.minimum(n, documents))))).astype(np.float32)


def log_weights(codes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.log(counts.astype(np.float32)) + rarity[(codes >> np.uint64(HASH_BITS - FREQUENCY_BITS)).astype(np.int64)]


def sortable(heights: np.ndarray) -> np.ndarray:
    """32-bit floats as integers in the same order, in the upper half of 64 bits."""
    bits = heights.astype(np.float32).view(np.int32).astype(np.int64)
    return np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000).astype(np.uint64) << np.uint64(32)


class WeightedSampler:
    """Improved consistent weighted sampling, with one table of random draws for all shingles.

    A shingle's height is at least ``cost - rate`` of its table entry less its log weight, so only the few
    shingles for which that is below ``LIKELY`` are evaluated first. Texts whose least height could still be
    undercut by another shingle are evaluated in full; the draws are those of a full evaluation.
    """

    def __init__(self):
        random = np.random.default_rng(20)
        size = 1 << DRAW_BITS
        self.rate = random.gamma(2, 1, size).astype(np.float32)
        self.shift = random.random(size, np.float32)
        self.cost = np.log(random.gamma(2, 1, size)).astype(np.float32)
        self.likely = self.cost - self.rate < LIKELY
        self.factors = random.integers(1, 1 << 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def lower(self, least: np.ndarray, texts: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> None:
        """Set ``least`` of each text that occurs in ``texts`` (ascending) to its least height and that shingle's name."""
        if not len(texts):
            return
        draw = (spread >> np.uint64(64 - DRAW_BITS)).view(np.int64)
        rate, shift = self.rate[draw], self.shift[draw]
        level = np.floor(weights / rate + shift)
        height = self.cost[draw] - rate * (level - shift + 1)
        name = ((spread >> np.uint64(16)) + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
        least[texts[first]] = np.minimum.reduceat(sortable(height) | name, first)

    def bands(self, codes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Band keys of the texts whose shingles begin at ``starts`` (texts x BANDS), and four bits of each draw (texts x 5)."""
        out = np.zeros((len(starts), BANDS), np.uint64)
        sketch = np.zeros((len(starts), BANDS * ROWS // 16), np.uint64)
        sizes = np.diff(np.r_[starts, len(codes)])
        texts = np.repeat(np.arange(len(starts)), sizes)
        settled = sortable(LIKELY - np.maximum.reduceat(weights, starts) - 0.001)
        for i, factor in enumerate(self.factors):
            spread = codes * factor
            likely = np.flatnonzero(self.likely.take((spread >> np.uint64(64 - DRAW_BITS)).view(np.int64), mode="clip"))
            least = np.full(len(starts), ~np.uint64(0))
            self.lower(least, texts[likely], spread[likely], weights[likely])
            unsure = np.flatnonzero(least >= settled)
            ends = np.cumsum(sizes[unsure])
            rest = np.repeat(starts[unsure] - ends + sizes[unsure], sizes[unsure]) + np.arange(ends[-1] if len(ends) else 0)
            self.lower(least, texts[rest], spread[rest], weights[rest])
            least &= np.uint64(0xFFFFFFFF)
            sketch[:, i // 16] |= (least >> np.uint64(8) & np.uint64(15)) << np.uint64(4 * (i % 16))
            band = out[:, i // ROWS]
            band += least + np.uint64(i // ROWS + 1)
            band *= np.uint64(0xD6E8FEB86659FD93)
            band ^= band >> np.uint64(32)
        return out, sketch


def draws_agree(a: Column, b: Column) -> Column:
    """Whether the sketches of two texts agree in at least LEAST_DRAWS draws."""
    differing = F.lit(0)
    for i in range(BANDS * ROWS // 16):
        bits = a[i].bitwiseXOR(b[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(0x1111111111111111)
        differing = differing + F.bit_count(bits)
    return differing <= BANDS * ROWS - LEAST_DRAWS


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Give every document the class of near-duplicates that it belongs to.

    Returns one row (doc_id, text_hash, class_id, first) per row of ``documents``; class_id is the least
    doc_id of the class and ``first`` marks the document that has it.
    Two texts are near when their weighted Jaccard similarity is at least ``similarity``; a class joins all
    that are linked through others. Equal texts are always in one class. Documents without a word (null
    and empty texts too) are classes of their own.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash"), F.unhex(F.md5("text")).alias("node"), "text")
    rarity = spark.sparkContext.broadcast(document_frequencies(texts.select("text")))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sampler = WordHasher(ascii_words()), WeightedSampler()
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text", DRAW_BYTES):
                of, codes, counts = shingles(hasher, data, offsets)
                worded, starts = np.unique(of, return_index=True)
                drawn = sampler.bands(codes, log_weights(codes, counts, rarity.value), starts) if len(of) else (np.zeros((0, 1), np.uint64),) * 2
                lists = []
                for values in drawn:
                    ends = np.zeros(rows.num_rows + 1, np.int32)
                    ends[worded + 1] = values.shape[1]
                    lists.append(pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(values.view(np.int64).ravel())))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], *lists], ["doc_id", "text_hash", "node", "bands", "sketch"])

    drawn = stored(texts.mapInArrow(draw, "doc_id bigint, text_hash bigint, node binary, bands array<bigint>, sketch array<bigint>"))
    nodes = drawn.where(F.size("bands") > 0).dropDuplicates(["node"])
    keys = crowded(nodes.select("node", F.explode("bands").alias("key"), "sketch"))
    candidates = small(stored(keys.select("node").distinct()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_words())
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                of, codes, counts = shingles(hasher, data, offsets)
                ends = pa.array(np.searchsorted(of, np.arange(rows.num_rows + 1)), pa.int32())
                weights = np.exp(log_weights(codes, counts, rarity.value))
                yield pa.RecordBatch.from_arrays([
                    rows.column("node"), pa.ListArray.from_arrays(ends, pa.array(codes.view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(weights, pa.float32()))], ["node", "codes", "weights"])

    sets = stored(texts.join(candidates, "node", "left_semi").select("node", "text")
                  .mapInArrow(weigh, "node binary, codes array<bigint>, weights array<float>").dropDuplicates(["node"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, x, b, y = (batch.column(name) for name in ("a_codes", "a_weights", "b_codes", "b_weights"))
            near = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                v, w = (np.asarray(z[i].values) for z in (x, y))
                _, p, q = np.intersect1d(np.asarray(a[i].values), np.asarray(b[i].values), True, True)
                both = float(np.minimum(v[p], w[q]).sum(dtype=np.float64))
                near[i] = both >= similarity * (float(v.sum(dtype=np.float64)) + float(w.sum(dtype=np.float64)) - both) - 1e-6
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))

    def verify(pairs: DataFrame) -> DataFrame:
        for side in ("b", "a"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("codes").alias(f"{side}_codes"), F.col("weights").alias(f"{side}_weights")), side)
        return pairs.mapInArrow(compare, "a binary, b binary")

    parts = group(keys, verify, draws_agree)
    worded = F.size("bands") > 0
    rows = drawn.select("doc_id", "text_hash", F.when(worded, F.col("node")).alias("node")).join(parts, "node", "left")
    rows = rows.select("doc_id", "text_hash", F.coalesce("part", "node").alias("part"))
    place = F.struct("doc_id", "text_hash")
    classes = (rows.where("part is not null").groupBy("part").agg(F.min(place).alias("first"), F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return rows.join(classes, "part", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce(place == F.col("first"), F.lit(True)).alias("first"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id; columns and texts stay as they are.

    Of rows repeated with the same doc_id and text one stays, unless they hold no word.
    """
    classes = stored(near_duplicates(documents))
    left = drop_rows(documents, classes.where("not first"))
    repeated = classes.where("first and class_id is not null").groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1")
    if repeated.isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])

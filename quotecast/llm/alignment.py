"""Aligns the tokens that two tokenisers make of the same texts.

Both tokenise a text's bytes without gaps. All tokens of both are sorted by their start; where a start reaches
the running maximum of the ends before it, both have a boundary, and a new group begins. Within groups,
each token is linked with every token of the other side whose bytes overlap its own.

Texts are aligned in parts of about a word, which begin where both sides always have a boundary, and each
different part of a batch is aligned once.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.byte_bpe import encode, encoder, read_vocabulary
from quotecast.llm.parts import boundaries, segments
from quotecast.llm.tables import small, stored

#: Texts of so many characters are aligned together.
BATCH_CHARS = 4 << 20
#: Pair counts (24 bytes each) that every executor may hold.
BROADCAST_ROWS = 2_000_000


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary: U+2581 is a space and <0xHH> a byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.vocab_size())]


class Aligned:
    """What is known of a list of parts: counts, the linked id pairs and the spelled groups of each."""

    def __init__(self, valid: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray,
                 group_b: np.ndarray, first_group: np.ndarray, pairs: np.ndarray, first_pair: np.ndarray):
        self.valid, self.n_a, self.n_b, self.a, self.b = valid, n_a, n_b, a, b
        self.group_a, self.group_b, self.first_group = group_a, group_b, first_group
        self.pairs, self.first_pair = pairs, first_pair

    def spelled(self) -> list[bytes]:
        """Groups of each part: ids of a, ``|``, ids of b; groups are joined by ``;``."""
        sides = []
        for ids, group in ((self.a, self.group_a), (self.b, self.group_b)):
            words = list(map(str, ids.tolist()))
            ends = np.searchsorted(group, np.arange(self.first_group[-1] + 1)).tolist()
            sides.append([words[i] if j == i + 1 else ",".join(words[i:j]) for i, j in itertools.pairwise(ends)])
        groups = list(map("|".join, zip(*sides)))
        return [";".join(groups[i:j]).encode() for i, j in itertools.pairwise(self.first_group.tolist())]


class Aligner:
    """Aligns parts of texts that begin at one of ``boundary``."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.one = encoder(ranks)
        self.one_lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.one_lengths[list(ranks.values())] = list(map(len, ranks))
        self.other = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = piece_bytes(self.other)
        self.other_lengths = np.array([len(p) for p in self.pieces])
        self.space = [self.other.piece_to_id("▁")]
        self.boundary = boundaries(p.decode("latin-1") for p in self.pieces if len(p) > 1)

    def __call__(self, parts: list[str]) -> Aligned:
        ids_a = [encode(self.one, p) for p in parts]
        # The piece tokeniser puts a space before each text itself. A line break keeps it away from other parts.
        spaced = [p[0] == " " for p in parts]
        ids_b = self.other.encode([p[1:] if s else "\n" + p for p, s in zip(parts, spaced)], num_threads=1) if parts else []
        ids_b = [(ids or self.space) if s else ids[2:] for ids, s in zip(ids_b, spaced)]
        valid = np.array([b"".join([self.pieces[i] for i in ids]) == p.encode() for p, ids in zip(parts, ids_b)], bool)
        for i in np.flatnonzero(~valid):
            ids_a[i] = ids_b[i] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(parts)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(itertools.chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.one_lengths[a]), np.cumsum(self.other_lengths[b])
        start_a, start_b = end_a - self.one_lengths[a], end_b - self.other_lengths[b]

        starts, ends = np.r_[start_a, start_b], np.r_[end_a, end_b]
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, starts))
        reached = np.r_[0, np.maximum.accumulate(ends[order])[:-1]] if len(order) else np.zeros(0, np.int64)
        group = np.zeros(len(order), np.int64)
        group[order] = np.cumsum(starts[order] >= reached) - 1
        group_a, group_b = group[:len(a)], group[len(a):]
        first_a = np.r_[0, np.cumsum(n_a)]
        first_group = np.r_[group_a, group.max(initial=-1) + 1][first_a]

        first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a)
        links = last - first
        each = np.cumsum(links)
        pairs = np.repeat(a, links) << 32 | b[np.repeat(first - each + links, links) + np.arange(each[-1] if len(each) else 0)]
        return Aligned(valid, n_a, n_b, a, b, group_a, group_b, first_group, pairs, np.r_[0, each][first_a])


def batches_of_parts(batches: Iterator[pa.RecordBatch], boundary: re.Pattern) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[np.ndarray]]]]:
    """Yield (rows, different parts, numbers): ``numbers`` holds, for each text, the parts of its segments in order.

    A text counts with a space before it; null and empty texts have no parts.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
            texts, size, at = [], 0, start
            while at < batch.num_rows and size < BATCH_CHARS:
                text = batch.column("text")[at].as_py()
                texts.append([np.fromiter(map(numbers.__getitem__, boundary.split(s)), np.int64) for s in segments(" " + text, boundary)] if text else [])
                size, at = size + len(text or ""), at + 1
            yield batch.slice(start, at - start), list(numbers), texts
            start = at


def align_texts(documents: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens that two tokenisers make of every whole text, one row per row of ``documents``.

    Columns: doc_id, the numbers of tokens of both sides, of groups and of links (n_a, n_b, n_groups, n_links),
    groups_sha256 (digest of the spelled groups), pairs (each linked id pair once, as first id * 2^32 + second) and
    times (how often each is linked). Texts that are null, empty or not returned exactly by one of the tokenisers
    have zeros, an empty digest and no pairs. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast((read_vocabulary(tokenizer_json)[0], piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*shared.value)
        for rows, parts, numbers in batches_of_parts(batches, align.boundary):
            aligned = align(parts)
            spelled = aligned.spelled()
            first, each = aligned.first_pair, np.diff(aligned.first_pair)
            figures = np.stack([aligned.n_a, aligned.n_b, np.diff(aligned.first_group), each], 1)
            out, digests, pairs, times = np.zeros((rows.num_rows, 4), np.int64), [""] * rows.num_rows, [], []
            for i, segments_of in enumerate(numbers):
                used, uses = np.unique(np.concatenate(segments_of), return_counts=True) if segments_of else (np.zeros(0, np.int64),) * 2
                if not len(used) or not aligned.valid[used].all():
                    pairs.append([]), times.append([])
                    continue
                out[i] = uses @ figures[used]
                digest = hashlib.sha256()
                for j, segment in enumerate(segments_of):
                    digest.update((b";" if j else b"") + b";".join([spelled[p] for p in segment.tolist()]))
                digests[i] = digest.hexdigest()
                ends = np.cumsum(each[used])
                linked = aligned.pairs[np.repeat(first[used] - ends + each[used], each[used]) + np.arange(ends[-1])]
                own, which = np.unique(linked, return_inverse=True)
                pairs.append(own)
                times.append(np.bincount(which, np.repeat(uses, each[used]), len(own)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, out.T.copy()), pa.array(digests), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>")


def rate_links(aligned: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rate the links of aligned texts by how many documents hold their id pair.

    Adds n_best (links whose count is the highest of their first id, ties included) and count_sum (sum of the counts
    over the links), and drops pairs and times. Repeated rows count as documents of their own. Pair counts are
    broadcast up to ``broadcast_rows`` and joined by a shuffle beyond.
    """
    rows = stored(aligned.withColumn("row_id", F.monotonically_increasing_id()))
    held = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    top = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = small(stored(held.withColumn("best", (F.col("n") == top).cast("bigint"))), broadcast_rows)
    links = rows.select("row_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row_id", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(counts, "pair").groupBy("row_id").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row_id", "left").drop("row_id").fillna(0, ["n_best", "count_sum"])

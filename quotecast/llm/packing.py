"""Packs documents into token sequences of a fixed capacity with next to no padding.

Documents longer than the capacity give full sequences first; what remains of them, and the shorter
documents, wait in a pool. Each further sequence takes the longest waiting piece and the others that leave the
least slack, found by subset sums over the waiting lengths: the sums that can be reached are the bits of one
integer, and the lengths are traced back from the best one. If slack is left, a waiting piece is cut to fill it.
At the end of a partition, the last tokens are cut into sequences whose lengths are powers of two, which are
stored without padding.

Every partition is packed on its own, so nothing is shuffled, and a pool holds a bounded number of tokens.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.byte_bpe import encode, encoder, read_vocabulary

CAPACITY = 2048
#: A pool is packed down to half when it holds so many full sequences of tokens.
POOL_SEQUENCES = 1024
PIECE_BYTES = 4 << 20

Piece = tuple[int, int, bytes, int]  # document, its tokens before the piece, ids, tokens of the document


def least_slack(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, whose sum comes closest to ``room`` without exceeding it.

    ``lengths`` are the different lengths in ascending order, ``counts`` how many pieces of each there are.
    """
    reachable, tried = 1, []
    whole, full = (1 << room + 1) - 1, 1 << room
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        tried.append((length, reachable))
        for _ in range(min(counts[length], room // length)):
            more = reachable | reachable << length & whole
            if more == reachable:
                break
            reachable = more
        if reachable & full:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(tried):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen[::-1]


class Packer:
    """Takes documents one by one and gives (sequence, offset, piece) rows."""

    def __init__(self, capacity: int = CAPACITY, pool_tokens: int = CAPACITY * POOL_SEQUENCES):
        self.capacity = capacity
        self.pool_tokens = pool_tokens
        self.waiting: dict[int, list[Piece]] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.tokens = 0
        self.sequences = 0

    def _put(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        if not self.counts.get(length):
            insort(self.lengths, length)
            self.counts[length] = 0
        self.counts[length] += 1
        self.waiting.setdefault(length, []).append(piece)
        self.tokens += length

    def _take(self, length: int) -> Piece:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)
        self.tokens -= length
        return self.waiting[length].pop()

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple[int, int, Piece]]:
        offset = 0
        for piece in pieces:
            yield self.sequences, offset, piece
            offset += len(piece[2]) // 4
        self.sequences += 1

    def add(self, document: int, ids: bytes) -> Iterator[tuple[int, int, Piece]]:
        size, total = 4 * self.capacity, len(ids) // 4
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            yield from self._sequence([(document, start // 4, ids[start:start + size], total)])
        if whole < len(ids):
            self._put((document, whole // 4, ids[whole:], total))
        if self.tokens >= self.pool_tokens:
            yield from self._pack(self.pool_tokens // 2)

    def _pack(self, left: int) -> Iterator[tuple[int, int, Piece]]:
        while self.tokens > left:
            pieces = [self._take(self.lengths[-1])]
            room = self.capacity - len(pieces[0][2]) // 4
            for length in least_slack(self.lengths, self.counts, room):
                pieces.append(self._take(length))
                room -= length
            if room and self.lengths:
                document, start, ids, total = self._take(self.lengths[-1])
                pieces.append((document, start, ids[:4 * room], total))
                self._put((document, start + room, ids[4 * room:], total))
                room = 0
            yield from self._sequence(pieces) if not room else self._powers(pieces)

    def _powers(self, pieces: list[Piece]) -> Iterator[tuple[int, int, Piece]]:
        """Sequences of falling powers of two that hold the pieces one after another."""
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces = pieces[::-1]
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            filled = []
            while room:
                document, start, ids, total = pieces.pop()
                filled.append((document, start, ids[:4 * room], total))
                if len(ids) > 4 * room:
                    pieces.append((document, start + room, ids[4 * room:], total))
                room -= len(filled[-1][2]) // 4
            yield from self._sequence(filled)

    def finish(self) -> Iterator[tuple[int, int, Piece]]:
        yield from self._pack(0)


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit integers; special tokens in a text get their own ids."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.coder = encoder(ranks)
        self.special = special
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __call__(self, text: str) -> bytes:
        texts = self.marks.split(text) if self.marks else [text]
        ids = [[self.special[t]] if i % 2 else encode(self.coder, t) for i, t in enumerate(texts)]
        return b"".join([array("I", x).tobytes() for x in ids])


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every whole text by a byte-level BPE definition, add ``end_id`` and pack the ids into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: doc_id, start (ids of the document before the piece), length,
    ids (little-endian 32-bit integers), doc_tokens (ids of the document), sequence_id and offset (place of the piece in
    the sequence). Pieces fill their sequence without gaps. ``capacity`` must be a power of two; sequences are full, but
    for at most one of each smaller power of two per partition. A null text counts as empty and gives its end id.
    Rows repeated with the same doc_id are packed one by one. Other columns are left out.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_json))
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(found: list[tuple[int, int, Piece]], first: int) -> pa.RecordBatch:
        sequences, offsets, pieces = zip(*found)
        columns = list(zip(*pieces))
        return pa.RecordBatch.from_arrays([
            pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.int64()),
            pa.array(np.array(sequences) + first), pa.array(offsets, pa.int64())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TextEncoder(*shared.value)
        packer = Packer(capacity)
        first = TaskContext.get().partitionId() << 40
        end = end_id.to_bytes(4, "little")
        found, size = [], 0
        for batch in batches:
            for document, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for row in packer.add(document, ids(text.as_py() or "") + end):
                    found.append(row)
                    size += len(row[2][2])
                    if size > PIECE_BYTES:
                        yield rows(found, first)
                        found, size = [], 0
        found += packer.finish()
        if found:
            yield rows(found, first)

    pieces = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids", "doc_tokens", "sequence_id", "offset")

"""Vectorised word splitting and hashing of Arrow text columns.

All functions run inside Spark tasks on one Arrow batch at a time. A batch is cut into
pieces of bounded size first, so memory does not depend on how many rows a batch holds;
only a single text larger than the bound makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): runs of rows whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        cut = offsets[first:last + 1]
        yield batch.slice(first, last - first), data[cut[0]:cut[-1]], cut - cut[0]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Finds the words of many texts at once and gives each a 64-bit hash of its bytes.

    ``table`` maps each byte to the byte it counts as, 0 for bytes between words.
    """

    def __init__(self, table: np.ndarray):
        self.table = table
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) <= n:
            size = max(n + 1, PIECE_BYTES + 1)
            inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
            self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, MULTIPLIER)])
            self.inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (mapped bytes, word starts, word ends, word hashes, first word of each text)."""
        self._grow(len(data))
        mapped = self.table[data]
        inside = mapped != 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mapped * self.powers[:len(data)], out=sums[1:])
        self.sums = sums
        hashes = self.spans(starts, ends)
        return mapped, starts, ends, hashes, np.searchsorted(starts, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of the texts hashed last."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on (as if all texts were one)."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * MULTIPLIER + hashes[j:j + n]
    return mix(out + np.uint64(k))


def ascii_words() -> np.ndarray:
    """Byte table: digits, letters (A-Z as a-z) and every byte of a non-ASCII character are word bytes."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for first, last, shift in ((48, 57, 0), (97, 122, 0), (65, 90, 32)):
        table[first:last + 1] = np.arange(first, last + 1) + shift
    return table


def spaced_words() -> np.ndarray:
    """Byte table: everything but space, tab, newline, vertical tab, form feed and return is a word byte."""
    table = np.arange(256).astype(np.uint8)
    table[0] = 255  # a NUL inside a word; 255 never occurs in UTF-8
    table[[32, 9, 10, 11, 12, 13]] = 0
    return table

"""Byte-level BPE encoding and decoding with a local rank file.

The pattern splits a text into matches that are encoded one by one. Long texts are first cut
where a match must begin anyway: before a white-space character that follows another kind of
character. Each cut part then gives the same matches as the whole text. Very long runs of white space
would overflow the pattern's stack; they are encoded apart, as the single match that they are.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 16
BOUNDARY = re.compile(r"(?<=\S)(?=\s)")
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file: a base64 token, a space and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def parts(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of ``limit`` characters or a little more."""
    start = 0
    while len(text) - start > limit:
        cut = BOUNDARY.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def read_vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(ranks, special tokens) of a byte-level BPE tokenizer definition, whose entries write each byte as one character."""
    definition = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in definition["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
    others = [b for b in range(256) if b not in plain]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(table.__getitem__, token)): i for token, i in definition["model"]["vocab"].items() if token not in special}, special


def encoder(ranks: dict[bytes, int], pattern: str = PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text; strings that look like special tokens are ordinary text."""
    if len(text) <= PART_CHARS:
        return coder.encode_ordinary(text)
    return [i for part in parts(text) for i in encode_part(coder, part)]


def encode_part(coder: tiktoken.Encoding, part: str) -> list[int]:
    """Ids of a part, with its very long white-space runs as matches of their own."""
    ids, start = [], 0
    for run in LONG_BLANK.finditer(part):
        # The last white space before another character belongs to the next match.
        end = run.end() - (run.end() < len(part))
        whole = tiktoken.Encoding("run", pat_str="(?s:.+)", mergeable_ranks=coder._mergeable_ranks, special_tokens={})
        ids += coder.encode_ordinary(part[start:run.start()]) + whole.encode_ordinary(part[run.start():end])
        start = end
    return ids + coder.encode_ordinary(part[start:])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Add ``tokens`` (array of ids of the whole text) to every row; a null text counts as empty.

    Other columns stay, but for an earlier column named ``tokens``, which is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    kept = documents.drop("tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value, pattern)
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, batch.num_rows, 256):
                ids = [encode(coder, x or "") for x in texts.slice(start, 256).to_pylist()]
                rows = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.list_(pa.int32()))], [*rows.schema.names, "tokens"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("tokens", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (the raw bytes of ``tokens``) to every row; null tokens decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            out = [coder.decode_bytes(x or []) for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


def round_trip_digests(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Encode and decode every whole text and return digests of both, one row per document.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space) and
    decoded_sha256 (of the decoded bytes). Encoding, decoding and digesting share one pass, so ids
    never leave the Python worker.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value, pattern)
        decimals = [b"%d" % i for i in range(max(shared.value.values(), default=0) + 1)]
        for batch in batches:
            texts = batch.column("text")
            counts, ids_digests, decoded_digests = [], [], []
            for i in range(batch.num_rows):
                ids = encode(coder, texts[i].as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(b" ".join([decimals[x] for x in ids])).hexdigest())
                decoded_digests.append(hashlib.sha256(coder.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(decoded_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))

"""Packing: every id once, no gaps, no padding, and slack as small as an exhaustive search finds."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotecast.llm.packing import Packer, least_slack, pack_documents


def test_least_slack_equals_an_exhaustive_search():
    draw = random.Random(1)
    for _ in range(300):
        pieces = [draw.randint(1, 40) for _ in range(draw.randint(0, 8))]
        room = draw.randint(0, 80)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room)
        counts = {x: pieces.count(x) for x in pieces}
        chosen = least_slack(sorted(counts), counts, room)
        assert sum(chosen) == best and all(chosen.count(x) <= counts[x] for x in chosen)


@pytest.mark.parametrize("lengths", [[], [1], [64] * 3, [40] * 50, [200, 1, 63], list(range(1, 200)), [33] * 1000 + [7]])
def test_sequences_are_full_or_powers_of_two(lengths):
    packer, found = Packer(64, 640), []
    for i, n in enumerate(lengths):
        found += packer.add(i, np.arange(n, dtype="<u4").tobytes())
    found += packer.finish()
    sizes, starts = {}, {}
    for sequence, offset, (document, start, ids, total) in found:
        assert offset == sizes.get(sequence, 0)
        sizes[sequence] = offset + len(ids) // 4
        starts.setdefault(document, []).append((start, ids))
        assert total == lengths[document]
    for i, n in enumerate(lengths):
        assert b"".join(ids for _, ids in sorted(starts.get(i, []))) == np.arange(n, dtype="<u4").tobytes()
    short = [n for n in sizes.values() if n < 64]
    assert all(n <= 64 and n & n - 1 == 0 for n in sizes.values()) and len(set(short)) == len(short)


def test_packed_ids_are_those_of_the_tokenizer(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(50).collect()]
    texts += [None, "", " ", "a \n\n b\t \nc", "x<|endoftext|> y", "été  12  z", "word, " * 30_000, "long" * 20_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(path)
    found = pack_documents(documents, tokenizer.to_str(), 1).collect()
    whole, sizes = [], {}
    for r in sorted(found, key=lambda r: (r.doc_id or 0, r.start)):
        assert r.length * 4 == len(r.ids) <= 4 * 2048
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert all(n & n - 1 == 0 for n in sizes.values())
    for doc_id, text in rows:
        expected = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        if doc_id == 0:
            assert sum(r.length for r in own) * 4 == 2 * len(expected)
        else:
            assert b"".join(r.ids for r in own) == expected and {r.doc_tokens * 4 for r in own} == {len(expected)}
    assert pack_documents(documents.limit(0), tokenizer.to_str(), 1).collect() == []

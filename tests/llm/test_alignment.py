"""Token alignment against a plain walk over the whole texts."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quotecast.llm.alignment import align_texts, rate_links

ODD = [None, "", " ", "  lead and trail  ", "line\n\nbreak \n here", "été 12  中文 😀", "a▁b", "<|endoftext|> <s> </s> <0x0A>", "tab\t \r\nx", "same text", "same text",
       "it's we'll", "x" * 5000, "\x00 \x1c y"]


def plain_alignment(texts, one, other):
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): bytes([b]) for b in keep} | {chr(256 + i): bytes([b]) for i, b in enumerate(b for b in range(256) if b not in keep)}
    linked, groups = [], []
    for text in texts:
        if not text:
            linked.append([]), groups.append([])
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        spans = []
        for ids, spell in ((a, lambda i: b"".join(decode[c] for c in one.id_to_token(i))),
                           (b, lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode())):
            at, side, whole = 0, [], b""
            for i in ids:
                whole += spell(i)
                side.append((i, at, len(whole)))
                at = len(whole)
            spans.append((side, whole))
        if not spans[0][1] == spans[1][1] == (" " + text).encode():
            linked.append([]), groups.append([])
            continue
        a, b = spans[0][0], spans[1][0]
        stops = sorted({e for *_, e in a} & {e for *_, e in b})
        groups.append([([i for i, s, e in a if lo <= s < hi], [i for i, s, e in b if lo <= s < hi]) for lo, hi in zip([0, *stops], stops)])
        linked.append([(i, j) for i, s, e in a for j, t, u in b if s < u and t < e])
    counts = Counter(pair for links in linked for pair in set(links))
    top = Counter()
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(x), sum(counts[p] == top[p[0]] for p in x), sum(counts[p] for p in x),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g).encode()).hexdigest() if g else "")
            for g, x in zip(groups, linked)]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_alignment_equals_a_plain_walk(spark, sf0001, broadcast_rows):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = [r.text[:1500] for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).collect()] + ODD
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, pair int").repartition(3)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = rate_links(align_texts(documents, one.to_str(), model), broadcast_rows).select(columns)
    expected = plain_alignment(texts, one, sentencepiece.SentencePieceProcessor(model_proto=model))
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected
    assert rate_links(align_texts(documents.limit(0), one.to_str(), model), broadcast_rows).collect() == []

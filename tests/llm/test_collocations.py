"""Phrase mining against a brute-force count of every phrase."""

import re
from collections import Counter

import pytest

from quotecast.llm.collocations import mine_phrases


def plain_phrases(rows, listed, least_count):
    total, seen = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                seen.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {p: a for p, a in seen.items() if a >= least_count and len(p) > 2}
    covered = {(lang, *words[i:j]) for (lang, *words), a in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if j - i < len(words) and a >= seen[(lang, *words[i:j])]}
    out = {}
    for p, a in found.items():
        if p not in covered:
            lang, *words = p
            cuts = [(1000 * a * total[lang] // (seen[(lang, *words[:k])] * seen[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), seen[(lang, *words[:k])], seen[(lang, *words[k:])]))
    return {(lang, i + 1, w.decode(), -a, l, r, total[lang], -s) for lang, x in out.items() for i, (s, a, w, l, r) in enumerate(sorted(x)[:listed])}


ODD = [(None, "en"), ("", None), ("a a a a a a a a. A a", None), ("x\ty x  y;x y\nx y\x00 é É é É", "fr"), ("tail tail", "en"), ("tail tail", "en")]


@pytest.mark.parametrize("listed,least_count,first_share", [(2000, 2, 1 / 8), (20, 3, 1 / 8), (5, 2, 1 / 2), (1, 2, 0)])
def test_phrases_equal_a_plain_count(spark, sf0001, listed, least_count, first_share):
    texts = [(r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()] + ODD
    documents = spark.createDataFrame([(*r, "clash") for r in texts], "text string, lang string, word string").repartition(3)
    found = mine_phrases(documents, listed, least_count, first_share)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain_phrases(texts, listed, least_count)


def test_no_documents_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []

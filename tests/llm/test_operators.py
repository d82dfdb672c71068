"""Each text operator against a plain version or an exact round trip, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm import (
    byte_bpe, decontamination, language_id, line_rules, near_dedup, repeated_passages, secret_scan, token_store, toxicity,
)

SCHEMA = "doc_id bigint, text string, row string, words string"  # the last two clash with names used inside
SYLLABLES = "ka lo mi ne tu ra so ve di pa".split()


def made_text(seed: int, words: int) -> str:
    """Made-up prose: pseudo-random words in short sentences and lines."""
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + (".\n" if i % 12 == 11 else "") for i, w in enumerate(out)).replace("\n ", "\n")


BASE = made_text(1, 200)
TEXTS = [
    None, "", " \n\t ", "one", "x" * 3000, "the " * 300, BASE, BASE, BASE.replace("ka", "KA", 1), BASE + " extra words here", made_text(2, 5000),
    made_text(3, 100) + BASE + made_text(4, 50), "a\x01b  c d\r\nété 12 中文 <|endoftext|>", *[made_text(i, 60) for i in range(10, 30)],
]


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(TEXTS), (6, BASE), (None, made_text(5, 40))]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "r", "w") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(found) -> list:
    return sorted(found, key=repr)


def folded_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_decontamination_finds_every_window(spark, documents, rows, empty):
    words = folded_words(BASE)
    items = [(1, " ".join(words[20:50]).upper()), (2, "the the the"), (3, None), (4, "one"), (5, "... "), (1, " ".join(words[20:50])), (6, "not in any of them at all, is it?")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = folded_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    expected = []
    for doc_id, text in rows:
        w, hit, names = folded_words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    names |= found
        expected.append((doc_id, len(w), len(hit), sorted(names)))
    found = decontamination.find_contamination(documents, benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert ordered((*r[:3], list(r[3])) for r in found.collect()) == ordered(expected)
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(documents, benchmark).count() == sum(1 for x in expected if not x[2])


def test_language_is_found_for_texts_not_learned_from(spark, empty):
    # Made-up languages: the same syllables with different endings.
    def speak(seed, ending):
        return made_text(seed, 30).replace(" ", f"{ending} ")

    learned = spark.createDataFrame([(speak(i, e), e) for i in range(20) for e in ("en", "os")] + [(None, "en"), ("text", None)], "text string, lang string")
    models = language_id.train(learned)
    asked = spark.createDataFrame([(i, speak(100 + i, ("en", "os")[i % 2])) for i in range(40)] + [(90, None), (91, "123 !?"), (92, "")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in language_id.identify(asked, models).collect()}
    assert all(found[i]["lang_pred"] == ("en", "os")[i % 2] and 0.5 < found[i]["score"] <= 1 for i in range(40))
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und"] * 3
    assert language_id.identify(empty, models).count() == 0
    assert {r["lang_pred"] for r in language_id.identify(asked, {}).collect()} == {"und"}


def test_copies_take_one_place_among_the_texts_learned_from(spark):
    texts = [made_text(i, 5) for i in range(3)]
    learned = spark.createDataFrame([(t, "x") for t in texts for _ in range(5)], "text string, lang string")
    once = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    found, expected = (language_id.train(rows, 3)["x"].levels[-1] for rows in (learned, once))
    assert all(np.array_equal(a, b) for a, b in zip(found, expected))


def test_code_lengths_are_a_distribution(spark):
    model = language_id.train(spark.createDataFrame([("banana bandana", "x")], "text string, lang string"))["x"]
    import numpy as np

    context = np.uint32(int.from_bytes(b"ana", "big") << 8)
    assert abs((2.0 ** -model.bits(context | np.arange(256, dtype=np.uint32))).sum() - 1) < 1e-6


def test_toxicity_chain_learns_words_and_stems(spark, documents, empty):
    # Made-up slurs: "zug" with any ending marks a toxic text, "qix" a rude one.
    def text(i):
        return made_text(i, 40) + (f" zugga{SYLLABLES[i % 10]}" if i % 4 == 0 else "") + (" qixxo" if i % 3 == 0 else "")

    labelled = spark.createDataFrame([(text(i), int(i % 3 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), ("x", None, 0)], "text string, rude int, toxic int")
    chain = toxicity.train(labelled, ["rude", "toxic"])
    asked = spark.createDataFrame([(i, text(i)) for i in range(1000, 1100)], "doc_id int, text string")
    found = {r["doc_id"]: r for r in toxicity.score(asked, chain).collect()}
    assert sum((found[i]["p_toxic"] >= 0.5) == (i % 4 == 0) for i in found) >= 97
    assert sum((found[i]["p_rude"] >= 0.5) == (i % 3 == 0) for i in found) >= 97
    assert toxicity.score(documents, chain).count() == documents.count()
    assert toxicity.score(empty, toxicity.train(labelled.limit(0), ["rude", "toxic"])).count() == 0


def test_toxicity_chain_learns_words_with_few_labels(spark):
    # Made-up slurs: "zug" with any ending is common, "grox" stands in four labelled texts only.
    def text(i, slur=""):
        return made_text(i, 40) + (f" {slur}{SYLLABLES[i % 10]}" if slur else "")

    rows = [(text(i, "groxxa" if i < 4 else "zugga" if i < 30 else ""), int(i < 30)) for i in range(300)]
    chain = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"), ["toxic"])
    asked = spark.createDataFrame([(i, text(i, "groxxa" if i % 2 else "")) for i in range(1000, 1040)], "doc_id int, text string")
    assert all((r["p_toxic"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in toxicity.score(asked, chain).collect())


def test_out_of_fold_predictions_are_blind(spark, monkeypatch):
    # Made-up labels that follow from nothing: seen from outside its fold, no text tells its own label.
    seen = []
    fit = toxicity.fit_linear

    def watch(rows, columns, width, dense, target, trust, *rest):
        seen.append((dense, target))
        return fit(rows, columns, width, dense, target, trust, *rest)

    monkeypatch.setattr(toxicity, "fit_linear", watch)
    draw = random.Random(5)
    rows = [(made_text(i, 40), label, label) for i in range(400) for label in [draw.randint(0, 1)]]
    toxicity.train(spark.createDataFrame(rows, "text string, rude int, toxic int"), ["rude", "toxic"])
    dense, target = seen[-1]
    assert len(target) == 400 and 0.4 < ((dense[:, 0] >= 0.5) == (target == 1)).mean() < 0.6


def test_token_store_round_trip(spark, documents, rows, empty, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(documents, file, str(tmp_path / "store"))
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc_id, start, len(ids), data, zlib.crc32(data)))
        start += len(ids)
    found = [(r[0], r[1], r[2], bytes(r[3]), r[4]) for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect()]
    assert sorted(found, key=lambda r: r[1]) == expected
    some = token_store.read_tokens(spark, str(tmp_path / "store"), 10, 12).collect()
    assert sorted((r[0], r[1], bytes(r[3])) for r in some) == [(r[0], r[1], r[3]) for r in expected if r[0] in (10, 11, 12)]
    token_store.write_tokens(empty, file, str(tmp_path / "none"))
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_words_are_encoded_as_in_their_text():
    # Made-up strings of letters, signs, marks and white space that a tokenizer may join or split.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    draw, signs = random.Random(5), "aAbJ sStT'\".=-(12\n\t\r\x01\x00\xa0\u00c9\u0301\u0338\u030c\u03a3\u0130\u4e2d<|>_ "
    texts = ["".join(draw.choices(signs, k=draw.randrange(15))) for _ in range(3000)] + ["<|endoftext|> it's we'll 'tis.'s", None]
    ids, lengths = token_store.WordEncoder(definition)(pa.array(texts))
    expected = [[*tokenizer.encode(x or "", add_special_tokens=False).ids, token_store.END_ID] for x in texts]
    assert ids.tolist() == [i for x in expected for i in x] and lengths.tolist() == [len(x) for x in expected]
    symbols, rules, sizes = token_store.compress(ids)
    assert token_store.expand(symbols, rules).tolist() == ids.tolist() and token_store.spans(symbols, sizes).sum() == len(ids)


def test_secret_forest_removes_false_findings(spark, empty):
    # Made-up credentials and order numbers.
    def text(i):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        return f"some words token = \"{key}\" and order 48{i:014d} went out" if i % 2 else f"order 77{i:014d} came back"

    documents = spark.createDataFrame([(i, "a.txt", text(i)) for i in range(300)] + [(900, None, None), (901, "b", "")], "doc_id int, path string, text string")
    candidates = secret_scan.find_candidates(documents)
    assert candidates.count() == 450
    labelled = candidates.where("doc_id < 150").withColumn("label", F.rlike("value", F.lit("[a-f]")).cast("int"))
    words = secret_scan.frequent_words(documents)
    judged = secret_scan.judge(candidates.where("doc_id >= 150"), secret_scan.train(labelled, words), words)
    assert judged.where(F.col("secret") != F.rlike("value", F.lit("[a-f]"))).count() == 0
    assert secret_scan.find_candidates(empty.withColumn("path", F.lit("x"))).count() == 0


def test_every_secret_of_a_word_is_found_with_its_name(spark):
    # Made-up credentials.
    a, b = (hashlib.sha1(x).hexdigest() for x in (b"a", b"b"))
    texts = [f'{{"key":"{a}","token":"{b}"}}', f"see http://x.example?key={a}&token={b} now", f"key = {a},{b}"]
    found = secret_scan.find_candidates(spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id int, path string, text string"))
    rows = sorted((r["doc_id"], r["match_no"], r["value"], r["name_before"]) for r in found.collect())
    assert rows == [(0, 0, a, "key"), (0, 1, b, "token"), (1, 0, a, "key"), (1, 1, b, "token"), (2, 0, a, "key"), (2, 1, b, "")]


def test_dictionary_counts_the_words_of_all_texts(spark):
    words = [SYLLABLES[k // 10] + SYLLABLES[k % 10] for k in range(50)]
    texts = [(f"{w} {i}",) for k, w in enumerate(words) for i in range(100 - k)]
    assert secret_scan.frequent_words(spark.createDataFrame(texts, "text string")) == words


def test_repeated_passages(documents, rows, empty):
    data = [(i, (t or "").encode()) for i, t in rows]
    counts = collections.Counter(b[j:j + 400] for _, b in data for j in range(len(b) - 399))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for j in range(len(b) - 399):
            if counts[b[j:j + 400]] > 1:
                gone[j:j + 400] = b"\1" * 400
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, y in zip(b, gone) if not y)))
    found = repeated_passages.remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert ordered((*r[:4], bytes(r[4])) for r in found.collect()) == ordered(expected)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_line_rules_figures_and_verdict(spark, documents, rows, empty):
    expected = []
    for i, text in rows:
        text = text or ""
        words, covered = re.findall("[^\x20\x09-\x0D]+", text), set()
        counts = collections.Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        for j in range(len(words) - 4):
            if counts[tuple(words[j:j + 5])] > 1:
                covered.update(range(j, j + 5))
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        expected.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)))
    found = line_rules.clean_lines(documents)
    assert found.columns[:4] == documents.columns
    figures = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert ordered(tuple(r) for r in figures.collect()) == ordered(expected)
    prose = made_text(50, 60)
    judged = {r["doc_id"]: r for r in line_rules.clean_lines(spark.createDataFrame([
        (1, prose), (2, prose + "\nHome | About | Contact | Help"), (3, " | ".join(made_text(51, 60).split())), (4, "Click here to subscribe.\n" + prose)], "doc_id int, text string")).collect()}
    assert [judged[i]["kept"] for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert judged[2]["cleaned"] == prose.rstrip("\n") + "\n" * (prose.endswith("\n")) or "Home" not in judged[2]["cleaned"]
    assert "Click" not in judged[4]["cleaned"]
    assert line_rules.clean_lines(empty).count() == 0


def test_near_duplicates_join_edited_copies(spark, documents, rows, empty):
    words = made_text(70, 400).split()
    copies = [(i, " ".join(w if j != 13 * i % 400 else f"edit{i}" for j, w in enumerate(words))) for i in range(60)]
    others = [(100 + i, made_text(200 + i, 80)) for i in range(20)]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(spark.createDataFrame(copies + others, "doc_id bigint, text string")).collect()}
    assert {found[i] for i, _ in copies} == {0} and all(found[i] == i for i, _ in others)
    odd = near_dedup.near_duplicates(documents)
    assert odd.count() == documents.count()
    assert {r["class_id"] for r in odd.where("doc_id in (6, 7, 8, 9)").collect()} == {6}
    left = near_dedup.drop_near_duplicates(documents)
    assert left.where("doc_id in (6, 7, 8, 9)").count() == 1 and left.where("doc_id in (0, 1, 2)").count() == 3
    assert near_dedup.near_duplicates(empty).count() == 0


def test_byte_bpe_equals_the_library(documents, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(file)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}, special_tokens={})
    encoded = byte_bpe.encode_documents(documents, ranks)
    assert ordered((r["doc_id"], r["tokens"]) for r in encoded.collect()) == ordered((i, plain.encode_ordinary(t or "")) for i, t in rows)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    assert decoded.where(F.col("decoded") != F.coalesce("text", F.lit("")).cast("binary")).count() == 0
    assert byte_bpe.encode_documents(empty, ranks).count() == 0
    mixed = "it's  \n\n a1b2 \t x!? " * 50
    assert [i for part in byte_bpe.parts(mixed, 7) for i in plain.encode_ordinary(part)] == plain.encode_ordinary(mixed)


def test_draws_do_not_depend_on_which_shingles_are_tried_first(monkeypatch):
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 1 << near_dedup.HASH_BITS, 5000, np.uint64)
    weights = np.log(draw.integers(1, 9, 5000)).astype(np.float32)
    starts = np.r_[0, 1, 3, 40, 700, 701]
    fast = near_dedup.WeightedSampler().bands(codes, weights, starts)
    monkeypatch.setattr(near_dedup, "LIKELY", 99.0)
    full = near_dedup.WeightedSampler().bands(codes, weights, starts)
    assert all((a == b).all() for a, b in zip(fast, full))


def test_very_long_white_space_is_encoded(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = byte_bpe.encoder(ranks)
    for blank in (" ", "\n", "\t ", "  "):
        short = "w" * 70_000 + blank * 10_000
        for text in (short, short + "b", short + " b", short + "b" + blank * 10_000 + "!"):
            assert byte_bpe.encode(coder, text) == coder.encode_ordinary(text)
        assert coder.decode(byte_bpe.encode(coder, "a" + blank * 1_000_000 + "b")) == "a" + blank * 1_000_000 + "b"


def test_cleaned_documents_can_be_filtered(spark):
    documents = spark.createDataFrame([(i, made_text(i, 3000)) for i in range(4)] + [(9, "too short")], "doc_id bigint, text string")
    cleaned = line_rules.clean_lines(documents)
    assert cleaned.where("kept").count() == 4 and cleaned.where("n_repeat_words = 0 and not base_failed and doc_id < 2").count() == 2

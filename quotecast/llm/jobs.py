"""Whole-table jobs: each applies one operator to every row of the tables below ``root``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import (
    alignment, byte_bpe, collocations, decontamination, language_id, line_dedup, line_rules, near_dedup, packing, repeated_passages, token_store, toxicity,
)
from quotecast.session import checkpoint_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share a 10-word window with a benchmark item, how many words it covers, and which items."""
    found = decontamination.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents, chosen by id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = read(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    models = language_id.train(documents.where("not held_out"))
    return language_id.identify(documents.select("doc_id", "held_out", "text"), models).select("doc_id", "held_out", "lang_pred", "score")


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of line-first cleaning for every document."""
    return line_rules.clean_lines(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip_digests(read(spark, root, "documents"), ranks)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_dedup.near_duplicates(read(spark, root, "documents")).select("doc_id", "class_id")


def line_dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """What fuzzy line deduplication leaves of every document."""
    cut = line_dedup.drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.size("removed").cast("bigint").alias("n_removed"), "removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_chain(labels: DataFrame, documents: DataFrame) -> toxicity.Chain:
    """Chain that predicts low quality first and toxicity second, from a bounded sample of labelled documents."""
    sample = toxicity.sample_labels(labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"))
    return toxicity.train(documents.select("doc_id", "text").join(sample, "doc_id"), ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of low quality and toxicity of every document, and the verdict."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_chain(read(spark, root, "labels"), documents))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def token_store_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to a grammar-compressed store and return what is read back."""
    path = f"{checkpoint_root(spark)}/token-stores/{uuid.uuid4().hex}"
    token_store.write_tokens(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice or more."""
    cut = repeated_passages.remove_repeats(read(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        pieces = packing.pack_documents(read(spark, root, "documents"), f.read(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f, open(tokenizer_file("piece_bpe_32k.model"), "rb") as g:
        aligned = alignment.align_texts(read(spark, root, "documents"), f.read(), g.read())
    return alignment.rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language whose words keep together most."""
    return collocations.mine_phrases(read(spark, root, "documents"))

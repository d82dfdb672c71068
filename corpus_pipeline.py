"""Prepares a training corpus: filters, deduplicates, decontaminates and tokenises ``documents``.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read
back as the next stage's input. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import byte_bpe, decontamination, jobs, line_dedup, near_dedup, toxicity
from quotecast.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the classifier chain does not find toxic."""
    scored = toxicity.score(docs, jobs.toxicity_chain(jobs.read(spark, root, "labels"), docs))
    return scored.where("p_toxic < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut fuzzy repeats of lines; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    emptied = (F.size("removed") > 0) & ~F.coalesce(F.rlike("text", F.lit(r"\S")), F.lit(False))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.where(~emptied).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the byte-level BPE ids of every text."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the tokenised corpus."""
    docs = jobs.read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs

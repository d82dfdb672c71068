"""Secret scanning: a random forest sorts out false findings, with DataFrame operations only.

Candidates are words of 16 or more key characters with a digit among them. The forest sees their
length, character mix and transitions, how much of them dictionary words cover, the words around
them and the path of the document, and learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
TRAIN_FINDINGS = 20_000
DICTIONARY_WORDS = 300
TREES = 30
DEPTH = 8
NUMBERS = ["length", "digits", "capitals", "transitions", "variety", "hexadecimal", "covered"]
WORDS = ["name_before", "word_before", "word_after", "path"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, path, word_no, match_no, value and the names and words around it.

    A null text has none. A value repeated in a text is found each time. ``match_no`` counts the candidates
    of one blank-separated word, as compact JSON or a URL can hold several.
    """
    words = documents.select("doc_id", F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"), F.split(F.translate("text", "\n\t\r", "   "), " ").alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= 16) & F.rlike(F.get("words", i), F.lit(CANDIDATE)))
    near = lambda i, by: F.lower(F.coalesce(F.get("words", i + by), F.lit("")))
    found = words.where("size(words) > 0").select("doc_id", "path", F.explode(F.transform(places, lambda i: F.struct(
        i.alias("word_no"), F.get("words", i).alias("word"), F.concat_ws(" ", near(i, -2), near(i, -1)).alias("before"), near(i, 1).alias("word_after")))).alias("f"))
    found = found.select("doc_id", "path", "f.*").withColumn("between", F.split("word", CANDIDATE))  # the text before each match and the rest
    found = found.select("*", F.posexplode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("match_no", "value"))
    own = F.lower(F.get("between", F.col("match_no")))
    lead = F.when(F.col("match_no") == 0, F.concat_ws(" ", "before", own)).otherwise(own)
    return found.select("doc_id", "path", "word_no", "match_no", "value", F.regexp_extract(lead, r"([\p{L}_.-]+)\W*[:=]\W*$", 1).alias("name_before"),
                        F.regexp_extract("before", r"(\S*)$", 1).alias("word_before"), "word_after")


def frequent_words(documents: DataFrame) -> list[str]:
    """The most frequent words of 3 or more letters in all texts."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) >= 3")
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the numeric features of each candidate."""
    size = F.length("value")
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    return candidates.withColumns({
        "length": size.cast("double"), "digits": F.regexp_count("value", F.lit("[0-9]")) / size, "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size,
        "transitions": F.regexp_count("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size, "hexadecimal": F.rlike("value", F.lit("^[0-9a-f]+$")).cast("double"),
        "covered": 1 - F.length(F.regexp_replace(F.lower("value"), F.lit(known), F.lit(""))) / size})


def train(findings: DataFrame, dictionary: list[str]) -> PipelineModel | None:
    """Fit the forest on labelled candidates (``find_candidates`` plus ``label`` 0/1).

    At most TRAIN_FINDINGS rows, chosen by hash, are used. None without both labels.
    """
    sample = findings.where("label is not null").orderBy(F.xxhash64("value", "doc_id", "word_no", "match_no")).limit(TRAIN_FINDINGS)
    sample = describe(sample, dictionary).withColumn("label", F.col("label").cast("double")).cache()
    if sample.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=WORDS, outputCol="_words", numFeatures=256), VectorAssembler(inputCols=[*NUMBERS, "_words"], outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class", numTrees=TREES, maxDepth=DEPTH, seed=7),
    ]).fit(sample)


def judge(candidates: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """Add p_secret and secret to every candidate; without a model each counts as a secret."""
    if model is None:
        return candidates.withColumns({"p_secret": F.lit(1.0), "secret": F.lit(True)})
    scored = model.transform(describe(candidates, dictionary)).withColumn("p_secret", vector_to_array("_probability")[1])
    return scored.select(*candidates.columns, "p_secret", (F.col("p_secret") >= 0.5).alias("secret"))

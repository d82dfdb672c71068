"""Line-first cleaning of documents with built-in Spark functions only.

Every line is judged on its own by punctuation, navigation and boilerplate rules; lines that
fail are removed, and a document that loses more than half of its text that way is rejected.
Plain document figures (words, symbols, repeated lines and repeated word windows) are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!#*$%&|<>{}=~^\\"
REPEAT_WINDOW = 5
MOST_LOST = 0.5

#: Phrases of notices and site furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use of cookies", "enable javascript", "lorem ipsum", "click here", "skip to content",
    "subscribe to our newsletter", "powered by",
)


def line_fails(line: Column) -> Column:
    """Whether a line should go.

    Punctuation: more than one mark of emphasis or markup for every two words. Navigation: two or
    more bars with few words between them, or a fragment under 3 words that ends no sentence.
    Boilerplate: a known phrase in a line of at most 40 words. Blank lines never fail. The cheap
    tests come first, so that most lines are passed over only twice.
    """
    size = F.length(line)
    words = size - F.length(F.translate(line, " ", "")) + 1
    marks = size - F.length(F.translate(line, MARKS, ""))
    bars = size - F.length(F.translate(line, "|", ""))
    ends = F.rlike(line, F.lit("[.!?:;…。！？][\"'”’»)]*\\s*$|^\\s*$"))
    phrase = F.rlike(line, F.lit("(?i)" + "|".join(BOILERPLATE)))
    return (2 * marks > words) | F.contains(line, F.lit("|")) & (bars >= 2) & (6 * bars > words) | (words < 3) & ~ends | (words <= 40) & phrase


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document and return it with its figures and its cleaned text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), base_failed,
    cleaned (the text without failed lines) and kept. A null text counts as empty: no words, so
    base_failed is true and kept false. Columns of these names in the input are replaced; the other
    columns stay. Repeated rows are judged one by one.

    Repeated 5-word windows are found inside each row: a 64-bit value per window holds its hash
    above its position, so sorting the values brings equal windows together. A text of n words
    leaves 64 - log2(n) bits of hash, which makes a false repeat about as likely as n^3 / 2^65.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept"]
    rows = documents.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    body = F.col("_text")
    spaced = F.translate(body, SPACES, " " * len(SPACES))
    rows = rows.withColumns({
        "_hashes": F.transform(F.array_remove(F.split(spaced, " "), ""), lambda x: F.xxhash64(x)), "_lines": F.split(body, "\n")})
    after = [F.lit(i) for i in range(1, REPEAT_WINDOW)]
    windows = F.transform("_hashes", lambda x, i: F.xxhash64(x, *[F.get("_hashes", i + j) for j in after]))
    rows = rows.withColumns({
        "_size": F.size("_hashes"), "_codes": F.slice(windows, F.lit(1), F.greatest(F.size("_hashes") - (REPEAT_WINDOW - 1), F.lit(0)))})
    rows = rows.withColumn("_bits", F.length(F.bin("_size")))
    placed = F.transform("_codes", lambda x, i: F.call_function("shiftleft", x, F.col("_bits")).bitwiseOR(i.cast("bigint")))
    repeats = F.size(F.array_distinct("_codes")) < F.size("_codes")
    rows = rows.withColumn("_windows", F.when(repeats, F.sort_array(placed)).otherwise(F.array().cast("array<bigint>")))
    code = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    again = F.filter("_windows", lambda x, i: F.coalesce(code(x) == code(F.get("_windows", i - 1)), F.lit(False)) | F.coalesce(code(x) == code(F.get("_windows", i + 1)), F.lit(False)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1)
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    covered = F.aggregate(F.sort_array(F.transform(again, place)), start, lambda a, p: F.struct(
        (a["n"] + p + REPEAT_WINDOW - F.greatest(p, a["end"])).alias("n"), (p + REPEAT_WINDOW).alias("end")))["n"]
    worded = F.filter("_lines", lambda x: F.translate(x, SPACES, "") != "")
    kept_lines = F.filter("_lines", lambda x: ~line_fails(x))
    count = lambda x: x.cast("bigint")
    rows = rows.withColumns({
        "n_words": count(F.col("_size")), "word_chars": count(F.length(F.translate(body, SPACES, ""))),
        "n_symbols": count(F.length(body) - F.length(F.translate(body, SYMBOLS, ""))),
        "n_repeat_words": covered, "_worded": worded, "cleaned": F.array_join(kept_lines, "\n"),
    })
    rows = rows.withColumn("n_dup_lines", count(F.size("_worded") - F.size(F.array_distinct("_worded"))))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    left = F.length(F.translate("cleaned", SPACES, ""))
    rows = rows.withColumn("kept", ~F.col("base_failed") & (left >= (1 - MOST_LOST) * F.col("word_chars")))
    # A filter on the figures must not be evaluated below them, as part of every step that they are made of. It can't pass a generator.
    return rows.select(*[F.col("_row")[c].alias(c) for c in documents.columns if c not in names], F.inline(F.array(F.struct(*names))))

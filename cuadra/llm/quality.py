"""Quality rules for documents, in Spark expressions only.

Counts of words, symbols and repetitions reject the plainly broken texts. The
others are compared with each language of the corpus: how a text's characters
fall into classes, and how often it uses a few common words. The Jensen-Shannon
distance between its shares and a language's shares is near 0 for running text in
that language and grows for lists, tables, codes and noise. Short texts have no
reliable shares, so each comparison needs a least length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5            # words that count as repeated when they recur in a row
MIN_WORDS = 10
MAX_REPEATED = 20     # percent of the words in recurring windows

# Character classes; what they leave out is a class of its own. The first has most
# characters of a text and is taken out before the others are counted.
CLASSES = ["[a-z]", "[A-Z]", "[0-9]", "[^\\x00-\\x7F]", "[.,;:!?'\"()-]"]
# Common words of the languages that texts are compared with.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den"],
    "en": ["the", "of", "and", "to"],
    "es": ["el", "que", "los", "y"],
    "fr": ["le", "et", "les", "des"],
}
MIN_CHARS = 200       # least length for comparing character classes
MIN_COMMON = 100      # least number of words for comparing common words
MIN_TEXTS = 3         # least number of sound texts that describe a language
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25

_ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows (a hash for each start) that occur at least twice."""
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    beside = F.zip_with(placed, F.slice(placed, 2, F.size(grams)),
                        lambda a, b: F.when(a["g"] == b["g"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(beside, lambda x: x.isNotNull()))))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, i: F.struct((i + WINDOW).alias("end"),
                                 (seen["n"] + WINDOW - F.greatest(F.lit(0), seen["end"] - i)).alias("n")))
    return covered["n"]


def _count_chars(text: str, kind: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))).cast("long")


def _count_of(word: str) -> Column:
    return F.size(F.filter("common", lambda w: w == word)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as row (all columns) with text, words, n_words, word_chars and the
    counts of character classes and common words."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", WORD_GAP), lambda w: w != ""))
    rows = rows.withColumn("common", F.filter("words", lambda w: w.isin(_ALL_COMMON)))
    rows = rows.withColumns({"n_words": F.size("words").cast("long"),
                             "word_chars": F.length(F.array_join("words", "")).cast("long"),
                             "thinned": F.regexp_replace("text", f"{CLASSES[0]}+", "")})
    found = [(F.length("text") - F.length("thinned")).cast("long"), *(_count_chars("thinned", c) for c in CLASSES[1:])]
    return rows.withColumns({
        "classes": F.array(*found),
        "uses": F.array(*map(_count_of, _ALL_COMMON))})


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float] | None]]:
    """Shares of character classes and, for languages with a word list, of common
    words in all sound texts of each language (column ``lang``): those with enough
    words, made of letters by at least half, so that noise can't vouch for itself under
    a label of its own. Languages with fewer than ``MIN_TEXTS`` of them are left out;
    their texts are compared with the other languages."""
    measured = measure(docs.filter(F.col("lang").isNotNull()))
    letters = F.col("classes")[0] + F.col("classes")[1] + F.col("classes")[3]  # a-z, A-Z and beyond ASCII
    sound = (F.col("n_words") >= MIN_WORDS) & (2 * letters >= F.col("word_chars"))
    measured = measured.withColumn("sound", sound)
    summed = lambda column: F.sum(F.when(F.col("sound"), column))
    total = lambda column, n: [summed(F.col(column)[i]) for i in range(n)]
    rows = measured.groupBy("row.lang").agg(
        F.count_if("sound"), summed(F.col("word_chars")), summed(F.col("n_words")), *total("classes", len(CLASSES)), *total("uses", len(_ALL_COMMON))).collect()

    def shares(counts: list[int], whole: int) -> list[float]:
        return [c / whole for c in counts] + [max(0.0, 1 - sum(counts) / whole)]

    return {lang: (shares(counts[:len(CLASSES)], chars), shares(counts[len(CLASSES):], words) if lang in COMMON_WORDS else None)
            for lang, texts, chars, words, *counts in rows if texts >= MIN_TEXTS}


def js_distance(counts: Column, whole: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between the shares of ``counts`` in
    ``whole``, with the rest as a further share, and ``reference``."""
    rest = F.greatest(F.lit(0), whole - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x))
    shares = F.transform(F.concat(counts, F.array(rest)), lambda c: c / whole)

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log(x / middle)).otherwise(F.lit(0.0))
        return (term(p) + term(q)) / (2 * math.log(2))

    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)))


def judge(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (text, lang and any other columns, which return in ``row``).

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance and word_distance (to the nearest language; null for texts too
    short to compare, word_distance also where the text's language has no word list), and kept. Null texts are empty; empty texts fail. Where no
    row has a known language, only the counts decide.
    """
    references = language_references(docs)
    rows = measure(docs)
    lines = F.filter(F.split("text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    gram = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    rows = rows.withColumns({
        "lines": lines,
        "grams": F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), gram))
        .otherwise(F.array().cast("array<long>"))})
    rows = rows.withColumns({
        "n_symbols": _count_chars("thinned", "[#*$%&|<>]"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("grams")) < F.size("grams"), _repeated_words(F.col("grams")))
        .otherwise(F.lit(0)).cast("long")})

    def nearest(counts: str, whole: str, which: int, enough: Column) -> Column:
        found = [js_distance(F.col(counts), F.col(whole), r[which]) for r in references.values() if r[which]]
        return F.when(enough, F.array_min(F.array(*found))) if found else F.lit(None).cast("double")

    listed = F.coalesce(F.col("row.lang").isin(list(COMMON_WORDS)), F.lit(True))
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        "class_distance": nearest("classes", "word_chars", 0, F.col("word_chars") >= MIN_CHARS),
        "word_distance": nearest("uses", "n_words", 1, (F.col("n_words") >= MIN_COMMON) & listed)})
    strange = (F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False))
               | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)))
    return rows.withColumn("kept", ~F.col("base_failed") & ~strange).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "class_distance", "word_distance", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    # A filter on a column that isn't deterministic stays above the measures;
    # pushed below them, it would repeat them for every use.
    judged = judge(docs).withColumn("verdict", F.when(F.col("kept"), F.monotonically_increasing_id()).otherwise(-1))
    return judged.filter("verdict >= 0").select("row.*")

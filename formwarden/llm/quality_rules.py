"""Rule-based document quality: a threshold table compiled into one projection.

Every measure is a Spark SQL expression, so the whole operator stays inside the
JVM, needs no shuffle and treats each document on its own.

Defined results for odd input: a null or blank text has no words, fails the
base rule and is not kept. Repeated documents get the same verdict each. Input
columns other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that end a sentence in one script or another.
SENTENCE_ENDS = ".?。।"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "with", "was", "for",
    "der", "die", "das", "und", "nicht", "ist", "den", "von", "mit", "ein",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
    "el", "los", "del", "en", "y", "por", "una", "con", "se", "no",
)


@dataclass(frozen=True)
class Threshold:
    """A measure and the closed range that a kept document's value lies in."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Ranges are wide: a document fails only when it is clearly not running text.
THRESHOLDS = (
    Threshold("mean_word_length", 2.0, 14.0),
    Threshold("symbol_ratio", high=0.15),
    Threshold("exclaimed_ratio", high=0.25),
    # Function words and ends of sentences: texts in languages without listed words pass by their sentences.
    Threshold("running_ratio", low=0.02),
    Threshold("dup_line_ratio", high=0.5),
)


def with_measures(texts: DataFrame) -> DataFrame:
    """Add the counts and ratios to rows of (doc_id, text)."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    tokenized = texts.select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, "!").alias("n_exclaimed"),
        _count_of(text, SENTENCE_ENDS).alias("n_ends"),
    )
    counted = tokenized.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        # Bits that a position in this text needs.
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    # A window of three words is a 64-bit number: its hash above, its position in the low bits.
    # Sorted, equal windows are neighbours. The shorter the text, the more bits are left to the hash.
    window = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")
        ).bitwiseOR(i.cast("long")),
    )
    windows = counted.select(
        "doc_id",
        "words",
        "n_words",
        "n_symbols",
        "n_exclaimed",
        "bits",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        (F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))) + F.col("n_ends")).alias("n_running"),
        F.sort_array(window).alias("windows"),
    )

    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1

    def same(x: Column, y: Column) -> Column:
        """Whether two windows differ only in their positions; long texts leave few bits to the hash, so words decide."""
        equal = F.call_function("shiftrightunsigned", x.bitwiseXOR(y), F.col("bits")) == 0
        for i in range(3):
            equal &= F.get("words", x.bitwiseAND(position) + i) == F.get("words", y.bitwiseAND(position) + i)
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter(
        "windows",
        lambda x, i: same(x, F.get("windows", i - 1)) | same(x, F.get("windows", i + 1)),
    )
    # Overlapping windows share words: each adds only what the one before it does not cover.
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(position))),
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["total"] + F.least(F.lit(3), at - seen["last"])).alias("total")
        ),
        lambda seen: seen["total"],
    )
    measured = windows.withColumn("n_repeat_words", covered).drop("windows", "bits", "words")
    return measured.withColumns(
        {
            "mean_word_length": _ratio("word_chars", "n_words"),
            "symbol_ratio": _ratio("n_symbols", "n_words"),
            "exclaimed_ratio": _ratio("n_exclaimed", "n_words"),
            "running_ratio": _ratio("n_running", "n_words"),
            "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
        }
    )


def _count_of(text: Column, characters: str) -> Column:
    """How many code points of the text are one of the characters."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.char_length(text) - F.char_length(rest)).cast("long")


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The threshold table as one boolean expression."""
    passed = F.lit(True)
    for rule in thresholds:
        if rule.low is not None:
            passed &= F.col(rule.measure) >= rule.low
        if rule.high is not None:
            passed &= F.col(rule.measure) <= rule.high
    return passed


def quality_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per document with its measures, `base_failed` and `kept`.

    The base rule fails documents under 50 words and those in which over half
    the words stand in repeated three-word windows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = with_measures(texts).withColumn("base_failed", base_failed)
    result = F.struct(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & verdict(thresholds)).alias("kept"),
        *(rule.measure for rule in thresholds),
    )
    # Filters on the result are not pushed below an outer generator. Below the measures they would
    # compute them again for every word.
    return measured.select(F.inline_outer(F.array(result)))


def keep_good(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of documents that pass, with their own columns."""
    # The whole row travels in place of the id, so that nothing has to be joined back.
    judged = quality_rules(docs.withColumn("doc_id", F.struct(*docs.columns)), thresholds)
    return judged.where("kept").select("doc_id.*")

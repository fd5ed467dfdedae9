"""Language identification: known words first, character n-grams for the rest.

A word that the training texts hold scores by its log frequency in each
language. An unseen word backs off to its character n-grams, the longest length
of which any is known. A text's language is the one with the largest sum.

Defined results for odd input: `und` with score 0 for texts that are null or
have no letter; repeated rows get equal results; ties go to the language first
in the alphabet; without any labelled text every language is `und`, and only
texts without letters are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwarden.llm.stored import stored

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Longest character n-gram, its word's edges marked by blanks.
LONGEST = 4
#: Words and n-grams learnt for a language, however many languages there are.
LEAST_TERMS = 1_000
#: Words whose scores a task keeps at a time.
KEPT_WORDS = 400_000


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of character n-grams."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    unseen: tuple[float, ...]
    #: By how much, a word, a text in each language is usually ahead in it of the next language.
    leads: tuple[float, ...]

    def score(self, word: str) -> tuple[float, ...]:
        """Log likelihood of one lower-case word in each language."""
        if (known := self.words.get(word)) is not None:
            return known
        padded, grams = f" {word} ", self.grams
        for size in range(min(LONGEST, len(padded)), 0, -1):
            cut = [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if found := [grams[g] for g in cut if g in grams]:
                return tuple(sum(x) / len(found) for x in zip(*found, strict=True))
        return self.unseen


def train_language_model(
    labelled: DataFrame, sample: int = 750, vocabulary: int = 60_000, grams: int = 60_000
) -> LanguageModel:
    """Count words and n-grams over rows of (doc_id, text, lang).

    sample: about so many documents of each language are read for the counts, chosen by a hash
    of the id, and all of a language that has fewer. vocabulary and grams bound what reaches the driver;
    each language has an equal part of them, LEAST_TERMS at least.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(sample) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    chosen = known.join(F.broadcast(shares), "lang").where(drawn)  # one row for each language
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("term")
    counts = stored(chosen.select("lang", word).groupBy("lang", "term").count(), "word_counts")
    padded = F.concat(F.lit(" "), "term", F.lit(" "))

    def cut(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substring(padded, at, F.lit(size)))

    pieces = F.flatten(F.array(*map(cut, range(1, LONGEST + 1))))
    pieces = counts.select("lang", F.explode(pieces).alias("term"), "count")
    of_grams = pieces.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    parts = max(1, len(languages))
    words_table = _frequent(counts, max(LEAST_TERMS, vocabulary // parts)).toPandas()
    grams_table = _frequent(of_grams, max(LEAST_TERMS, grams // parts)).toPandas()
    words, unseen = _log_frequencies(words_table, languages)
    return LanguageModel(languages, words, _log_frequencies(grams_table, languages)[0], unseen, _usual_leads(words, languages))


def _frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Counts by language, as a map, of the terms with most occurrences in any language."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "term"))
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("counts")
    terms = counts.withColumn("rank", rank).groupBy("term").agg(F.min("rank").alias("best"), by_language)
    return terms.where(F.col("best") <= limit).select("term", "counts").orderBy("term")


def _log_frequencies(table: pd.DataFrame, languages: list[str]) -> tuple[dict[str, tuple], tuple]:
    """Smoothed log frequency of each term by language, and that of an absent term."""
    counts = np.array([[c.get(x, 0) for x in languages] for c in table["counts"]], float).reshape(len(table), len(languages))
    totals = counts.sum(axis=0) + 0.5 * (len(counts) + 1)
    logs = np.log((counts + 0.5) / totals)
    return dict(zip(table["term"], map(tuple, logs.tolist()), strict=True)), tuple(np.log(0.5 / totals).tolist())


def _usual_leads(words: dict[str, tuple], languages: list[str]) -> tuple[float, ...]:
    """Mean log likelihood ratio, over a language's own words, to the language closest to it."""
    logs, leads = np.array(list(words.values())).reshape(len(words), len(languages)), []
    for own in range(len(languages)):
        expected = np.exp(logs[:, own]) @ logs
        leads.append(float((expected[own] - np.delete(expected, own)).min(initial=np.inf)))
    return tuple(leads)


class WordRows(dict):
    """Row of each word in a growing matrix of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.scores = model, np.empty((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.empty_like(self.scores)])
        self.scores[row] = self.model.score(word)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        rows = [self[w] for w in words]
        return self.scores[rows].sum(axis=0)


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text; none if it has no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def identify(text: str | None, rows: WordRows) -> tuple[str, float]:
    """Language of a text and its share of the likelihood."""
    words = words_of(text)
    if not rows.model.languages or not words:
        return UNDETERMINED, 0.0
    total = rows.total(words)
    best = int(total.argmax())
    return rows.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; the model is shared with all tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = WordRows(shared.value)
        for batch in batches:
            found = [identify(text, rows) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]}
            )

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, lang_pred string, score double")


def clearly_ahead(text: str | None, rows: WordRows, least_lead: float) -> bool:
    """Whether one language leads by the given part of its usual lead a word.

    The likelihood of a whole text nearly always favours one language, even one that the text is not in.
    The lead a word stays small in texts of mixed languages and of languages that were not learnt.
    """
    words = words_of(text)
    if len(rows.model.languages) < 2 or not words:
        return bool(words)
    total = rows.total(words)
    best = int(total.argmax())
    lead = (total[best] - np.delete(total, best).max()) / len(words)
    return bool(lead >= least_lead * rows.model.leads[best])


def keep_identified(docs: DataFrame, model: LanguageModel, least_lead: float = 1 / 3) -> DataFrame:
    """The rows whose text has a language clearly ahead of the others, all columns unchanged.

    A model that has learnt fewer than two languages cannot tell them apart: it keeps every text with letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = WordRows(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([clearly_ahead(text, rows, least_lead) for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(of, docs.schema)

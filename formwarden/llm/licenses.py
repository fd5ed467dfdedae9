"""Search for short licence notices that may hold typing or scanning errors.

A notice with at most k edits still holds one of any k + 1 parts of it
unchanged. So each notice is cut into k + 1 seeds, exact search for the seeds
gives candidate places, and only there does fuzzy matching count the edits.
Texts are searched as their lower-case words joined by single blanks.

Defined results for odd input: null and empty texts have no words and no match;
of places that overlap for one notice the one with fewest edits is kept, then
the first; repeated rows get equal results.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words of a notice, the licence they stand for, and the edits allowed."""

    words: str
    label: str
    edits: int


#: Phrases whose unchanged places are counted.
PHRASES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)

#: Sentences that stand in licences or point to them.
SENTENCES = (
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("all rights reserved", "proprietary", 1),
)

#: Letters in lower case; all that is no ASCII letter or digit, nor beyond ASCII, is a blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

MATCHES = "array<struct<notice:string,label:string,edits:int,first_word:bigint,last_word:bigint,found:string>>"


class NoticeSearch:
    """The seeds and fuzzy pattern of one notice."""

    def __init__(self, notice: Notice):
        self.notice, self.exact = notice, notice.words.encode()
        parts, size = notice.edits + 1, len(self.exact)
        cuts = [i * size // parts for i in range(parts + 1)]
        self.seeds = [(a, self.exact[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(self.exact), notice.edits))

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of every place in words that have a blank on either side."""
        size, slack, found = len(self.exact), self.notice.edits, set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if text[start - 1 : start + size + 1] == b" %b " % self.exact:
                    found.add((start, start + size, 0))
                elif slack and (m := self.pattern.search(text, max(0, start - slack - 1), start + size + slack + 1)):
                    found.add((*m.span(), sum(m.fuzzy_counts)))
                at = text.find(seed, at + 1)
        return self._apart(found)

    def _apart(self, found: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """All unchanged places, and of the changed ones those that overlap no better one."""
        kept = sorted(x for x in found if not x[2])
        for place in sorted((x for x in found if x[2]), key=lambda x: (x[2], x)):
            # Of the places that begin before this one ends, the last also ends last.
            at = bisect_left(kept, (place[1],))
            if at == 0 or kept[at - 1][1] <= place[0]:
                kept.insert(at, place)
        return kept


def find_notices(text: str | None, searches: list[NoticeSearch]) -> tuple[int, list[dict]]:
    """The number of words, and every match with the places of its first and last word."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    joined = b" %b " % b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    matches = []
    for search in searches:
        for start, end, edits in search.find(joined):
            first, last = (np.searchsorted(blanks, (start, end)) - 1).tolist()
            matches.append(
                {
                    "notice": search.notice.words,
                    "label": search.notice.label,
                    "edits": edits,
                    "first_word": first,
                    "last_word": last,
                    "found": joined[start:end].decode("utf-8", "replace"),
                }
            )
    return len(words), matches


def license_matches(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + SENTENCES) -> DataFrame:
    """(doc_id, n_words, matches) of every document."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searches = [NoticeSearch(notice) for notice in notices]
        for batch in batches:
            found = [find_notices(text, searches) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_words": [n for n, _ in found], "matches": [m for _, m in found]}
            )

    return docs.select("doc_id", "text").mapInPandas(of, f"doc_id long, n_words long, matches {MATCHES}")


def license_summary(matches: DataFrame, phrases: tuple[Notice, ...] = PHRASES) -> DataFrame:
    """One row per document: unchanged places of the phrases, and the labels of all matches.

    The score is the share of a notice's characters that are unedited, of the best match.
    """
    unchanged = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin([p.words for p in phrases]))
    starts = F.transform("base", lambda m: m["first_word"])
    best = F.array_max(F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["notice"])))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda m: m["label"]))), ",")

    return matches.withColumn("base", unchanged).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
        "matches",
    )

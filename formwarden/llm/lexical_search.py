"""Ranked search by words, from lists sorted by impact and read from the top.

A document's score is the sum of what each term of the query adds to it. The
lists of the terms are read step by step, highest impact first, and never looked
up by document. What has been read is a lower bound of a document's score; with
the next impact of every list it has not been met in, it becomes an upper bound.
Reading ends when every document whose upper bound reaches the last place worth
having is known exactly, so that members, ties and scores are settled.

Documents are searched in shards, each by one task, which carries the score to
beat from shard to shard. Two passes over the texts are needed: for the
frequencies of the terms asked for, and for the search.

Defined results for odd input: null texts have no terms; equal queries with one
id count once; documents that share an id are ranked each on its own; without
documents or terms there are no results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters and digits of ASCII, and everything beyond it.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters of queries that are answered together; more are answered in several passes.
QUERY_CHARS = 16 << 20
#: Entries of each list read in the first step; every step doubles them.
FIRST_STEP = 64


def terms(text: str | None) -> list[str]:
    """The terms of a text, with A to Z in lower case."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower().decode())


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int, beat: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all of the n documents that reach the k-th score and `beat`.

    lists: for each term its documents and what it adds to their scores, highest first. Ties for the
    last place are all returned.
    """
    lower, unseen = np.zeros(n, np.int64), np.ones((len(lists), n), bool)
    following = np.zeros(len(lists), np.int64)
    start, stop = 0, FIRST_STEP
    while True:
        for i, (documents, scores) in enumerate(lists):
            lower[documents[start:stop]] += scores[start:stop]
            unseen[i, documents[start:stop]] = False
            following[i] = scores[stop] if stop < len(scores) else 0
        upper = lower.copy()
        for score, missing in zip(following, unseen, strict=True):
            upper += score * missing
        least = max(beat, np.partition(lower, n - k)[n - k] if n > k else 1)
        hopeful = np.flatnonzero(upper >= least)
        if (upper[hopeful] == lower[hopeful]).all():
            return hopeful, lower[hopeful]
        start, stop = stop, 2 * stop


def _frequencies(docs: DataFrame, asked: set[str]) -> tuple[int, int, dict[str, int]]:
    """Documents with terms, all their terms, and the documents that hold each term asked for."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents, length = documents + bool(found), length + len(found)
                held.update(asked.intersection(found))
        yield pd.DataFrame({"term": [None, *held], "documents": [documents, *held.values()], "length": [length, *[0] * len(held)]})

    counted = docs.select("text").mapInPandas(count, "term string, documents long, length long")
    held = {row[0]: row[1:] for row in counted.groupBy("term").sum("documents", "length").collect()}
    documents, length = held.pop(None, (0, 0))
    return documents, length, {term: n for term, (n, _) in held.items()}


def _search(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """(query, doc_id, score) of every document that may be among the k best of a query, by its position."""
    documents, length, held = _frequencies(docs, set().union(*queries))
    place = {term: i for i, term in enumerate(held)}
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.values()]
    wanted = [[(place[term], n * weight[place[term]]) for term, n in query.items() if term in place] for query in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in wanted]
        for shard in batches:
            counts, sizes = [], np.zeros(len(shard), np.int64)
            for row, text in enumerate(shard["text"]):
                found = Counter(terms(text))
                sizes[row] = found.total()
                counts += [(place[term], row, found[term]) for term in place.keys() & found.keys()]
            if not counts:
                continue
            term, row, n = np.array(counts, np.int64).T
            size = 75 + 25 * sizes * documents // length
            impact = 1_000_000_000 * n // (1000 * n + 12 * size[row])
            order = np.lexsort([-impact, term])
            row, impact = row[order], impact[order]
            ends = np.searchsorted(term[order], np.arange(len(place) + 1))
            for i, query in enumerate(wanted):
                lists = [(row[ends[t] : ends[t + 1]], factor * impact[ends[t] : ends[t + 1]]) for t, factor in query]
                beat = best[i][-1] if len(best[i]) == k else 1
                found, scores = best_documents(lists, len(shard), k, beat)
                best[i] = sorted([*best[i], *scores.tolist()], reverse=True)[:k]
                yield pd.DataFrame({"query": i, "doc_id": shard["doc_id"].array[found], "score": scores})

    return docs.select("doc_id", "text").mapInPandas(search, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k best documents of every item, equal scores by document id.

    docs: (doc_id, text). items: (item_id, text), searched in blocks of bounded size.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // QUERY_CHARS
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search(docs, [Counter(terms(row["text"])) for row in asked], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], "query int, item_id long")
        results = results.unionByName(found.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    return results

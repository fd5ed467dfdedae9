"""Token files, spelling variants and ranked search against plain versions of the same rules."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from formwarden.llm import lexical_search, spelling, token_files
from tests.llm.helpers import documents, texts_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TO_LOWER = str.maketrans(UPPER, UPPER.lower())


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


# ----------------------------------------------------------------- token files


def test_token_files_return_the_corpus_in_order(spark, docs, scratch_dir):
    mixed = docs.repartition(7).unionByName(docs.where("doc_id = 4")).unionByName(docs.where("doc_id = 5").selectExpr(
        "cast(null as long) as doc_id", "text", "lang", "score", "fingerprint"))
    token_files.write_tokens(mixed, f"{scratch_dir}/tokens", TOKENIZER, end_id=2)
    library, texts = Tokenizer.from_file(TOKENIZER), texts_of(docs)
    expected, start = [], 0
    for doc in [None, *sorted([*texts, 4])]:
        ids = library.encode(texts[5 if doc is None else doc], add_special_tokens=False).ids + [2]
        expected.append((doc, start, len(ids), ids))
        start += len(ids)
    found = token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()
    assert sorted(map(tuple, found), key=lambda row: row[1]) == expected


def rows_scanned(frame) -> int:
    """Rows that the file scans of a query on one table handed on."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_searches_for_a_document_skip_the_other_row_groups(spark, scratch_dir):
    rows = spark.range(0, 60_000, 2).selectExpr("id as doc_id", "'word' as text")
    token_files.write_tokens(rows.coalesce(1), f"{scratch_dir}/tokens", TOKENIZER, end_id=2)
    stored = spark.read.orc(f"{scratch_dir}/tokens/documents").select("doc_id")
    assert rows_scanned(stored.where("doc_id >= 0")) == 30_000
    assert 0 < rows_scanned(stored.where("doc_id = 30000")) <= 4_000
    # Odd ids lie within the ranges of the row groups; only the Bloom filters rule them out.
    assert rows_scanned(stored.where("doc_id = 30001")) == 0


# ----------------------------------------------------------- spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * n else None for w, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("cell", [40, 20_000])
def test_spelling_variants(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLED", 10)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(5)
    kinds = ["".join(rng.choice("abcé漢") for _ in range(rng.randint(4, 8))) for _ in range(400)] + ["x" * 3000, "x" * 3001]
    words = [w for w in kinds for _ in range(rng.choice([1, 3, 3, 4, 7, 15, 40]))] + ["x" * 3000] * 3 + ["x" * 3001] * 9
    table = spark.createDataFrame([(w,) for w in [*words, None]], "word string")
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == plain_variants(words)


def test_words_of_documents(spark, docs):
    found = Counter(map(tuple, spelling.document_words(docs).collect()))
    assert found == Counter((d, w.translate(TO_LOWER)) for d, t in texts_of(docs).items() for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0


# --------------------------------------------------------------- ranked search


def plain_search(texts: dict, query: str, k: int) -> list[tuple]:
    held = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t.translate(TO_LOWER))) for d, t in texts.items()}
    full, length = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    scores = Counter()
    for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", query.translate(TO_LOWER)):
        weight = math.floor(1000 * math.log((2 * full + 2) / (2 * sum(term in c for c in held.values()) + 1)))
        for doc, counts in held.items():
            size = 75 + 25 * counts.total() * full // length
            scores[doc] += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * size))
    return sorted(((d, s) for d, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize(("batch", "chars"), [("10000", 16 << 20), ("9", 60)])
def test_ranked_search(spark, docs, monkeypatch, batch, chars):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", chars)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        texts = texts_of(docs)
        queries = {1: "The water; water of CAFÉ x1 light", 2: "river", 3: "unheard-of", 4: texts[7], 5: "  ", 6: "漢字 stone the"}
        rows = [*queries.items(), (2, "river"), (7, None)]
        items = spark.createDataFrame(rows, "item_id long, text string").withColumn("extra", lexical_search.F.lit(1))
        found = {tuple(r) for r in lexical_search.ranked_search(docs, items, k=5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {(i, rank, d, s) for i, q in queries.items() for rank, (d, s) in enumerate(plain_search(texts, q, 5), 1)}
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0


def test_bounds_settle_members_and_ties():
    rng = np.random.default_rng(6)
    for _ in range(200):
        n, lists, total = int(rng.integers(1, 40)), [], Counter()
        for _ in range(rng.integers(1, 5)):
            held = rng.permutation(n)[: rng.integers(1, n + 1)]
            scores = np.sort(rng.integers(0, 5, len(held)))[::-1]
            lists.append((held, scores))
            total.update(dict(zip(held.tolist(), scores.tolist(), strict=True)))
        k = int(rng.integers(1, 8))
        least = max(1, *sorted(total.values(), reverse=True)[k - 1 : k]) if len(total) >= k else 1
        documents_found, scores = lexical_search.best_documents(lists, n, k, beat=1)
        assert dict(zip(documents_found.tolist(), scores.tolist(), strict=True)) == {d: s for d, s in total.items() if s >= least}

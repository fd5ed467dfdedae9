"""Corpus operators on rare languages, missing marks, long texts and clashing columns."""

import itertools
import math
import re
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from formwarden.llm import language_id, licenses, line_quality, quality_rules, suffix_dedup


def test_clean_texts_in_any_language_and_case_are_kept(spark):
    # Sentences made up for the test.
    rng = np.random.default_rng(0)
    words = {
        "ru": "река вода дом лес дорога город море камень свет утро вечер друг книга окно стол".split(),
        "el": "νερό σπίτι δάσος δρόμος πόλη θάλασσα πέτρα φως πρωί βράδυ φίλος βιβλίο παράθυρο".split(),
        "caps": "THE RIVER AND WATER OF THIS TOWN STONE LIGHT MORNING FRIEND BOOK WINDOW ROAD SEA".split(),
    }
    rows = [(lang, " ".join(" ".join(rng.choice(w, 12)) + "." for _ in range(15))) for lang, w in words.items()]
    rows.append(("keywords", " ".join(rng.choice("shoes cheap buy sale offer deal price shop brand".split(), 200))))
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {"ru": True, "el": True, "caps": True, "keywords": False}


def test_rare_languages_are_learnt(spark):
    # Two made-up languages, one of them rare.
    rng = np.random.default_rng(1)

    def text(letters):
        return " ".join("".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(60))

    rows = [(i, text("abcde") if i % 500 else text("vwxyz"), "common" if i % 500 else "rare") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(table, sample=50, vocabulary=500, grams=500)
    found = language_id.identify_languages(table, model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows}


def test_language_scores_are_sums_of_log_frequencies(spark):
    rows = [(1, "aba aba cada", "aa"), (2, "xyz aba", "xx")]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts = {"aa": Counter(aba=2, cada=1), "xx": Counter(xyz=1, aba=1)}
    for word in ("aba", "cada", "xyz"):
        expected = [math.log((c[word] + 0.5) / (c.total() + 0.5 * 4)) for c in counts.values()]
        assert model.score(word) == pytest.approx(expected)
    # An unseen word: the mean over its known n-grams of the longest length that has any.
    assert model.score("abax") == pytest.approx(model.grams[" aba"])
    assert model.score("xaba") == pytest.approx(model.grams["aba "])
    assert model.score("yxad") == pytest.approx(np.mean([model.grams["ad"]], axis=0))


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(2)
    field = line_quality.LineField(np.zeros(line_quality.MEASURES), np.ones(line_quality.MEASURES),
                                   rng.normal(size=line_quality.FEATURES) / 3, rng.normal(size=(2, 2)))
    sizes = [1, 4, 3]
    features = [field.features(rng.normal(size=(n, line_quality.MEASURES))) for n in sizes]
    good, pairs = field.marginals(np.vstack(features), np.cumsum([0, *sizes]))
    expected, moved = [], np.zeros((2, 2))
    for rows in features:
        weights = {}
        for labels in itertools.product((0, 1), repeat=len(rows)):
            total = sum(rows[i] @ field.weights for i, x in enumerate(labels) if x)
            weights[labels] = math.exp(total + sum(field.moves[a, b] for a, b in itertools.pairwise(labels)))
        for i in range(len(rows)):
            expected.append(sum(w for x, w in weights.items() if x[i]) / sum(weights.values()))
        for labels, w in weights.items():
            for a, b in itertools.pairwise(labels):
                moved[a, b] += w / sum(weights.values())
    assert good == pytest.approx(expected) and pairs == pytest.approx(moved)


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1)], 0.9999), ([(1, 0), (2, None)], 0.0001)])
def test_quality_without_marks_of_both_kinds(spark, marks, score):
    docs = spark.createDataFrame([(1, "a line\nand another"), (2, "x"), (3, None)], "doc_id long, text string")
    field = line_quality.train_line_field(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    found = {r["doc_id"]: r["score"] for r in line_quality.score_documents(docs, field).collect()}
    assert found == pytest.approx({1: score, 2: score, 3: 0})
    assert line_quality.score_documents(docs.limit(0), line_quality.train_line_field(docs.limit(0), docs.sparkSession.createDataFrame(
        [], "doc_id long, quality int"))).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_every_notice_within_the_allowed_edits_is_found():
    rng = np.random.default_rng(3)
    searches = [licenses.NoticeSearch(notice) for notice in licenses.PHRASES]
    for _ in range(300):
        notice = licenses.PHRASES[rng.integers(len(licenses.PHRASES))]
        changed = list(notice.words)
        for _ in range(rng.integers(0, notice.edits + 2)):
            changed[rng.integers(len(changed))] = str(rng.choice(list("abxyz") + [""]))
        changed = "".join(changed)
        words = re.findall("[a-z]+", changed)
        _, found = licenses.find_notices(f"one two {changed} three", searches)
        found = [m for m in found if m["notice"] == notice.words]
        near = edits(" ".join(words), notice.words) <= notice.edits and not changed.startswith(" ") and not changed.endswith(" ")
        assert not near or found
        assert all(edits(m["found"], notice.words) <= notice.edits for m in found)


def test_many_misspelt_notices_take_time_in_proportion():
    searches = [licenses.NoticeSearch(notice) for notice in licenses.PHRASES + licenses.SENTENCES]
    took = []
    for n in (4_000, 16_000):
        start = time.process_time()
        words, found = licenses.find_notices("gnu genral public license " * n, searches)
        took.append(time.process_time() - start)
        gpl = [m["first_word"] for m in found if m["label"] == "gpl"]
        assert words == 4 * n and gpl == list(range(0, 4 * n, 4))
    assert took[1] < 8 * took[0]


def test_passages_are_cut_from_repeated_rows_with_clashing_columns(spark):
    shared = "0123456789" * 6
    rows = [(1, shared, 1, 2, 3, 4, 60), (2, f"a {shared} b", 5, 6, 7, 8, 64), (2, f"a {shared} b", 5, 6, 7, 8, 64)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, text_hash int, hash int, key int, n_chars long")
    before = spark.catalog.listTables()
    found = sorted(map(tuple, corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()))
    assert found == [rows[0], *[(2, "a  b", 5, 6, 7, 8, 4)] * 2]
    assert spark.catalog.listTables() == before
    with pytest.raises(ValueError, match="even"):
        suffix_dedup.remove_repeats(docs, span=51)


def test_pipeline_from_documents_to_sequences(spark, scratch_dir):
    # Documents made up for the test.
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]

    def text():
        return " ".join(f"The {' and '.join(rng.choice(vocabulary, 9))}." for _ in range(12))

    texts = [text() for _ in range(12)]
    texts += [texts[0], "$$$ ### " * 60, "too short", None, f"{text()} {texts[1][:400]}"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p["doc_id"] for p in pieces} == {*range(12), 16}
    sizes = Counter()
    for piece in pieces:
        sizes[piece["doc_id"]] += piece["length"]
    assert all(sizes[p["doc_id"]] == p["doc_tokens"] for p in pieces)

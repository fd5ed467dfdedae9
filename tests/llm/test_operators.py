"""Operators against brute force on small tables with odd rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from formwarden.llm import (
    bpe,
    bwt,
    components,
    language_id,
    licenses,
    line_quality,
    packing,
    quality_rules,
    simhash,
    suffix_dedup,
    vector_search,
    web_archive,
)
from tests.llm.helpers import documents, texts_of


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


def test_quality_measures(docs):
    found = by_id(quality_rules.quality_rules(docs))
    for doc, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[doc]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)),
        )
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_good_documents_keep_their_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    verdicts = quality_rules.quality_rules(docs).where("kept")
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in verdicts.select("doc_id").collect()}


def brute_components(prints, radius):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {d: plain_fingerprint(t) for d, t in texts_of(docs).items()}
    groups = brute_components(prints, 2)
    found = by_id(simhash.near_duplicates(docs))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {
        d: (f"{p:016x}", groups[d]) for d, p in prints.items()
    }


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(0)
    for level in range(simhash.LEVELS):
        masks = simhash.covering_masks(2, level)
        for a, b in rng.integers(0, 64, (500, 2)).tolist():
            differ = (1 << a) | (1 << b)
            assert any(m & differ == 0 for m in masks)


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    prints = {i: centre ^ sum(1 << int(b) for b in set(rng.integers(0, 63, i % 7).tolist())) for i in range(90)}
    distinct = {p: i for i, p in reversed(prints.items())}
    nodes = spark.createDataFrame([(i, p) for p, i in distinct.items()], "node long, fingerprint long")
    links = simhash.near_links(nodes, 2, bucket=5)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    expected = brute_components({i: p for p, i in distinct.items()}, 2)
    assert {i: found.get(i, i) for i in expected} == expected


def test_merged_transforms_find_equal_windows():
    rng = np.random.default_rng(2)
    for size in (10, 60, 1000):
        strings = [bytes(rng.choice([97, 98], rng.integers(6, 20)).astype(np.uint8)) for _ in range(30)]
        values = rng.integers(0, 99, len(strings))
        least, at = {}, 0
        for s, v in zip(strings, values, strict=True):
            for i in range(len(s) - 5):
                least[s[i : i + 6]] = min(v, least.get(s[i : i + 6], 99))
        found = bwt.least_by_window(strings, values, 6, shard_bytes=size)
        for s in strings:
            assert [least[s[i : i + 6]] for i in range(len(s) - 5)] == found[at : at + len(s) - 5].tolist()
            at += len(s) + 1


def test_repeated_passages(docs):
    first, expected = {}, {}
    for doc, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = by_id(suffix_dedup.remove_repeats(docs))
    assert {d: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for d, r in found.items()} == expected


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("one", "two", "three", "four", "five")]
    rows = [(1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (3, texts[4]), (3, texts[4]), (2**62 + 1, "x")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars long")
    expected = {(1, texts[0]), *rows[2:6], rows[7]}
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "").localCheckpoint()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted((d or 0, t) for d, t in expected)
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json")).select("doc_id").collect()
    assert {r["doc_id"] for r in pieces} == {1, 3, None, 2**62 + 1}


def test_cuts_take_partial_letters_only(spark):
    # Texts made up for the test; the replacement character stands in them from the start.
    shared = "0123456789" * 5
    texts = ["\ufffd clean \ufffd", f"é{shared}é", f"è{shared}è \ufffd", f"\ufffd {shared} \ufffd"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    # "é" and "è" have the same first byte, which is cut with the passage before it.
    assert found == {0: texts[0], 1: texts[1], 2: "è \ufffd", 3: "\ufffd  \ufffd"}


@pytest.mark.parametrize("text", ["", "AB<|endoftext|>cd's", "ΑΣ é  x\x1cy İ ²½ 12 👩‍👧", "don't\n\nSTOP...now!!"])
def test_tokens_equal_the_tokenizers(text):
    library, encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), bpe.FragmentEncoder(tokenizer("word_bpe_49k.json"))
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
    assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_tasks_of_a_worker_share_what_is_encoded(monkeypatch):
    first = bpe.worker_encoder(tokenizer("word_bpe_49k.json"))
    ids = first.encode("Stones, stones and\u3000Água " + "漢" * 100)
    assert max(map(len, first.fragments)) < 100
    later = bpe.worker_encoder(tokenizer("word_bpe_49k.json"))
    monkeypatch.setattr(bpe, "WORD", None)  # what is known needs no splitting
    assert later.encode("Stones, stones and\u3000Água") == ids[: len(later.encode("Stones, stones and Água"))]


def test_token_digests(docs):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = by_id(bpe.encode_documents(docs, tokenizer("word_bpe_49k.json"), keep_ids=True))
    for doc, text in texts_of(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[doc]["ids"] == ids
        assert found[doc]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


@pytest.mark.parametrize("after", ["", "word", "!", "\x1c", "<|endoftext|>x", "é \n y" + "\n" * 1_100_000 + "z"])
def test_long_gaps_have_the_tokenizers_tokens(after):
    # Texts made up for the test.
    library, encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), packing.byte_level_encoder(tokenizer("byte_bpe_50k.json"))
    text = "a" + " \n\u3000" * 400_000 + " " + after
    assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    sizes = {d: 1 + len(library.encode(t, add_special_tokens=False).ids) for d, t in texts_of(docs).items()}
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    for doc, size in sizes.items():
        own = sorted((p["start"], p["length"]) for p in pieces if p["doc_id"] == doc)
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) == size
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 1024


def test_notices_with_errors():
    searches = [licenses.NoticeSearch(n) for n in licenses.PHRASES + licenses.SENTENCES]
    words, found = licenses.find_notices("The MIT-License, or GNU Genral Public Licence; submit license. CC BY CC BY", searches)
    assert words == 14
    assert [(m["label"], m["edits"], m["first_word"], m["last_word"]) for m in found] == [
        ("gpl", 2, 4, 7), ("cc-by", 0, 10, 11), ("cc-by", 0, 12, 13), ("mit", 0, 1, 2),
    ]
    assert licenses.find_notices(None, searches) == (0, [])


def test_languages(spark):
    # Two made-up languages with letters of their own.
    rows = [(i, ("aba cada baca " if i % 2 else "xyz zyxo oxy ") * 5, "aa" if i % 2 else "xx") for i in range(40)]
    rows += [(90, "cabada!", None), (91, "oxyzo", None), (92, None, "aa"), (93, "12 -", "xx")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(table)
    found = by_id(language_id.identify_languages(table, model))
    assert [found[i]["lang_pred"] for i in (0, 1, 90, 91, 92, 93)] == ["xx", "aa", "aa", "xx", "und", "und"]
    assert language_id.keep_identified(table, model).count() == 42


def test_texts_stay_when_no_language_was_learnt(spark):
    rows = [(1, "some words", None), (2, "12 -", None), (3, None, None), (4, "слова", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_only_texts_with_a_language_clearly_ahead_stay(spark):
    # Made-up languages; the last one is not learnt.
    first, second, other = "aba cada baca ", "xyz zyxo oxy ", "mnu nuk kunu "
    rows = [(i, (first if i % 2 else second) * 20, "aa" if i % 2 else "xx") for i in range(40)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [first * 30, second * 30, first * 25 + second * 5, first * 16 + second * 14, other * 30]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in language_id.keep_identified(table, model).collect()} == {0, 1, 2}


def test_line_field_tells_good_lines_from_bad():
    good, bad = "The river runs to the sea.\nIt is a long way down.", "BUY!!! $$$ NOW!!!\n### ***"
    texts = [line_quality.line_measures(t) for t in [good, bad, good + "\n" + good, bad + "\n" + bad, good + "\n" + bad] * 8]
    field = line_quality.fit_line_field(texts, np.array([1, 0, 1, 0, 0] * 8))
    scores = field.scores([line_quality.line_measures(t) for t in (good, bad, None, " \n")])
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] == 0


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 8) / 4 for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(400, None), (420, [None] * 8), (440, [float("nan")] * 8)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    scaled = {i: np.floor(64 * v).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(scaled[q] @ scaled[c]), c) for c in scaled if c != q)[:20]
        expected |= {(q, rank, c, -s) for rank, (s, c) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_archives_return_every_page(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example/x", long), (2, "http://a.b.example/", long), (3, None, None), (4, "http://b.example/x", "short"), (5, "http://[", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured", F.lit("2026-01-01T00:00:00Z"))
    found = web_archive.capture_history(pages).orderBy("range", "place").collect()
    for row in found:
        payload = (rows[row["page_id"] - 1][2] or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {r["page_id"]: (r["record_type"], r["refers_to"]) for r in found} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None),
    }
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in found]
    assert keys == sorted(keys)


def test_archives_return_pages_without_id_or_time(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_PER_RANGE", 2)
    long = "<p>page</p>" * 100
    rows = [(1, None, long), (None, "2026-01-01T00:00:00Z", long), (None, None, "short"), (2, "2026-01-01T00:00:00Z", "short")]
    pages = spark.createDataFrame(rows, "page_id long, captured string, html string").withColumn("url", F.lit("http://a.example/"))
    found = web_archive.capture_history(pages).orderBy("range", "place").collect()
    assert [(r["page_id"], r["captured"], r["refers_to"]) for r in found] == [
        (None, None, None), (1, None, None), (None, "2026-01-01T00:00:00Z", 1), (2, "2026-01-01T00:00:00Z", None),
    ]


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(4)
    for count in range(9):
        runs = [sorted((0, 0, 0, "", 0, int(k), "", "") for k in rng.integers(0, 50, rng.integers(0, 9))) for _ in range(count)]
        assert [x[5] for x in web_archive.LoserTree(runs)] == sorted(x[5] for run in runs for x in run)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for rows in (
        quality_rules.quality_rules(none), simhash.near_duplicates(none), suffix_dedup.remove_repeats(none),
        licenses.license_matches(none), packing.pack_documents(none, tokenizer("byte_bpe_50k.json")),
        language_id.identify_languages(none, language_id.train_language_model(none)),
        web_archive.capture_history(spark.createDataFrame([], "page_id long, url string, html string, captured string")),
        vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert rows.count() == 0

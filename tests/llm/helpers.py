"""Small document tables, made up for the tests, with the odd rows every operator must bear."""

import random

WORDS = "the of and to in licence water river stone paper light green seven mountain über café naïve 漢字 x1".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, seed=1, n=60):
    """Random texts, copies, near copies, a shared passage, and null, empty, blank and long texts."""
    rng = random.Random(seed)
    passage = sentence(rng, 25)
    texts = [f"{sentence(rng, rng.randint(1, 120))}.\n{passage if i % 5 == 0 else ''}" for i in range(n)]
    texts += [texts[3], texts[3], texts[4] + " more", None, "", "  \n\t ", "one", "é" * 70, "ab " * 400, sentence(rng, 6000)]
    rows = [(i, t, "en", i, "extra") for i, t in enumerate(texts)]
    # Columns with the names of results must do no harm.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, fingerprint string")


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}

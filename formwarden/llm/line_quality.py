"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad by measures of the line and of the
lines before and after it. A document's share of good text, the marginals of
its lines weighted by their length, gives its score through a logistic curve.

Only documents are marked, not lines. Training starts with each line marked
as its document. Lines of bad documents that the field then finds good are
marked good, the worst line of each excepted, and the field is fitted again.

Defined results for odd input: null, empty and blank texts have no line and
score 0; repeated rows get equal scores; very long texts are read whole, and a
batch takes memory for its lines only. Without marked documents of both kinds
there is nothing to learn: all texts with lines then score the share of marks
that are 1, and 0.5 if there is no mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Byte classes whose shares of a line are measured.
CLASSES = (rb"[A-Z]", rb"[0-9]", rb"[#*$%&|<>!]", rb"[.,;:?()'\"-]")
OTHERS = [bytes(b for b in range(256) if not re.match(c, bytes([b]))) for c in CLASSES]
MEASURES = 3 + len(CLASSES)
#: Measures of a line, of the lines around it, their sizes without sign, and a constant.
FEATURES = 6 * MEASURES + 1


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line that has a word, and the lines' lengths in bytes."""
    rows, lengths = [], []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        if words := line.split():
            size = len(line)
            shares = [len(line.translate(None, others)) / size for others in OTHERS]
            rows.append([np.log(size), size / len(words), len(set(words)) / len(words), *shares])
            lengths.append(size)
    return np.array(rows).reshape(-1, MEASURES), np.array(lengths, float)


@dataclass
class LineField:
    """Weights of a line's features for the label good, and of neighbouring labels."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def features(self, measures: np.ndarray) -> np.ndarray:
        """Each line's measures beside those of its neighbours in the document."""
        own = np.clip((measures - self.center) / self.spread, -5, 5)
        none = np.zeros((1, MEASURES))
        around = np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])
        return np.hstack([around, np.abs(around), np.ones((len(own), 1))])

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For lines of documents in a row: chance of good per line, and of each pair of labels per neighbouring lines.

        starts: each document's first line, and the number of lines at the end. Documents advance
        together, one line at a time, the longest first.
        """
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        first = starts[:-1][order]
        state = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward, backward = np.zeros_like(state), np.zeros_like(state)
        steps = [first[: np.count_nonzero(sizes > t)] + t for t in range(int(sizes.max(initial=0)))]
        for t, lines in enumerate(steps):
            before = np.zeros((len(lines), 2))
            if t:
                into = forward[lines - 1][:, :, None] + self.moves
                before = np.logaddexp(into[:, 0], into[:, 1])
            forward[lines] = before + state[lines]
        for lines in reversed(steps[1:]):
            out = (backward[lines] + state[lines])[:, None, :] + self.moves
            backward[lines - 1] = np.logaddexp(out[:, :, 0], out[:, :, 1])
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        good = np.exp(both[:, 1] - total)
        later = np.concatenate(steps[1:]) if len(steps) > 1 else np.empty(0, int)
        pairs = forward[later - 1][:, :, None] + self.moves + (state + backward)[later][:, None, :]
        return good, np.exp(pairs - total[later][:, None, None]).sum(axis=0)

    def good_share(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted chance of good of each document's lines; NaN without lines."""
        starts = np.cumsum([0, *(len(lengths) for _, lengths in texts)])
        features = [self.features(measures) for measures, lengths in texts if len(lengths)]
        if not features:
            return np.full(len(texts), np.nan)
        good, _ = self.marginals(np.vstack(features), starts)
        parts = zip(texts, starts, strict=False)
        return np.array([good[at : at + len(n)] @ n / n.sum() if len(n) else np.nan for (_, n), at in parts])

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        slope, level = self.curve
        return np.nan_to_num(1 / (1 + np.exp(-slope * _logit(self.good_share(texts)) - level)), nan=0.0)


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _climb(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Gradient ascent with steps scaled by each weight's recent gradients (Adam)."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        slope = gradient(at)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return at


def fit_line_field(texts: list[tuple[np.ndarray, np.ndarray]], marks: np.ndarray, steps: int = 80) -> LineField:
    """Fit to documents, given by their line measures, that are marked 1 (good) or 0."""
    pairs = [(t, m) for t, m in zip(texts, marks, strict=True) if len(t[1])]
    if len({m for _, m in pairs}) < 2:
        level = float(_logit(np.mean([m for _, m in pairs] or [0.5])))
        return LineField(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(FEATURES), np.zeros((2, 2)), (0.0, level))
    texts, marks = [t for t, _ in pairs], np.array([m for _, m in pairs], float)
    measures = np.vstack([m for m, _ in texts])
    field = LineField(measures.mean(axis=0), measures.std(axis=0) + 1e-6, np.zeros(FEATURES), np.zeros((2, 2)))
    starts = np.cumsum([0, *(len(n) for _, n in texts)])
    features = np.vstack([field.features(m) for m, _ in texts])
    document = np.repeat(np.arange(len(texts)), np.diff(starts))
    within = document[1:] == document[:-1]
    labels = marks[document]
    for _ in range(3):
        seen = np.array([[((labels[:-1] == a) & (labels[1:] == b) & within).sum() for b in (0, 1)] for a in (0, 1)])

        def gradient(at: np.ndarray, labels=labels, seen=seen) -> np.ndarray:
            field.weights, field.moves = at[:FEATURES], at[FEATURES:].reshape(2, 2)
            good, moved = field.marginals(features, starts)
            slope = np.concatenate([features.T @ (labels - good), (seen - moved).ravel()])
            return slope / len(labels) - 1e-4 * at

        at = _climb(gradient, np.concatenate([field.weights, field.moves.ravel()]), steps)
        field.weights, field.moves = at[:FEATURES], at[FEATURES:].reshape(2, 2)
        good, _ = field.marginals(features, starts)
        worst = np.minimum.reduceat(good, starts[:-1])[document]
        labels = np.where(marks[document] == 1, 1.0, (good > 0.5) & (good > worst))
    shares = _logit(field.good_share(texts))

    def curve(at: np.ndarray) -> np.ndarray:
        off = marks - 1 / (1 + np.exp(-at[0] * shares - at[1]))
        return np.array([off @ shares, off.sum()]) / len(marks)

    field.curve = tuple(_climb(curve, np.array([1.0, 0.0]), 500).tolist())
    return field


def train_line_field(docs: DataFrame, marks: DataFrame, sample: int = 2000, lines: int = 2000) -> LineField:
    """Fit to about `sample` documents, chosen by a hash of the id, of those in marks (doc_id, quality).

    Of a document with more than `lines` lines, evenly spread ones are learnt from.
    """
    known = marks.select("doc_id", "quality").where("quality is not null")
    share = min(1.0, sample / max(1, known.count()))
    # The sample size bounds what is broadcast and what reaches the driver.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_measures(text) for text in batch["text"]]
            found = [(m[:: 1 + len(m) // lines], n[:: 1 + len(n) // lines]) for m, n in found]
            yield pd.DataFrame(
                {"quality": batch["quality"], "measures": [m.tobytes() for m, _ in found], "lengths": [n.tobytes() for _, n in found]}
            )

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "quality")
    rows = rows.mapInPandas(of, "quality int, measures binary, lengths binary").collect()
    rows.sort(key=lambda r: (r["quality"], r["measures"]))
    texts = [(np.frombuffer(r["measures"]).reshape(-1, MEASURES), np.frombuffer(r["lengths"])) for r in rows]
    return fit_line_field(texts, np.array([r["quality"] for r in rows]))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score, predicted) of every document."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                scores = field.scores([line_measures(text) for text in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, score double, predicted int")

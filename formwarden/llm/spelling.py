"""Spelling variants: words one letter apart, grouped under the commonest form.

One inserted, deleted or replaced letter changes the counts of a word's letters
by two at most. A k-d tree over these counts therefore finds the neighbours of a
word in the few boxes that hold a word of the same length with one letter more
and one fewer, or a word one longer with one letter more. There, the order of
the letters decides: the first halves or the second halves of neighbours are
equal, and so is all but one letter of the rest.

A tree over a sample of the words deals them out to cells of some thousand
words; in each cell a tree over all its words answers the searches sent to it.
Words with exactly the same letters stay in one cell.

Defined results for odd input: null words are left out; a table without words
gives none; among neighbours equally common, the first in code-point order wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.llm.stored import stored

#: Letters share a counter if their code points are equal modulo this number.
COUNTERS = 32
#: Words in a cell, about, and sampled words for each of them.
CELL_WORDS, SAMPLED = 20_000, 50
#: Words in a leaf of a cell's own tree.
LEAF_WORDS = 24
#: An edit that may still be used, and one that may not, in place of the letter it was used for.
FREE, BARRED = -1, -2


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode_outer(runs).alias("word")).where("word is not null")


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row."""
    cells = np.arange(len(codes))[:, None] * COUNTERS + codes % COUNTERS
    return np.bincount(cells.ravel(), minlength=len(codes) * COUNTERS).reshape(-1, COUNTERS).astype(np.int32)


class LetterTree:
    """A k-d tree: every inner node splits its points by how often they hold one letter."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.letter, self.most, self.child = [0], [0], [-1]
        waiting = [(0, points)]
        while waiting:
            node, inside = waiting.pop()
            if len(inside) <= leaf_size:
                continue
            letter = int(inside.var(axis=0).argmax())
            held = inside[:, letter]
            if held.min() == held.max():
                continue
            most = min(int(np.median(held)), int(held.max()) - 1)
            self.letter[node], self.most[node], self.child[node] = letter, most, len(self.child)
            for part in (held <= most, held > most):
                waiting.append((len(self.child), inside[part]))
                self.letter.append(0), self.most.append(0), self.child.append(-1)
        self.letter, self.most, self.child = map(np.array, (self.letter, self.most, self.child))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        row, leaf = self.search(points, BARRED, BARRED)
        leaf[row] = leaf.copy()
        return leaf

    def search(self, points: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that can hold a row's point with one letter more, one fewer, or both.

        more, fewer: FREE or BARRED. No leaf comes twice for a row.
        """
        row, node = np.arange(len(points)), np.zeros(len(points), int)
        more, fewer = np.full(len(points), more), np.full(len(points), fewer)
        rows, leaves = [row[:0]], [node[:0]]
        while len(row):
            at_leaf = self.child[node] < 0
            rows.append(row[at_leaf]), leaves.append(node[at_leaf])
            row, node, more, fewer = (x[~at_leaf] for x in (row, node, more, fewer))
            letter, most, child = self.letter[node], self.most[node], self.child[node]
            held = points[row, letter] + (more == letter) - (fewer == letter)
            up = (held == most) & (more == FREE)
            down = (held == most + 1) & (fewer == FREE)
            node = np.concatenate([child + (held > most), child[up] + 1, child[down]])
            more = np.concatenate([more, letter[up], more[down]])
            fewer = np.concatenate([fewer, fewer[up], letter[down]])
            row = np.concatenate([row, row[up], row[down]])
        return np.concatenate(rows), np.concatenate(leaves)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """One number for each row of letters; equal rows have equal numbers."""
    hashes = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        hashes = (hashes + column + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _matches(seekers: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeker, holder) positions of all equal numbers."""
    order = np.argsort(held, kind="stable")
    first = np.searchsorted(held[order], seekers, "left")
    n = np.searchsorted(held[order], seekers, "right") - first
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(seekers)), n), order[np.repeat(first, n) + place]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in the second."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def neighbours(seekers: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeker, holder) rows of letters one edit apart.

    The words held are as long as the seekers, or all one letter longer.
    """
    longer = held.shape[1] - seekers.shape[1]
    tree = LetterTree(letter_counts(held), LEAF_WORDS)
    home = tree.leaf_of(letter_counts(held))
    row, leaf = tree.search(letter_counts(seekers), FREE, BARRED if longer else FREE)
    half = seekers.shape[1] // 2
    heads = _hashes(seekers[:, :half]), _hashes(held[:, :half])
    tails = _hashes(seekers[:, half:]), _hashes(held[:, half + longer :])
    found = []
    for mine, theirs in (heads, tails):
        seeker, holder = _matches(mine[row] + leaf.astype(np.uint64), theirs + home.astype(np.uint64))
        seeker = row[seeker]
        near = one_edit_apart(seekers[seeker], held[holder])
        if mine is tails[0]:  # neighbours with equal heads are known already
            near &= heads[0][seeker] != heads[1][holder]
        found.append((seeker[near], holder[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Number of neighbours and the commonest one, of the words that meet in a cell.

    Words at home here are sought by words of their length, themselves included, and by words one shorter.
    """
    cell = cell.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, length = cell["word"], cell["word"].str.len()
    held = np.flatnonzero(cell["home"])
    seekers, near = [held[:0]], [held[:0]]
    for shorter in (0, 1):
        rows = np.flatnonzero(length == cell["length"] - shorter)
        if len(rows) and len(held):
            seeker, holder = neighbours(letters(words[rows].tolist()), letters(words[held].tolist()))
            seekers.append(rows[seeker]), near.append(held[holder])
            if shorter:  # the longer ones do not seek the shorter
                seekers.append(held[holder]), near.append(rows[seeker])
    pairs = pd.Series(np.concatenate(near)).groupby(np.concatenate(seekers))
    found = pairs.agg(["size", "min"])  # rows stand in the order of preference
    best = cell.loc[found["min"]]
    return pd.DataFrame({"word": words[found.index].array, "n_near": found["size"].array,
                         "form": best["word"].array, "form_n": best["n"].array})


def _in_cells(words: DataFrame) -> DataFrame:
    """(word, n, length, cell, home): words where they belong, and wherever a neighbour of theirs may belong."""
    part = F.pmod(F.xxhash64("word"), F.lit(CELL_WORDS // SAMPLED)) == 0
    sample = words.where(part).select("word").toPandas()["word"]
    trees = {length: LetterTree(letter_counts(letters(group.tolist())), SAMPLED) for length, group in sample.groupby(sample.str.len())}
    one_cell = LetterTree(np.zeros((0, COUNTERS)), SAMPLED)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                points = letter_counts(letters(group["word"].tolist()))
                tree = trees.get(length, one_cell)
                row, cell = tree.search(points, FREE, FREE)
                yield group.iloc[row].assign(length=length, cell=cell, home=cell == tree.leaf_of(points)[row])
                row, cell = trees.get(length + 1, one_cell).search(points, FREE, BARRED)
                yield group.iloc[row].assign(length=length + 1, cell=cell, home=False)

    return words.mapInPandas(deal, "word string, n long, length int, cell int, home boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that is reached from each word that has one.

    Each step doubles the way; as forms are ever more frequent, few steps reach the end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every distinct word that is long and frequent enough.

    words: a row with `word` for each occurrence. near: words one inserted, deleted or replaced letter away.
    form: the commonest near word, if at least twice as common as the word; form_n its occurrences.
    root: where following the forms ends, the word itself if it has none.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "spelling_words")
    found = _in_cells(counted).groupBy("length", "cell").applyInPandas(
        _near_in_cell, "word string, n_near long, form string, form_n long")
    near = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus"), "form")).alias("best"))
    clear = -F.col("best.minus") >= 2 * F.col("n")
    judged = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("best.form")).alias("form"), F.when(clear, -F.col("best.minus")).alias("form_n")), "spelling_forms")
    rooted = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

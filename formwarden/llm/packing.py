"""Documents packed into training sequences of a fixed length, by column generation.

Each document's tokens are cut into full sequences and a rest, which is halved if
it is longer than half a sequence, as pairs of such rests leave much room. How the
pieces share sequences is a cutting-stock problem over the histogram of their lengths:
a linear program chooses how often to use each pattern of lengths, and its dual
prices let a knapsack find the pattern that helps most, until none does. The
patterns are rounded down, what they leave open is packed best fit first, and
pieces take their places by their rank among those of their length.

The program sees the histogram only, whose size does not grow with the
documents. Lengths count in units of a few tokens, which bounds the padding.

Defined results for odd input: null and empty texts are one end token; equal
documents get places of their own; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from formwarden.llm.bpe import byte_letters
from formwarden.llm.stored import stored

#: Tokens that lengths are counted in.
UNIT = 8
#: Stands for a null id within a task, where a null would turn ids into fractions.
NO_ID = 2**63 - 1
#: Pieces of one length that are ranked together.
RANKED = 100_000
#: How the byte-level tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
#: White-space characters in a row that SPLIT is not asked to look behind: it can step back over a million at most.
LONG_GAP = 100_000


def byte_level_encoder(path: str) -> Callable[[str], list[int]]:
    """A fast encoder with the vocabulary of a byte-level tokenizer's file."""
    with open(path, encoding="utf-8") as file:
        document = json.load(file)
    special = {t["content"]: t["id"] for t in document["added_tokens"]}
    byte_of = {letter: b for b, letter in byte_letters().items()}
    vocabulary = document["model"]["vocab"].items()
    ranks = {bytes(byte_of[x] for x in token): i for token, i in vocabulary if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    # The last character of a gap goes with the word after it, but not with a special token. A text cut
    # before that character has the same tokens, and the gap then ends its part, where no step back is needed.
    blank, other = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
    specials = "|".join(map(re.escape, special)) or "(?!)"
    gap = re.compile(f"(?<!{blank}){blank}{{{LONG_GAP},}}(?={blank}(?!{specials}){other})")

    def encode(text: str) -> list[int]:
        cuts = [m.end() for m in gap.finditer(text)] if len(text) > LONG_GAP else []
        parts = (text[a:b] for a, b in pairwise([0, *cuts, len(text)]))
        return [token for part in parts for token in encoding.encode(part, allowed_special="all")]

    return encode


def cut(total: int, length: int) -> list[int]:
    """Lengths that a document of so many tokens is cut into."""
    full, rest = divmod(total, length)
    if 2 * rest <= length:
        return [length] * full + [rest] * (rest > 0)
    half = -(-rest // (2 * UNIT)) * UNIT
    return [length] * full + [half, rest - half]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): every document's ids and an end token, cut at the length."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), end], "<u4")
                at = 0
                for size in cut(len(ids), length):
                    out.append((doc, at, size, zlib.crc32(ids[at : at + size].tobytes()), len(ids)))
                    at += size
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    known = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return known.mapInPandas(of, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the counts of sizes that fit the capacity at the highest total price."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        value[room] = value[room - 1]
        if fits:
            totals = value[room - sizes[:fits]] + prices[:fits]
            if totals[best := int(totals.argmax())] > value[room]:
                value[room], taken[room] = totals[best], best
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return value[capacity], counts


def column_generation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.001
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one per column, and how often the linear program uses each to meet the demand.

    The value of the best new pattern bounds how far the sequences in use are from the fewest
    possible; the search ends within the gap, or when exchanging patterns has long brought nothing.
    """
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / np.diag(basis)
    fewest, idle = uses.sum(), 0
    while idle < 3 * len(sizes):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:
            break
        change = np.linalg.solve(basis, pattern)
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = pattern
        uses = np.maximum(np.linalg.solve(basis, demand), 0)
        idle = 0 if uses.sum() < fewest * (1 - 1e-9) else idle + 1
        fewest = min(fewest, uses.sum())
    return basis, uses


@dataclass
class Places:
    """For each size, where its pieces go by rank: from `first` on, `each` to a sequence, starting with `sequence`."""

    first: dict[int, list[int]]
    each: dict[int, list[int]]
    sequence: dict[int, list[int]]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Places:
    """Patterns for all pieces of a histogram {size: count}."""
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes.tolist()], float)
    patterns: list[tuple[np.ndarray, int]] = []
    left = demand.astype(int)
    if len(sizes):
        basis, uses = column_generation(sizes, demand, capacity)
        for pattern, times in zip(basis.T.astype(int), np.floor(uses + 1e-6).astype(int), strict=True):
            used = pattern > 0
            times = min(times, int((left[used] // pattern[used]).min())) if used.any() else 0
            if times:
                patterns.append((pattern, times))
                left = left - times * pattern
        patterns += [(pattern, 1) for pattern in _best_fit(sizes, left, capacity)]
    places, taken, sequence = Places({}, {}, {}), np.zeros(len(sizes), int), 0
    for pattern, times in patterns:
        for i in np.flatnonzero(pattern):
            size = int(sizes[i])
            places.first.setdefault(size, []).append(int(taken[i]))
            places.each.setdefault(size, []).append(int(pattern[i]))
            places.sequence.setdefault(size, []).append(sequence)
        taken += times * pattern
        sequence += times
    return places


def _best_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack the few pieces that rounding left, largest first, each where least room remains."""
    rooms, patterns = [], []
    for i in reversed(range(len(sizes))):
        for _ in range(left[i]):
            fits = [j for j, room in enumerate(rooms) if room >= sizes[i]]
            if fits:
                at = min(fits, key=rooms.__getitem__)
            else:
                at = len(rooms)
                rooms.append(capacity)
                patterns.append(np.zeros(len(sizes), int))
            rooms[at] -= sizes[i]
            patterns[at][i] += 1
    return patterns


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    pieces = stored(token_pieces(docs, tokenizer, length, end), "pieces")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / UNIT).cast("int"))
    sizes = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    places = plan_sequences(sizes, length // UNIT)
    # Ranks run through hash buckets of each size, so that no task sorts all pieces of a common size.
    buckets = 1 + max(sizes.values(), default=0) // RANKED
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("size", "bucket").count()
    offsets = counts.select("size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("size", "bucket").orderBy("doc_id", "start")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["size", "bucket"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).drop("bucket", "earlier")
    schema = StructType([*ranked.schema.fields, StructField("sequence_id", LongType())])
    placed = ranked.mapInPandas(lambda it: _place(it, places), schema)
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("length").over(earlier) - F.col("length")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))


def _place(batches: Iterator[pd.DataFrame], places: Places) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sequence = np.zeros(len(batch), np.int64)
        sizes, ranks = batch["size"].to_numpy(), batch["rank"].to_numpy()
        for size in np.unique(sizes).tolist():
            rows = sizes == size
            first, each, start = (np.array(x[size]) for x in (places.first, places.each, places.sequence))
            at = np.searchsorted(first, ranks[rows], "right") - 1
            sequence[rows] = start[at] + (ranks[rows] - first[at]) // each[at]
        yield batch.assign(sequence_id=sequence)

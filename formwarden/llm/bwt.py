"""Burrows-Wheeler transforms of string collections, merged without sorting their suffixes again.

A transform lists, for all rotations of the strings in sorted order, the bytes
before each rotation. Two bytes at a time count as one symbol here. Given the
transforms of several shards, their interleaving is found by refinement: the
first guess puts one shard after the other; each pass deals the entries out by
their symbols, in stable order, after which they stand in the order of one
more symbol. Entries that were told apart before stay apart, so the passes also
give the common prefixes: entries never told apart share the whole prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes that one refinement pass adds to the prefix.
SYMBOL = 2


@dataclass
class Transform:
    """One shard: the symbol before each rotation in sorted order, and where that rotation starts."""

    symbols: np.ndarray
    starts: np.ndarray


class Rotations:
    """The rotations of a block of strings, each string closed by a zero byte."""

    def __init__(self, strings: list[bytes]):
        self.text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.size = np.repeat(sizes, sizes)
        self.offset = np.arange(len(self.text)) - self.first

    def later(self, by: int) -> np.ndarray:
        """Position so many bytes after (or before) each position, around the end of its string."""
        return self.first + (self.offset + by) % self.size


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranked = keys[order]
    ranks[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
    return ranks


def transform(strings: list[bytes], depth: int, base: int = 0) -> Transform:
    """Sort a shard's rotations by their first `depth` bytes, doubling the sorted length each time."""
    rotations = Rotations(strings)
    keys = np.zeros(len(rotations.text), np.uint64)
    known = min(8, depth)
    for i in range(known):
        keys = keys << np.uint64(8) | rotations.text[rotations.later(i)]
    ranks = _dense_ranks(keys)
    while known < depth:
        step = min(known, depth - known)
        ranks = _dense_ranks(ranks << np.uint64(32) | ranks[rotations.later(step)])
        known += step
    before = rotations.text[rotations.later(-2)].astype(np.uint16) << np.uint16(8) | rotations.text[rotations.later(-1)]
    order = np.argsort(ranks, kind="stable")
    return Transform(before[order], base + order)


def merge(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rotations in merged order, and for each the number of its interval of equal prefixes."""
    symbols = np.concatenate([s.symbols for s in shards])
    kind = np.uint8 if len(shards) <= 256 else np.uint16
    shard = np.repeat(np.arange(len(shards), dtype=kind), [len(s.symbols) for s in shards])
    interval = np.zeros(len(symbols), np.int32)
    current = np.empty_like(symbols)
    for _ in range(-(-depth // SYMBOL)):
        current[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(current, kind="stable")
        shard, interval, dealt = shard[order], interval[order], current[order]
        apart = (dealt[1:] != dealt[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(apart, dtype=np.int32)]).astype(np.int32)
    starts = np.empty(len(symbols), np.int64)
    starts[np.argsort(shard, kind="stable")] = np.concatenate([s.starts for s in shards])
    return starts, interval


def least_by_window(strings: list[bytes], values: np.ndarray, window: int, shard_bytes: int = 1 << 18) -> np.ndarray:
    """For every position of the joined strings, the least value of all strings that hold the window starting there.

    Positions count over the strings, each with one closing byte. Where no whole window starts, the
    string's own value stands.
    """
    shards, part, size, base = [], [], 0, 0
    for string in strings:
        part.append(string)
        size += len(string) + 1
        if size >= shard_bytes:
            shards.append(transform(part, window, base))
            base, part, size = base + size, [], 0
    if part:
        shards.append(transform(part, window, base))
    starts, interval = merge(shards, window)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    own = np.repeat(values, sizes + 1)
    total = len(own)
    ends = np.repeat(np.cumsum(sizes + 1) - 1, sizes + 1)
    whole = np.arange(total) + window <= ends
    least = np.where(whole[starts], own[starts], np.iinfo(np.int64).max)
    heads = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    out = np.empty(total, np.int64)
    out[starts] = np.minimum.reduceat(least, heads)[interval]
    return np.where(whole, out, own)

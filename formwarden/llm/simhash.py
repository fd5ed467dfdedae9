"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint takes each bit by majority over the hashes of its word
shingles. Fingerprints within a small bit distance are linked. Candidates come
from covering masks: every bit position gets a vector of radius + 1 bits, and
each nonzero vector v gives a mask of the positions whose vector has an odd
product with v. The positions in which two fingerprints differ are at most
`radius` vectors, which cannot span radius + 1 dimensions, so some v is
orthogonal to all of them, and under its mask the two are equal. No pair within
the radius is missed.

Work is done on distinct fingerprints. A bucket that is still large is dealt
out again under masks from another assignment of vectors. Each level fixes more
of the bits, and distinct fingerprints that agree on nearly all bits are few, so
bucket sizes are bounded without dropping any.

Defined results for odd input: texts that are null, empty or blank have
fingerprint zero, which links like any other; fewer words than a shingle count
as one shingle; repeated rows share a fingerprint; an empty table gives no rows;
a null id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwarden.llm.components import connected_components
from formwarden.llm.stored import stored

BITS = 64
NO_ID = 2**63 - 1
SEED = 42
#: Distinct fingerprints that one task compares with each other.
BUCKET = 2000
LEVELS = 4
#: A fingerprint with more than one in so many documents is joined without a shuffle.
COMMON = 1000
#: Shingles whose bits are summed at a time.
BLOCK = 1 << 14


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    digest, total, ones = xxhash.xxh64_digest, len(words) - size + 1, np.zeros(BITS, np.int64)
    hashes = [digest(shingle, SEED) for shingle in shingles]
    for at in range(0, total, BLOCK):
        block = np.frombuffer(b"".join(hashes[at : at + BLOCK]), np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(x, shingle_words) for x in batch["text"]]}
            )

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, fingerprint long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks of which each pair within the radius agrees under one at least, as signed 64-bit numbers."""
    vectors = 2 ** (radius + 1) - 1
    # Even use of all vectors, in another order at each level.
    order = np.random.default_rng(level).permutation(BITS)
    given = {int(position): 1 + i % vectors for i, position in enumerate(order)}
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << p for p, vector in given.items() if (vector & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask)
    return masks


def _keys(fingerprint: Column, radius: int, level: int) -> Column:
    masked = [
        F.struct(F.lit(i).cast("byte").alias("mask"), fingerprint.bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(covering_masks(radius, level))
    ]
    return F.explode(F.array(*masked))


def near_links(nodes: DataFrame, radius: int = 2, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all of (node, fingerprint) within the radius; fingerprints are distinct.

    Where more than two are close together, a chain of links stands for all of their pairs.
    """
    found = None
    keyed = nodes.withColumn("key", F.array().cast("array<struct<mask:tinyint,bits:bigint>>"))
    for level in range(LEVELS):
        keyed = keyed.withColumn("last", _keys(F.col("fingerprint"), radius, level))
        keyed = keyed.withColumn("key", F.array_append("key", F.col("last"))).drop("last")
        counts = stored(keyed.groupBy("key").count().where("count > 1"), "buckets")
        small = counts if level == LEVELS - 1 else counts.where(F.col("count") <= bucket)
        groups = keyed.join(small, "key").groupBy("key").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        links = groups.select("members").mapInPandas(lambda it: _links_within(it, radius), "a long, b long")
        found = links if found is None else found.unionByName(links)
        large = counts.where(F.col("count") > bucket)
        if level == LEVELS - 1 or large.isEmpty():
            break
        keyed = stored(keyed.join(large.drop("count"), "key"), "buckets")
    return found


def _links_within(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        links = []
        for members in batch["members"]:
            prints = np.array([m["fingerprint"] for m in members], np.int64).view(np.uint64)
            ids = np.array([m["node"] for m in members], np.int64)
            links.append(_spanning_links(prints, ids, radius))
        yield pd.DataFrame(np.concatenate(links or [np.empty((0, 2), np.int64)]), columns=["a", "b"])


def _spanning_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> np.ndarray:
    """Walk each group of close fingerprints from member to member; one link per member reached."""
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            links += [(ids[at], ids[x]) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return np.array(links, np.int64).reshape(-1, 2)


def _of_fingerprint(prints: DataFrame, named: DataFrame) -> DataFrame:
    """The documents joined to their fingerprint's row of named, which counts its copies.

    Exact copies share one key, which a shuffle would send to one task. Fewer than COMMON fingerprints can each
    hold more than that share of all documents; these few are broadcast, so their documents stay where they are.
    """
    common = F.col("copies") > prints.count() / COMMON
    few = F.broadcast(named.where(common))
    others = prints.join(few.select("fingerprint"), "fingerprint", "left_anti").join(named.where(~common), "fingerprint")
    return prints.join(few, "fingerprint").unionByName(others)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): fingerprint in hexadecimal, component by its smallest doc_id."""
    known = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    prints = stored(fingerprints(known, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "fingerprints")
    parts = connected_components(near_links(nodes.select("fingerprint", "node"), radius))
    named = nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"), "copies")
    return _of_fingerprint(prints, stored(named, "components")).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
    )

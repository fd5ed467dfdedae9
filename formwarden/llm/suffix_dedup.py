"""Removal of passages that repeat across documents, byte by byte.

A byte goes if a string of `span` bytes around it also starts in a document
with a smaller id. Equal strings are found with Burrows-Wheeler transforms of
small shards, merged by interleave refinement (`bwt`).

To spread that over a cluster, every window of `span` bytes is filed under the
smallest hash among the short strings inside it, its anchor: equal windows have
equal anchors. Windows in a row with one anchor travel as one string.

1. Anchors that occur in one document only are found from their hashes alone,
   and the text around them is never moved.
2. The strings of the others are collapsed to distinct ones, each with its
   smallest document, first within chunks of documents and then per anchor. An
   anchor that is always found within the same string is thereby settled. All
   strings of the others are merged, and each interval of equal windows gives
   the smallest document that holds it.
3. Chunks cut out what was found. They are stored in buckets, so that only the
   findings move to them.

Defined results for odd input: a null text is empty; texts shorter than a span
stay as they are; rows that share an id do not remove each other's text; a null
id counts as the largest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwarden.llm.bwt import least_by_window
from formwarden.llm.stored import stored
from formwarden.session import new_run_dir

#: Bytes of text that are handled together; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: Text bytes whose anchors share a bucket.
BUCKET_BYTES = 12 << 20
#: Windows in one travelling string at most: one bit each in a mask.
RUN = 32
#: Bytes of strings whose transforms are merged at a time, and of one shard.
MERGED_BYTES, SHARD_BYTES = 1 << 16, 1 << 14
NO_ID = 2**63 - 1
#: Seed of Spark's xxhash64.
SEED = 42
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_anchors(text: np.ndarray, span: int) -> np.ndarray:
    """For each window of `span` bytes the smallest hash of the strings of about half its length inside."""
    width = span // 2
    hashes, power, size = text.astype(np.uint64) + np.uint64(1), FACTOR, 1
    parts = []
    while True:
        if width & size:
            parts.append((size, power, hashes))
        if 2 * size > width:
            break
        hashes = hashes[:-size] * power + hashes[size:]
        with np.errstate(over="ignore"):
            power = power * power
        size *= 2
    size, _, joined = parts.pop()
    while parts:
        more, power, hashes = parts.pop()
        joined = joined[: len(text) - size - more + 1] * power + hashes[size : len(text) - more + 1]
        size += more
    joined ^= joined >> np.uint64(31)
    joined *= np.uint64(0xBF58476D1CE4E5B9)
    joined ^= joined >> np.uint64(29)
    least, size, count = joined, 1, span - width + 1
    while 2 * size <= count:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - (count - size)], least[count - size :]) if size < count else least


def runs(text: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window after the last, and anchor of each run of windows with one anchor."""
    if len(text) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    anchors = window_anchors(text, span)
    cuts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]])
    if (long := np.flatnonzero(np.diff(cuts) > RUN)).size:
        more = [np.arange(cuts[i] + RUN, cuts[i + 1], RUN) for i in long]
        cuts = np.sort(np.concatenate([cuts, *more]))
    return cuts[:-1], cuts[1:], anchors[cuts[:-1]]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of (doc_id, text) as (chunk, ids, sizes, text), the documents of a chunk by rising id."""
    number, part, size = TaskContext.get().partitionId() << 33, [], 0

    def chunk() -> pd.DataFrame:
        part.sort(key=lambda x: x[0])
        ids, sizes = np.array([d for d, _ in part], np.int64), np.array([len(t) for _, t in part], np.int64)
        row = (number, ids.tobytes(), sizes.tobytes(), b"".join(t for _, t in part))
        return pd.DataFrame([row], columns=["chunk", "ids", "sizes", "text"])

    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            encoded = (text or "").encode("utf-8", "replace")
            if part and size + len(encoded) > CHUNK_BYTES:
                yield chunk()
                number, part, size = number + 1, [], 0
            part.append((doc, encoded))
            size += len(encoded)
    if part:
        yield chunk()


def _documents(row) -> Iterator[tuple[int, int, np.ndarray]]:
    """(id, place in the chunk, bytes) of each document of a chunk."""
    text, at = np.frombuffer(row.text, np.uint8), 0
    for doc, size in zip(np.frombuffer(row.ids, np.int64).tolist(), np.frombuffer(row.sizes, np.int64).tolist(), strict=True):
        yield doc, at, text[at : at + size]
        at += size


def _chunk_anchors(found: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors of a chunk by bucket, their buckets, and whether two of its documents have them."""
    distinct, documents = np.unique(np.concatenate([np.unique(x) for x in found]), return_counts=True)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return distinct[order], bucket[order], documents[order] > 1


def _anchor_hashes(span: int, buckets: int) -> Callable:
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                anchors, bucket, twice = _chunk_anchors([runs(t, span)[2] for _, _, t in _documents(row)], buckets)
                short = (anchors >> np.uint64(20)).astype(np.uint32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                parts = [(b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b] < cuts[b + 1]]
                out = [(b, row.chunk, short[p].tobytes(), np.packbits(twice[p]).tobytes()) for b, p in parts]
                yield pd.DataFrame(out, columns=["bucket", "chunk", "hashes", "twice"])

    return of


def _shared_anchors(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, which of its anchors in this bucket other documents have too."""
    parts = [np.frombuffer(x, np.uint32) for x in bucket["hashes"]]
    twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)) for x, p in zip(bucket["twice"], parts, strict=True)]
    _, at, seen = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = seen > 1
    shared[at[np.concatenate(twice) > 0]] = True
    ends = np.cumsum([len(p) for p in parts])[:-1]
    masks = [np.packbits(x).tobytes() for x in np.split(shared[at], ends)]
    return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "shared": masks})


def _shared_strings(span: int, buckets: int) -> Callable:
    """The distinct strings around a chunk's shared anchors, with their smallest document and their places."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if row.shared is not None:
                    yield strings(row)

    def strings(row) -> pd.DataFrame:
        documents = [(doc, at, t.tobytes(), *runs(t, span)) for doc, at, t in _documents(row)]
        anchors, bucket, _ = _chunk_anchors([d[5] for d in documents], buckets)
        sizes = np.bincount(bucket, minlength=buckets)
        masks = {m["bucket"]: np.frombuffer(m["shared"], np.uint8) for m in row.shared}
        shared = np.concatenate([np.unpackbits(masks[b], count=sizes[b]) for b in np.flatnonzero(sizes).tolist()])
        kept = np.sort(anchors[shared > 0])
        filed: list[dict[bytes, list]] = [{} for _ in range(buckets)]
        for doc, place, text, first, last, anchor in documents:
            near = np.minimum(np.searchsorted(kept, anchor), len(kept) - 1)
            at = np.flatnonzero(kept[near] == anchor) if len(kept) else []
            among = (anchor[at] % np.uint64(buckets)).tolist()
            for b, a, start, end in zip(among, anchor[at].tolist(), first[at].tolist(), (last[at] + span - 1).tolist(), strict=True):
                string = text[start:end]
                if (seen := filed[b].get(string)) is None:
                    filed[b][string] = [a, doc, 1, [place + start]]
                else:
                    seen[2] += doc == seen[1]
                    seen[3].append(place + start)
        out = []
        for b, found in enumerate(filed):
            if found:
                anchor, least, own, places = zip(*found.values(), strict=True)
                out.append(
                    (
                        b, row.chunk, b"".join(found), np.array([len(s) for s in found], np.uint8).tobytes(),
                        np.array(anchor, np.uint64).tobytes(), np.array(least, np.int64).tobytes(),
                        np.array(own, np.uint32).tobytes(), np.array([len(p) for p in places], np.uint32).tobytes(),
                        np.array([x for p in places for x in p], np.uint32).tobytes(),
                    )
                )
        return pd.DataFrame(out, columns=[c.split()[0] for c in STRINGS.split(", ")])

    return of


STRINGS = "bucket int, chunk long, text binary, sizes binary, anchors binary, least binary, own binary, counts binary, places binary"
FOUND = "chunk long, places binary, masks binary"


def least_documents(strings: list[bytes], anchors: np.ndarray, least: np.ndarray, span: int) -> np.ndarray:
    """For distinct strings, the smallest document that holds each of their windows: a row per string, a column per window."""
    out = np.repeat(least[:, None], RUN, axis=1)
    order = np.argsort(anchors, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], anchors[order][1:] != anchors[order][:-1], [True]]))
    part: list[int] = []
    size = 0

    def merge() -> None:
        together = [strings[i] for i in part]
        windows = least_by_window(together, least[part], span, SHARD_BYTES if size < 200 * SHARD_BYTES else size // 200)
        lengths = np.array([len(s) + 1 for s in together])
        at = (np.cumsum(lengths) - lengths)[:, None] + np.arange(RUN)
        # Columns past a string's last window are never looked at.
        out[part] = windows[np.minimum(at, len(windows) - 1)]

    for start, end in zip(heads, heads[1:], strict=False):
        if end - start > 1:
            part += order[start:end].tolist()
            size += sum(len(strings[i]) + 1 for i in order[start:end])
            if size >= MERGED_BYTES:
                merge()
                part, size = [], 0
    if part:
        merge()
    return out


def _repeated_windows(span: int) -> Callable:
    """Places and masks of the windows that documents with smaller ids hold as well."""

    def of(bucket: pd.DataFrame) -> pd.DataFrame:
        number: dict[bytes, int] = {}
        rows, anchors, least = [], [], []
        for row in bucket.itertuples():
            at, ids = 0, []
            for size in np.frombuffer(row.sizes, np.uint8).tolist():
                ids.append(number.setdefault(row.text[at : at + size], len(number)))
                at += size
            rows.append(np.array(ids))
            anchors.append(np.frombuffer(row.anchors, np.uint64))
            least.append(np.frombuffer(row.least, np.int64))
        strings, all_ids = list(number), np.concatenate(rows)
        smallest = np.full(len(strings), np.iinfo(np.int64).max)
        np.minimum.at(smallest, all_ids, np.concatenate(least))
        anchor = np.empty(len(strings), np.uint64)
        anchor[all_ids] = np.concatenate(anchors)
        held = least_documents(strings, anchor, smallest, span)
        windows = np.array([len(s) for s in strings]) - span + 1
        full = ((np.uint64(1) << windows.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        out = []
        for row, ids, own_least in zip(bucket.itertuples(), rows, least, strict=True):
            earlier = np.packbits(held[ids] < own_least[:, None], axis=1, bitorder="little").view(np.uint32).ravel() & full[ids]
            own, counts = np.frombuffer(row.own, np.uint32), np.frombuffer(row.counts, np.uint32)
            places = np.frombuffer(row.places, np.uint32)
            nth = np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)
            masks = np.where(nth < np.repeat(own, counts), np.repeat(earlier, counts), np.repeat(full[ids], counts))
            out.append((row.chunk, places[masks > 0].tobytes(), masks[masks > 0].tobytes()))
        return pd.DataFrame(out, columns=["chunk", "places", "masks"])

    return of


def whole_letters(text: np.ndarray, gone: np.ndarray) -> bytes | None:
    """What remains without letters of which a part is gone; None if no cut goes through a letter."""
    within = text & 0xC0 == 0x80
    if not np.any(within[1:] & (gone[1:] != gone[:-1])):
        return None
    letter = np.cumsum(~within) - 1
    return text[np.bincount(letter, gone)[letter] == 0].tobytes()


def _cut_out(span: int) -> Callable:
    """Documents without the bytes that their repeated windows cover."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield documents(row)

    def documents(row) -> pd.DataFrame:
        starts = np.zeros(len(row.text) + RUN, bool)
        for found in row.found if row.found is not None else ():
            places = np.frombuffer(found["places"], np.uint32).astype(np.int64)
            masks = np.frombuffer(found["masks"], np.uint32)
            for i in range(RUN):
                starts[places[masks >> np.uint32(i) & np.uint32(1) > 0] + i] = True
        before = np.concatenate([np.zeros(span, np.int32), np.cumsum(starts[: len(row.text)], dtype=np.int32)])
        covered, out = before[span:] > before[:-span], []
        for doc, at, text in _documents(row):
            gone = covered[at : at + len(text)]
            spans = int(gone[:1].sum()) + np.count_nonzero(gone[1:] & ~gone[:-1])
            digest = int.from_bytes(xxhash.xxh64_digest(text.tobytes(), SEED), "big", signed=True)
            out.append((doc, digest, len(text), int(gone.sum()), spans, text[~gone].tobytes(), whole_letters(text, gone)))
        return pd.DataFrame(out, columns=["doc_id", "text_hash", "n_bytes", "n_removed", "n_spans", "kept", "letters"])

    return of


def remaining_text() -> Column:
    """What remains of a document as text; letters of which only a part remains are left out."""
    return F.coalesce("letters", "kept").cast("string")


def _bucketed(rows: DataFrame, key: str) -> DataFrame:
    """The rows stored in buckets by a key, so that joins on it leave them in place."""
    spark, name = rows.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, key).option("path", new_run_dir(spark, "chunks")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry only; the files stay where they are
    return table


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """(doc_id, text_hash, n_bytes, n_removed, n_spans, kept, letters) of every document.

    text_hash is Spark's xxhash64 of the text, which tells documents with one id apart.
    span: an even number. kept holds the bytes that remain; letters holds those of whole letters, where that is less, and else null.
    """
    if span % 2:
        raise ValueError("the span must be an even number of bytes")
    known = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    chunks = known.mapInPandas(_chunks, "chunk long, ids binary, sizes binary, text binary")
    chunks = _bucketed(chunks, "chunk")
    total = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    hashes = chunks.mapInPandas(_anchor_hashes(span, buckets), "bucket int, chunk long, hashes binary, twice binary")
    shared = hashes.groupBy("bucket").applyInPandas(_shared_anchors, "chunk long, bucket int, shared binary")
    shared = stored(shared, "shared_anchors").groupBy("chunk").agg(F.collect_list(F.struct("bucket", "shared")).alias("shared"))
    strings = chunks.join(shared.hint("shuffle_hash"), "chunk").mapInPandas(_shared_strings(span, buckets), STRINGS)
    found = stored(strings.groupBy("bucket").applyInPandas(_repeated_windows(span), FOUND), "repeats")
    found = found.groupBy("chunk").agg(F.collect_list(F.struct("places", "masks")).alias("found"))
    left = chunks.join(found.hint("shuffle_hash"), "chunk", "left").mapInPandas(
        _cut_out(span), "doc_id long, text_hash long, n_bytes long, n_removed long, n_spans long, kept binary, letters binary"
    )
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

"""Exact top-k inner products with a table of distances to pivots.

For a query q, a candidate c and a pivot p the triangle inequality gives
|q - c| >= | |q - p| - |c - p| |. The largest of these over all pivots is a
lower bound of the distance and so, with both lengths known, an upper bound of
the inner product. Candidates are evaluated in the order of their bounds and
the search stops when the next bound is below the k-th best score.

Candidates are dealt out in blocks, every block meets every block of queries,
and each meeting yields at most k rows per query. Vectors are compared only
with vectors of their own length.

Defined results for odd input: vectors that are null or hold a null, a NaN or
an infinity take no part; equal scores go to the smaller id; a query with fewer
than k candidates gets them all. Scores are exact while they stay under 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwarden.llm.stored import stored

PIVOTS = 16
BLOCK = 4096
#: Candidates that are evaluated first, for a k-th best score to stop at.
FIRST = 128
#: Queries whose bounds are held at a time.
QUERIES = 64


def scaled_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, size, vector) with whole-number components floor(scale * x), without unusable vectors."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("embedding").isNotNull() & ~unusable)
    return usable.select("vec_id", F.size("embedding").alias("size"), scaled.alias("vector"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of (vec_id, size, vector) as one row per size and block."""
    for batch in batches:
        out = []
        for size, rows in batch.groupby("size"):
            for at in range(0, len(rows), BLOCK):
                part = rows.iloc[at : at + BLOCK]
                matrix = np.array(part["vector"].tolist(), float).reshape(len(part), size)
                out.append((size, part["vec_id"].to_numpy(np.int64).tobytes(), matrix.tobytes()))
        yield pd.DataFrame(out, columns=["size", "ids", "matrix"])


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """A few vectors of each size, chosen by a hash of their ids."""
    by_size = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = vectors.withColumn("rank", F.row_number().over(by_size)).where(F.col("rank") <= PIVOTS).collect()
    sizes = {r["size"] for r in chosen}
    return {n: np.array([r["vector"] for r in chosen if r["size"] == n], float).reshape(-1, n) for n in sizes}


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of (vec_id, embedding) that is_query marks, against all others."""
    rows = stored(scaled_vectors(vectors, scale), "vectors")
    pivots = _pivots(rows)
    schema = "size int, ids binary, matrix binary"
    number = F.monotonically_increasing_id().alias("block")
    blocks = -(-max(1, rows.count()) // BLOCK)
    candidates = stored(rows.repartition(blocks).mapInPandas(_blocks, schema).select("*", number), "vector_blocks")
    # Twelve bytes for each block of candidates.
    numbers = F.broadcast(candidates.select("size", "block"))
    queries = rows.where(is_query).repartition(max(1, blocks // 20)).mapInPandas(_blocks, schema)
    queries = queries.select("size", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    everywhere = queries.join(numbers, "size")
    met = candidates.join(everywhere, ["size", "block"])
    best = met.mapInPandas(lambda it: _search(it, pivots, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(batches: Iterator[pd.DataFrame], pivots: dict[int, np.ndarray], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids, asked = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
            matrix = np.frombuffer(row.matrix).reshape(len(ids), row.size)
            queries = np.frombuffer(row.query_matrix).reshape(len(asked), row.size)
            found = best_in_block(ids, matrix, asked, queries, pivots[row.size], k)
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots])


def best_in_block(
    ids: np.ndarray, matrix: np.ndarray, asked: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int
) -> np.ndarray:
    """(query id, candidate id, score) of each query's k best in the block, all that tie with the last included or not."""
    near, far = _distances(queries, pivots), _distances(matrix, pivots)
    lengths, out = (matrix**2).sum(axis=1), []
    for start in range(0, len(asked), QUERIES):
        part = slice(start, start + QUERIES)
        apart = np.zeros((len(asked[part]), len(ids)))
        for q, c in zip(near[:, part], far, strict=True):
            np.maximum(apart, np.abs(q[:, None] - c), out=apart)
        bounds = ((queries[part] ** 2).sum(axis=1)[:, None] + lengths - apart**2) / 2
        # Rounding must never push a bound below the score it bounds.
        bounds += 1 + 1e-9 * np.abs(bounds)
        for query, vector, bound in zip(asked[part], queries[part], bounds, strict=True):
            out.append(_best(query, vector, bound, ids, matrix, k))
    return np.concatenate(out) if out else np.empty((0, 3), np.int64)


def _best(query: int, vector: np.ndarray, bound: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    bound = np.where(ids == query, -np.inf, bound)
    first = np.argpartition(-bound, FIRST)[:FIRST] if len(ids) > FIRST else np.arange(len(ids))
    scores = matrix[first] @ vector
    scores = scores[ids[first] != query]
    if len(scores) >= k and len(ids) > FIRST:
        enough = np.partition(scores, -k)[-k]
        first = np.flatnonzero(bound >= enough)
    else:
        first = np.arange(len(ids))
    first = first[ids[first] != query]
    scores = matrix[first] @ vector
    order = np.lexsort((ids[first], -scores))[:k]
    return np.column_stack([np.full(len(order), query), ids[first][order], scores[order].astype(np.int64)])

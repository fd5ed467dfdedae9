"""Token ids of a corpus in ORC files, in the order of document ids.

ORC keeps the ids run-length encoded in stripes. Every stripe can be read on its
own, so many tasks can share a file. Ranges of document ids in the file's, the
stripes' and the row groups' statistics, and Bloom filters on document ids, let
a search for some documents skip the rest: a filter on `doc_id` is enough.

A small table beside the files says how many ids come before each part, which
gives every document its place in the whole corpus.

Defined results for odd input: a null or empty text has the end id only; null
document ids come first; documents that share an id follow in a fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwarden.llm.bpe import worker_encoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, end it with end_id, and write the ids below folder, which must be new.

    tokenizer: path of its file, which every worker opens. There are as many files as shuffle partitions
    at most; adaptive execution merges small ones.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            encoded = [encoder.encode(text) + end for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(encoded), part, "i4")), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), ids],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    order = F.col("doc_id"), F.xxhash64("text")  # the second for documents that share an id
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(f"{folder}/documents")
    parts = docs.sparkSession.read.schema(SCHEMA).orc(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts.select("part", before.alias("part_start")).coalesce(1).write.orc(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it."""
    parts = spark.read.schema("part int, part_start long").orc(f"{folder}/parts")
    documents = spark.read.schema(SCHEMA).orc(f"{folder}/documents")
    start = F.col("part_start") + F.col("start_in_part")
    return documents.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", "ids")

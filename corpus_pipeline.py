"""Documents to training sequences: filter, deduplicate and pack.

Each stage takes (spark, docs, tables) and returns the documents that it keeps,
with the columns they came with; the last one returns token pieces and their
places in sequences. `run` writes every stage's result to the shared folder and
reads it back for the next.

    spark-submit corpus_pipeline.py s3://bucket/tables
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.llm import language_id, packing, quality_rules, simhash, suffix_dedup
from formwarden.llm.queries import held_out
from formwarden.llm.stored import stored


def keep_running_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters, or with no language clearly ahead."""
    model = language_id.train_language_model(docs.where(~held_out()))
    return language_id.keep_identified(docs, model)


def text_hash() -> Column:
    """Tells the texts of one id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows equal in id and text count as one. Different texts without an id, or with the same id, have no
    order among near copies: all of them stay, and they replace no other document.
    """
    of_id = docs.where("doc_id is not null").groupBy("doc_id")
    texts = of_id.agg(F.min(text_hash()).alias("least"), F.max(text_hash()).alias("most"))
    unclear = stored(texts.where("least != most").select("doc_id"), "shared_ids")
    clear = docs.where("doc_id is not null").join(unclear, "doc_id", "left_anti")
    found = simhash.near_duplicates(clear, shingle_words=3, radius=2)
    copies = found.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; a document may end up empty."""
    left = suffix_dedup.remove_repeats(docs, span=50)
    # Equal rows have equal results. Each row travels as one column, so that no name of its own can clash.
    left = left.select(F.struct("doc_id", "text_hash").alias("key"), suffix_dedup.remaining_text().alias("left"))
    rows = docs.select(F.struct("doc_id", text_hash().alias("text_hash")).alias("key"), F.struct(*docs.columns).alias("row"))
    changed = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    columns = [changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    return rows.join(left.dropDuplicates(["key"]), "key").select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_running_text),
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "pipeline")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()

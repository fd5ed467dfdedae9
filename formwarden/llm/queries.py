"""Each corpus operator applied to a folder of tables."""

from __future__ import annotations

import os

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.llm import bpe, language_id, lexical_search, licenses, line_quality, packing, simhash, suffix_dedup
from formwarden.llm import quality_rules as rules
from formwarden.llm import token_files, vector_search
from formwarden.session import new_run_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Documents that no model learns from: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Length, symbol, stop-word and repetition measures of every document, with a verdict."""
    return rules.quality_rules(_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=3, radius=2)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that are not held out."""
    docs = _table(spark, tables, "documents")
    model = language_id.train_language_model(docs.where(~held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document, with spelling errors allowed for."""
    return licenses.license_summary(licenses.license_matches(_table(spark, tables, "documents")))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return vector_search.top_k(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces, placed in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from the marked documents that are not held out."""
    docs = _table(spark, tables, "documents")
    field = line_quality.train_line_field(docs, _table(spark, tables, "labels").where(~held_out()))
    scored = line_quality.score_documents(docs, field)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents hold."""
    left = suffix_dedup.remove_repeats(_table(spark, tables, "documents"), span=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the corpus's token files."""
    folder = new_run_dir(spark, "token_files")
    token_files.write_tokens(_table(spark, tables, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=2)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda row: zlib.crc32(row.astype("<u4").tobytes()))

    read = token_files.read_tokens(spark, folder)
    return read.select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def benchmark_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.ranked_search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), k=20)

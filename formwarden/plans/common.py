"""Inputs shared by the query functions."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.operators import ingest
from formwarden.sources.landing import parse_submissions
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table


def registry(spark: SparkSession, root: str) -> DataFrame:
    return resolve_registry(read_table(spark, root, "registry"))


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_submissions(read_table(spark, root, "landing", spread=True))


def admitted(spark: SparkSession, root: str) -> DataFrame:
    return ingest.admit(parsed(spark, root), registry(spark, root))


def as_of(df: DataFrame, col: str) -> dt.datetime:
    """Default report time: the first midnight (UTC) after the latest value of col."""
    row = df.agg(F.max(col).alias("m")).first()
    latest = row["m"]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    latest = latest.replace(tzinfo=None)
    return dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())


_session_keys: dict[str, str] = {}


def deid_key(spark: SparkSession, key: str | None = None) -> str:
    """The encryption key: the argument, else the session setting
    `formwarden.deid.key`, else a random key kept for the life of this session."""
    if key:
        return key
    configured = spark.conf.get("formwarden.deid.key", None)
    if configured:
        return configured
    sid = spark.sparkContext.applicationId
    if sid not in _session_keys:
        _session_keys[sid] = secrets.token_hex(16)
    return _session_keys[sid]

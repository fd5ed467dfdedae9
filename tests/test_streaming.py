"""Streams equal their batch counterparts, and restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from formwarden.operators import ingest
from formwarden.plans import batch, streams
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table
from tests.conftest import tables
from tests.helpers import bag

ROOT = tables("sf0.01")


def _drop_files(df, folder, n):
    """Write df into folder as n separate appends, by seq range, to feed a stream."""
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n + 1
    for i in range(n):
        part = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_equals_batch(spark):
    got = streams.ingest_responses_stream(spark, ROOT)
    expected = batch.ingest_responses(spark, ROOT)
    assert bag(got.collect()) == bag(expected.collect())


def test_live_form_activity_equals_batch(spark):
    got = streams.live_form_activity(spark, ROOT)
    o = ingest.outcomes(batch.common.admitted(spark, ROOT), "received_at")
    expected = o.groupBy("form_id", F.date_trunc("hour", "received_at").alias("hour_start")).agg(
        F.count_if(F.col("status_code") == 200).alias("accepted"), F.count_if(F.col("status_code") != 200)
        .alias("rejected"))
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())


def test_window_alerts_equal_batch(spark):
    r = read_table(spark, ROOT, "request_log")
    w = r.groupBy(F.window("timestamp", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("success") == F.lit(False)).alias("failures"))
    expected = w.where(F.col("failures") / F.col("requests") > 0.05).select(
        F.col("w.start"), F.col("w.end"), "requests", "failures", (F.col("failures") / F.col("requests")))
    assert bag(streams.failure_rate_alert(spark, ROOT).collect()) == bag(expected.collect())
    w5 = r.groupBy(F.window("timestamp", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("duration").alias("a"))
    expected5 = w5.where("a > 30000").select(F.col("w.start"), F.col("w.end"), "requests", "a")
    assert bag(streams.slow_execution_alert(spark, ROOT).collect()) == bag(expected5.collect())

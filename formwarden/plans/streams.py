"""Streaming query functions: run the stream over what has landed, return the result.

Each call runs its stream with an availableNow trigger into a fresh folder
under spark.checkpoint.dir (progress included) and returns the sink read
back. Deployments that run continuously use the jobs in formwarden.streaming
with a processing-time trigger and a fixed output folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwarden.operators import ingest
from formwarden.plans.registry_store import write_registry
from formwarden.session import new_run_dir
from formwarden.sources.tables import read_table, table_path
from formwarden.streaming import alerts
from formwarden.streaming.ingest_stream import ingest_stream, live_form_activity_stream
from formwarden.streaming import ingest_stream as ingest_streams
from formwarden.streaming.registration_stream import registration_stream
from formwarden.streaming.runner import file_stream


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as a stream, whether it is stored as one file or as a folder of files."""
    table = read_table(spark, root, name)
    path = table_path(root, name)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return file_stream(spark, root, table.schema, glob=f"{name}.parquet")
    return file_stream(spark, path, table.schema)


def ingest_responses_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landing into both layers; returns the outcomes written by the stream.

    The registry is kept in a versioned store, so each micro-batch pins only
    the version number it read."""
    out = new_run_dir(spark, "ingest_stream")
    store = f"{out}/registry"
    write_registry(read_table(spark, root, "registry"), store, None)
    ingest_stream(spark, _stream_of(spark, root, "landing"), store, out)
    return spark.read.parquet(f"{out}/outcomes").select(*ingest.OUTCOME_COLUMNS)


def live_form_activity(spark: SparkSession, root: str) -> DataFrame:
    """Hourly accepted and rejected counts per form from the landing stream."""
    out = new_run_dir(spark, "live_activity")
    store = f"{out}/registry"
    write_registry(read_table(spark, root, "registry"), store, None)
    live_form_activity_stream(spark, _stream_of(spark, root, "landing"), store, out)
    return ingest_streams.live_form_activity(spark.read.parquet(f"{out}/partials"))


def register_forms_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream registration requests over the registry; returns the outcomes in seq order."""
    out = new_run_dir(spark, "registration_stream")
    registration_stream(spark, _stream_of(spark, root, "registration_requests"),
                        read_table(spark, root, "registry"), out)
    return spark.read.parquet(f"{out}/outcomes").drop("batch_id")


def _partials(spark: SparkSession, root: str, minutes: int, alert) -> DataFrame:
    out = new_run_dir(spark, f"windows_{minutes}m")
    alerts.window_partials_stream(spark, _stream_of(spark, root, "request_log"), minutes, f"{out}/partials",
                                  alert=alert, alerts_out=f"{out}/alerts")
    return spark.read.parquet(f"{out}/partials")


def failure_rate_alert(spark: SparkSession, root: str, max_rate: float = 0.05) -> DataFrame:
    """15-minute windows in which more than 5% of requests failed, over the whole log.

    The stream also appends alert rows to its alert table as windows close."""
    rule = lambda p: alerts.failure_rate_alert(p, max_rate)
    return rule(_partials(spark, root, 15, rule))


def slow_execution_alert(spark: SparkSession, root: str, max_mean_ms: float = 30_000.0) -> DataFrame:
    """5-minute windows whose mean request duration exceeds 30,000 ms, over the whole log.

    The stream also appends alert rows to its alert table as windows close."""
    rule = lambda p: alerts.slow_execution_alert(p, max_mean_ms)
    return rule(_partials(spark, root, 5, rule))

"""Continuous form registration from the intake request stream.

Each micro-batch first records which registry version it starts from, and
takes its outcomes from that version, also when it is replayed. New forms are
then added to the latest version, whoever wrote it, unless it has them already:
nothing is lost to other writers, and nothing is added twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.operators import registry_ops
from formwarden.plans.registry_store import latest_version, read_registry, write_registry
from formwarden.sources.registry import resolve_registry
from formwarden.streaming.runner import run, write_batch


def _start_version(spark: SparkSession, path: str, batch_id: int, latest: int) -> int:
    """The version recorded for this batch; the latest one is recorded on its first run."""
    try:
        known = spark.read.parquet(path).where(F.col("batch_id") == batch_id).first()
    except AnalysisException:  # no batch yet
        known = None
    if known is None:
        write_batch(spark.range(1).select(F.lit(latest).alias("version")), path, batch_id)
        return latest
    return known["version"]


def registration_stream(spark: SparkSession, requests: DataFrame, initial_registry: DataFrame, out: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Stream registration requests; registry versions go to out/registry, outcomes to out/outcomes."""
    store = f"{out}/registry"
    if latest_version(spark, store) is None:
        write_registry(initial_registry, store, None)

    def handle(batch: DataFrame, batch_id: int):
        latest = latest_version(spark, store)
        base = read_registry(spark, store, _start_version(spark, f"{out}/registry_starts", batch_id, latest))
        outcomes, first = registry_ops.register_forms(batch, resolve_registry(base))
        current = read_registry(spark, store, latest)
        unseen = first.join(current.select("form_id"), "form_id", "left_anti")
        if not unseen.isEmpty():
            # Places count from the registry that the stream began with, as if all requests came in one batch.
            added = registry_ops.new_registry_entries(unseen, read_registry(spark, store, 0))
            write_registry(current.unionByName(added), store, latest)
        write_batch(outcomes.drop("received_at", "body"), f"{out}/outcomes", batch_id)

    return run(requests, handle, f"{out}/_progress", available_now, processing_time)

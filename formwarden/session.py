"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results:
# - UTC session zone: stored times are UTC and text times are written in UTC.
# - duplicate JSON keys resolve last-wins, as the posting clients expect.
# - map keys built from JSON objects resolve last-wins too.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


# Folders are listed in up to this many tasks per core. By default each folder gets a task of its own, which
# takes far longer to start than to run, and a layer has a folder for every table and batch.
LISTING_TASKS_PER_CORE = 4
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to the session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that must cut lineage or keep progress write below it. The setting is
    read from the session. Only a single-machine (local) session without the
    setting falls back to a scratch folder; anywhere else the job fails.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a scratch folder of its own.
        path = tempfile.mkdtemp(prefix="formwarden-")
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running stateful jobs"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/formwarden/{label}/{uuid.uuid4().hex}"

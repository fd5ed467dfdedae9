"""Versioned registry storage.

Each change writes a complete new version below `<root>/version=<n>`; a
version that was read is never overwritten, and a second writer racing for
the same version number fails instead of replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwarden.session import configure


def _versions(spark: SparkSession, root: str, complete: bool) -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*" + "/_SUCCESS" * complete)
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() if complete else f.getPath() for f in files]
    return [int(folder.getName().split("=")[1]) for folder in folders]


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The greatest version that was written completely, also if it has no rows; None before the first."""
    return max(_versions(spark, root, complete=True), default=None)


def next_version_path(spark: SparkSession, root: str) -> str:
    """Where the next version of a table below root belongs, after all others, interrupted ones included."""
    return f"{root}/version={1 + max(_versions(spark, root, complete=False), default=-1)}"


def open_registry(spark: SparkSession, root: str, initial: DataFrame) -> tuple[DataFrame, int]:
    """The latest registry below root and its version; the initial one is stored first where there is none."""
    version = latest_version(spark, root)
    if version is None:
        version = write_registry(initial, root, None)
    return read_registry(spark, root, version), version


def read_registry(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The registry at a version (default: the latest). Fails when none exists."""
    configure(spark)
    v = latest_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no registry version under {root}")
    return spark.read.parquet(f"{root}/version={v}")


def write_registry(registry: DataFrame, root: str, read_version: int | None) -> int:
    """Write the next version after read_version and return its number."""
    nxt = 0 if read_version is None else read_version + 1
    registry.select("seq", "form_id", "form_name", "target_table", "status", "fields").write.mode(
        "errorifexists"
    ).parquet(f"{root}/version={nxt}")
    return nxt

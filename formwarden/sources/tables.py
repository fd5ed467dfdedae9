"""Locating the input tables of a deployment.

A deployment keeps one Parquet dataset per table below a root folder, named
`<root>/<table>.parquet`. Readers take the root as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwarden.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def replace_partitions(df: DataFrame, path: str, partitions) -> None:
    """Write df, replacing exactly those partitions of the table at path that it has rows for.

    Replaced folders are moved one after the other once all tasks are done. A new table has none to replace, so
    its folders, one for every form at first, are written to their place at once."""
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).exists(folder):
        df.write.partitionBy(*partitions).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        add_partitions(df, path, partitions)


def add_partitions(df: DataFrame, path: str, partitions) -> None:
    """Write df to partitions that the table at path does not have yet, without moving them one by one."""
    df.write.partitionBy(*partitions).mode("append").parquet(path)


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table; a missing table fails the job.

    spread: for tables whose rows are expensive to process (request bodies),
    deal the rows over all cores, however few row groups the files have.
    """
    configure(spark)
    df = spark.read.parquet(table_path(root, name))
    return deal_out(df) if spread else df


def deal_out(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores, for scans of few files.

    A scan is split by bytes, but a row group is read as a whole: a large file may fill a single partition
    and leave the others empty."""
    return df.repartition(max(df.rdd.getNumPartitions(), 4 * df.sparkSession.sparkContext.defaultParallelism))

"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formwarden.session import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back.

    Later steps then neither repeat the work nor depend on executors that held
    it, and the plan starts afresh from a table.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

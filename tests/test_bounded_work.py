"""Later runs and micro-batches read only what is new or still open, and store nothing twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from formwarden.operators.ordering import exact_percentile
from formwarden.plans import batch
from formwarden.plans.common import registry
from formwarden.sources import stored_layer
from formwarden.sources.tables import deal_out, read_table, replace_partitions
from tests.conftest import tables
from tests.helpers import bag

REQUESTS = "timestamp timestamp, success boolean, duration double"


def test_percentile_of_one_value_a_million_times(spark):
    rows = spark.range(1_000_010).selectExpr("'f' as k", "if(id < 1000000, 7, id) as v").unionByName(
        spark.range(5).selectExpr("'g' as k", "id as v"))
    for share in (0.5, 0.95, 0.9999955):
        found = exact_percentile(rows, "k", "v", share).collect()
        expected = rows.groupBy("k").agg(F.percentile("v", share)).collect()
        assert bag(found) == bag(expected)


@pytest.mark.parametrize("query", [batch.curated_layer_rows, batch.department_scope, batch.audit_sample, batch.linked_records])
def test_answers_of_a_body_are_read_once(spark, query):
    plan = query(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Spark repeats an expression wherever its value is used, unless the value comes out of a step of its own.
    assert plan.count("$.answers, ArrayType(StructType(StructField(question_id,StringType") == 1


def test_large_row_groups_are_dealt_over_all_cores(spark, scratch_dir):
    spark.range(100_000).coalesce(1).write.parquet(scratch_dir + "/one")
    rows = deal_out(spark.read.parquet(scratch_dir + "/one"))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) < 2 * 100_000 / spark.sparkContext.defaultParallelism


def test_bodies_in_one_large_row_group_are_read_for_all_cores(spark, scratch_dir):
    spark.range(100_000).coalesce(1).write.parquet(scratch_dir + "/landing.parquet")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")  # many splits by bytes, all but one of them without a row
    try:
        rows = read_table(spark, scratch_dir, "landing", spread=True)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(size, before)
    assert sum(sizes) == 100_000 and max(sizes) < 2 * 100_000 / spark.sparkContext.defaultParallelism


def _tasks_of(spark, action):
    """How many tasks Spark runs for an action."""
    context, group = spark.sparkContext, f"tasks of {id(action)}"
    context.setJobGroup(group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds}
    return sum(status.getStageInfo(stage).numTasks for stage in stages)


def test_layers_of_many_tables_are_listed_in_few_tasks(spark, scratch_dir):
    rows = spark.range(300).selectExpr("id as seq", "concat('t', id) as target_table", "'first' as batch_id").coalesce(1)
    replace_partitions(rows, f"{scratch_dir}/raw", ["target_table", "batch_id"])
    assert 0 < _tasks_of(spark, lambda: stored_layer.read_layer(spark, f"{scratch_dir}/raw")) < 300


def test_only_written_partitions_are_replaced(spark, scratch_dir):
    def write(batch, first, last):
        rows = spark.range(first, last).selectExpr("id as seq", "id % 3 as target_table", f"'{batch}' as batch_id")
        replace_partitions(rows, f"{scratch_dir}/raw", ["target_table", "batch_id"])
        return sorted(r["seq"] for r in stored_layer.read_layer(spark, f"{scratch_dir}/raw").select("seq").collect())

    assert write("a", 0, 6) == [0, 1, 2, 3, 4, 5]
    assert write("b", 6, 9) == [0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert write("a", 0, 3) == [0, 1, 2, 6, 7, 8]

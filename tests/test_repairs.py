"""Bodies with odd JSON, wide reports with clashing names, folder tables as streams, and interrupted jobs."""

import json

import pytest
from pyspark.sql import functions as F

from formwarden.functions import deid
from formwarden.operators import drift, reports
from formwarden.plans import batch, streams
from formwarden.plans.common import registry
from formwarden.session import configure
from formwarden.sources.landing import parse_submissions
from formwarden.sources.layer_store import stored_items
from formwarden.sources.registry import resolve_registry
from tests.conftest import tables


def landed(spark, *bodies):
    rows = spark.createDataFrame(list(enumerate(bodies)), "seq bigint, body string")
    return rows.withColumn("received_at", F.lit("2026-09-01").cast("timestamp"))


def test_text_after_the_value_is_no_json(spark):
    body = '{"form_id":"f","response_id":"r","respondent_email":"a@b.example","answers":[]}'
    rows = parse_submissions(landed(spark, body, body + " trailing", body + ",{}", body + "]", f" {body} ")).orderBy("seq")
    assert [r["error"] for r in rows.collect()] == [None, "invalid_json", "invalid_json", "invalid_json", None]


def test_last_value_of_a_repeated_key_counts_once(spark):
    configure(spark)
    row = parse_submissions(landed(spark, '{"form_id":"f","raw_response":{"q1":"a","q2":"b","q1":"c"}}')).first()
    assert sorted((a["question_id"], a["answer"]) for a in row["answers"]) == [("q1", "c"), ("q2", "b")]


def test_long_integers_never_pass_in_clear(spark):
    values = spark.createDataFrame([("12345678901234567890123",), ("9" * 60,), ("34",)], "v string")
    got = [r[0] for r in values.select(deid.generalize_age(F.col("v"))).collect()]
    assert got == ["12345678901234567890120-12345678901234567890129", deid.GENERALIZED, "30-39"]


def test_wide_columns_differ_in_more_than_case():
    assert reports.distinct_names(["Age", "age", "form_id", "age_2"], ["form_id"]) == ["Age", "age_2", "form_id_2", "age_2_2"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_report_can_be_written(spark, scratch_dir, folder):
    batch.responses_wide(spark, tables(folder)).write.parquet(f"{scratch_dir}/wide")


def test_no_retention_means_that_everything_expires(spark):
    swept = batch.retention_sweep(spark, tables("sf0.001"), months=0)
    assert swept.where("expired").count() > 0


def test_streams_read_a_table_stored_as_a_folder(spark, scratch_dir):
    for name in ("request_log", "registry"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    one, many = (streams.failure_rate_alert(spark, root).collect() for root in (tables("sf0.001"), scratch_dir))
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_text_after_a_closing_item_is_no_json(spark):
    body = '{"form_id":"f","answers":[]}'
    rows = parse_submissions(landed(spark, f'{body},"end"] junk', f"{body}, 5", f'{body},"end"', "5", "null")).orderBy("seq")
    assert [r["error"] for r in rows.collect()] == ["invalid_json"] * 3 + ["not_object"] * 2


def test_numbers_stay_as_written(spark):
    numbers = ["3.50", "1e3", "-2.10", "0", "-0", "7", "12345678901234567890123", "1.0E+2"]
    values = ",".join(f'"n{i}": {n}' for i, n in enumerate(numbers))
    text = '"say \\"1.50\\", 2.0": "4.50, \\\\", "list": [1.50, "2.0"], "none": null, "yes": true'
    body = f'{{"form_id": "f", "raw_response": {{"responder": 2.50, "responseId": 1.10, {values}, {text}}}}}'
    long = body.replace("4.50", "4.50 " * 200_000)
    for row in parse_submissions(landed(spark, body, long)).orderBy("seq").collect():
        answers = [a["answer"] for a in row["answers"]]
        assert answers[: len(numbers)] == numbers
        assert answers[len(numbers)].startswith("4.50") and answers[len(numbers)].endswith(", \\")
        assert answers[len(numbers) + 2 :] == ["", "True"]
        assert (row["respondent_email"], row["response_id"]) == ("2.50", "1.10")


def test_stored_lists_end_where_they_end(spark):
    rows = spark.createDataFrame([('[{"field_name":"a","value":"1"}]',), ('[{"field_name":"a","value":"1"}] more',)], "f string")
    assert [r[0] for r in rows.select(stored_items(F.col("f")).isNull()).collect()] == [False, True]


def test_drift_of_a_large_form_and_of_rules_without_an_id(spark):
    n = 5000
    rule = "named_struct('question_id', {}, 'field_name', {}) "
    rules = f"transform(sequence(1, {n}), i -> {rule.format('string(i)', 'string(i)')})"
    fields = f"concat({rules}, array({rule.format('string(null)', repr('no id'))}))"
    registry_rows = spark.range(1).selectExpr(
        "id as seq", "'f' as form_id", "'F' as form_name", "'t' as target_table", "'active' as status", f"{fields} as fields")
    questions = json.dumps({"value": [{"id": str(i), "title": str(i) if i % 1000 else "new"} for i in range(2, n + 2)]})
    listing = spark.createDataFrame([("f", 200, questions)], "form_id string, fetch_status int, body string")
    found = drift.schema_drift_check(resolve_registry(registry_rows), listing).orderBy("position").collect()
    assert [(r["change_type"], r["question_id"]) for r in found] == [
        ("added", str(n + 1)), ("removed", "1"), ("removed", None), *[("renamed", str(i)) for i in range(1000, n + 1, 1000)]]

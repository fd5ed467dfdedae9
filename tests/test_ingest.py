"""Ingest operators against the plain-Python model, on whole test tables."""

import pytest
from pyspark.sql import functions as F

from formwarden.operators import ingest
from formwarden.plans import batch
from formwarden.sources.landing import parse_submissions
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table
from tests import model
from tests.conftest import tables
from tests.helpers import bag


def model_results(spark, sf):
    root = tables(sf)
    landing = [r.asDict() for r in read_table(spark, root, "landing").collect()]
    for r in landing:
        if r["received_at"] is not None and r["received_at"].tzinfo is not None:
            r["received_at"] = r["received_at"].replace(tzinfo=None)
    reg = model.resolve([r.asDict(recursive=True) for r in read_table(spark, root, "registry").collect()])
    return model.ingest(landing, reg)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    sf = request.param
    root = tables(sf)
    admitted = ingest.admit(parse_submissions(read_table(spark, root, "landing")),
                            resolve_registry(read_table(spark, root, "registry")))
    return admitted, model_results(spark, sf)


def test_outcomes_match_model(case):
    admitted, expected = case
    got = ingest.outcomes(admitted).collect()
    assert len(got) == len(expected)
    assert bag(got) == bag(v[0] for v in expected.values())


def test_every_outcome_occurs(case):
    admitted, _ = case
    codes = {r[0] for r in ingest.outcomes(admitted).select("status_code").distinct().collect()}
    assert {200, 400, 403, 404} <= codes


def test_raw_rows_match_model(case):
    admitted, expected = case
    got = ingest.raw_layer_rows(admitted).collect()
    assert bag(got) == bag(v[1] for v in expected.values() if v[1] is not None)


def test_curated_rows_match_model(case):
    admitted, expected = case
    got = ingest.curated_layer_rows(admitted).collect()
    assert bag(got) == bag(v[2] for v in expected.values() if v[2] is not None)


def test_accepted_equals_raw_and_no_unregistered_in_curated(case):
    admitted, _ = case
    ok = ingest.accepted(admitted).count()
    assert ingest.raw_layer_rows(admitted).count() == ok
    cur = ingest.curated_layer_rows(admitted).select("form_id", F.inline("fields"))
    reg = admitted.select("form_id", F.explode(F.map_keys("rules")).alias("question_id")).distinct()
    assert cur.join(reg, ["form_id", "question_id"], "left_anti").count() == 0


def test_deidentified_answers_agree_with_curated(case):
    admitted, expected = case
    d = ingest.deidentified_answers(admitted).where("registered").select("seq", "pos", "deid_value")
    cur = {(r[0], f[0]): f[3] for v in expected.values() if v[2] for r in [v[2]] for f in r[6]}
    got = {(r[0], r[1]): r[2] for r in d.collect()}
    for k, v in cur.items():
        assert got[k] == v


def test_submission_parse_examples(spark):
    # Made-up bodies for the test: a pass-through body with metadata keys,
    # a null and a number, and a body with both shapes.
    rows = [
        (1, '{"form_id":"f","raw_response":{"responder":"a@example.com","@x":"1","q2":null,"q1":7,"ok":true}}'),
        (2, '{"form_id":"f","answers":[{"question_id":"q1","question":"Q","answer":"x"}],'
            '"raw_response":{"q9":"ignored"}}'),
        (3, '{"form_id":"a","form_id":"b","answers":[]}'),
        (4, '[1,2]'),
    ]
    df = spark.createDataFrame(rows, "seq bigint, body string").withColumn(
        "received_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    p = {r["seq"]: r for r in parse_submissions(df).collect()}
    assert [tuple(a) for a in p[1]["answers"]] == [("q2", "q2", ""), ("q1", "q1", "7"), ("ok", "ok", "True")]
    assert p[1]["respondent_email"] == "a@example.com"
    assert [a["question_id"] for a in p[2]["answers"]] == ["q1"]
    assert p[3]["form_id"] == "b"
    assert p[4]["error"] == "not_object"


def test_dead_letter_replay_clears_failures_of_activated_forms(spark):
    root = tables("sf0.01")
    rows = batch.dead_letter_replay(spark, root).collect()
    outcomes = batch.ingest_responses(spark, root)
    assert len(rows) == outcomes.where("status_code <> 200").count()
    assert all(r["previous_status_code"] != 200 for r in rows)
    # Bodies that are not JSON stay rejected; some 403s of activated forms now pass.
    assert all(r["status_code"] == 400 for r in rows if r["message"] == "Invalid JSON in request body")
    cleared = [r for r in rows if r["previous_status_code"] == 403 and r["status_code"] == 200]
    assert cleared


def test_safe_policy_curated_rows(case):
    admitted, _ = case
    compat = {r["seq"]: r for r in ingest.curated_layer_rows(admitted).collect()}
    safe = {r["seq"]: r for r in ingest.curated_layer_rows(admitted, policy="safe").collect()}
    assert compat.keys() == safe.keys()
    import hashlib
    for seq, r in safe.items():
        assert r["respondent_email"] == hashlib.sha256(compat[seq]["respondent_email"].encode()).hexdigest()
        assert [f["pos"] for f in r["fields"]] == [f["pos"] for f in compat[seq]["fields"]]
    leaks = ingest.deidentified_answers(admitted, policy="safe").where(
        "registered and raw_value = deid_value and raw_value <> ''")
    rules = admitted.select("form_id", F.explode("rules").alias("q", "r")).where("r.contains_phi")
    phi_leaks = leaks.join(rules.select("form_id", F.col("q").alias("question_id")), ["form_id", "question_id"])
    assert phi_leaks.count() == 0

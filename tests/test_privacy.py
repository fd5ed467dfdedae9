"""Encryption, configurable generalisation, masking, sensitivity rules and PHI suggestions."""

import pytest
from pyspark.sql import functions as F

from formwarden.operators import prescreen, privacy
from formwarden.plans import batch, common
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table
from tests.conftest import tables
from tests.test_registry import f, registry

KEY = "0123456789abcdef0123456789abcdef"  # made up for the test


def test_encrypt_round_trip_and_wrong_key(spark):
    enc = batch.deid_encrypt(spark, tables("sf0.01"), key=KEY)
    rows = enc.collect()
    assert rows, "the test data has fields whose rule asks for encryption"
    raw = {(r["seq"], r["pos"]): r["raw_value"] for r in batch.deidentified_answers(spark, tables("sf0.01")).collect()}
    for r in rows:
        assert r["recovered"] == raw[(r["seq"], r["pos"])]
        assert KEY not in r["encrypted"]
    wrong = enc.select(privacy.decrypt(F.col("encrypted"), "fedcba9876543210fedcba9876543210").alias("x"))
    assert wrong.where(F.col("x").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        privacy.deid_encrypt(common.admitted(spark, tables("sf0.01")), "short")


def test_reidentify_requested_pairs(spark):
    root = tables("sf0.01")
    enc = batch.deid_encrypt(spark, root, key=KEY).collect()
    s, name = enc[0]["seq"], enc[0]["field_name"]
    out = {(r["seq"], r["field_name"]): r["value"] for r in
           batch.reidentify(spark, root, key=KEY, pairs=[(s, name), (s, name), (-1, "nothing")]).collect()}
    assert out[(s, name)] == enc[0]["recovered"] and out[(-1, "nothing")] is None and len(out) == 2


@pytest.mark.parametrize("value,ftype,gran,expected", [
    ("2024-05-17", "date", "year", "2024"), ("2024-05-17", "date", "month", "2024-05"),
    ("2024-05-17", "date", "quarter", "2024-Q2"), ("2024-12", "date", "quarter", "2024-Q4"),
    ("17/05/2024", "date", "year", "[GENERALIZED]"), ("34", "age", "decade", "30-39"),
    (" 37 ", "age", "range_5", "35-39"), ("-5", "age", "range_5", "-5--1"), ("x", "age", "decade", "[GENERALIZED]"),
    ("k1a 2b3", "postal", "prefix_3", "K1A"), ("K1A 2B3", "postal", "prefix_4", "K1A2"),
    ("K1A", "postal", "decade", "[GENERALIZED]"), ("2024-05-17", "DATE", "year", "[GENERALIZED]"),
])
def test_generalize_level(spark, value, ftype, gran, expected):
    df = spark.createDataFrame([(value, ftype, gran)], "v string, t string, g string")
    assert df.select(privacy.generalize_level(F.col("v"), F.col("t"), F.col("g"))).first()[0] == expected


def test_mask_and_remove(spark):
    root = tables("sf0.01")
    rows = batch.deid_mask_remove(spark, root).collect()
    raw = {(r["seq"], r["pos"]): r["raw_value"] for r in batch.deidentified_answers(spark, root).collect()}
    assert rows
    for r in rows:
        if r["removed"]:
            assert r["value"] is None
        else:
            assert r["value"] == "*" * len(raw[(r["seq"], r["pos"])])
    fixed = batch.deid_mask_remove(spark, root, mask_text="[MASKED]").where("not removed")
    assert {r[0] for r in fixed.select("value").distinct().collect()} <= {"[MASKED]"}


def test_sensitivity_rules(spark):
    reg = resolve_registry(registry(spark, [(1, "a", "A", "a", "active", [
        ("q1", "name", None, "redact", None, None, "direct_identifier", None),
        ("q2", "dob", None, None, "date", None, "quasi_identifier", None),
        ("q3", "zip", None, None, "postal", None, "quasi_identifier", "prefix_4"),
        ("q4", "note", None, None, None, None, "quasi_identifier", None),
        ("q5", "rating", None, None, None, None, "non_sensitive", None),
        ("q6", "x", None, None, None, None, "weird", None),
        ("q7", "y", None, None, None, None, None, None),
    ])]))
    got = {r["question_id"]: (r["contains_phi"], r["deid_method"], r["granularity"], r["conflicts"])
           for r in privacy.sensitivity_rules(reg).collect()}
    assert got == {
        "q1": (True, "hash", None, True), "q2": (True, "generalize", "month", False),
        "q3": (True, "generalize", "prefix_4", False), "q4": (True, "redact", None, False),
        "q5": (False, "none", None, False), "q6": (None, None, None, False),
    }
    linked = {r["question_id"]: r["deid_method"] for r in privacy.sensitivity_rules(reg, link_records=False).collect()}
    assert linked["q1"] == "redact"


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_prescreen_held_out_accuracy(spark, sf):
    root = tables(sf)
    raw = read_table(spark, root, "registry")
    resolved = resolve_registry(raw)
    rows = prescreen.training_rows(raw, resolved).withColumn(
        "bucket", F.pmod(F.xxhash64("form_id"), F.lit(10)))
    train, held = rows.where("bucket < 8"), rows.where("bucket >= 8")
    weights, prior = prescreen.train(train)
    scored = prescreen.score(held.withColumnRenamed("text", "question"), weights, prior, ["form_id", "question_id"])
    total = scored.count()
    correct = scored.where(F.col("suggested_phi") == F.col("label")).count()
    assert total > 0 and correct / total >= 0.8

"""Reports and audits: consistency between queries, approximations within their bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formwarden.operators import ingest, reports
from formwarden.plans import batch, common
from formwarden.sources import layer_store
from formwarden.sources.tables import read_table
from tests.conftest import tables

ROOT = tables("sf0.01")


def test_form_overview_agrees_with_other_queries(spark):
    ov = {r["form_id"]: r for r in batch.form_overview(spark, ROOT).collect()}
    q = {r[0]: r[1] for r in batch.field_quarantine(spark, ROOT).groupBy("form_id").agg(F.sum("answers")).collect()}
    out = batch.ingest_outcome_summary(spark, ROOT).groupBy("form_id").agg(
        F.sum(F.when(F.col("status_code") == 200, F.col("requests"))).alias("ok"),
        F.sum(F.when(F.col("status_code") != 200, F.col("requests"))).alias("bad")).collect()
    for r in out:
        if r["form_id"] in ov:
            assert ov[r["form_id"]]["accepted"] == (r["ok"] or 0)
            assert ov[r["form_id"]]["rejected"] == (r["bad"] or 0)
    for fid, n in q.items():
        assert ov[fid]["quarantined"] == n
    drift = batch.schema_drift_check(spark, ROOT).groupBy("form_id").count().collect()
    for r in drift:
        assert ov[r["form_id"]]["drift_changes"] == r["count"]


def test_answer_distribution_shares(spark):
    d = batch.answer_distribution(spark, ROOT)
    sums = d.groupBy("form_id", "field_name").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    fields = ingest.curated_layer_rows(common.admitted(spark, ROOT)).select(F.explode_outer("fields")).where(
        F.col("col").isNotNull()).count()
    assert d.agg(F.sum("answers")).first()[0] == fields


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_respondents_within_bound(spark, sf):
    exact = {r["form_id"]: r["respondents"] for r in batch.response_counts(spark, tables(sf)).collect()}
    for r in batch.distinct_respondents_approx(spark, tables(sf)).collect():
        true = exact[r["form_id"]]
        err = abs(r["respondents_approx"] - true)
        assert err <= (2 if true < 40 else 0.05 * true)


def test_latency_approx_rank_within_one_percent(spark):
    root = tables("sf0.1")
    rows = read_table(spark, root, "request_log").where(F.col("name") == "process-response").select(
        F.coalesce(F.col("custom_dimensions")["form_id"], F.lit("")).alias("form_id"), "duration").collect()
    by_form = {}
    for r in rows:
        by_form.setdefault(r["form_id"], []).append(r["duration"])
    for r in batch.latency_by_form_approx(spark, root).collect():
        ds = sorted(by_form[r["form_id"]])
        n = len(ds)
        assert r["request_count"] == n
        assert abs(r["avg_duration"] - sum(ds) / n) <= 1e-9 * max(1.0, abs(r["avg_duration"]))
        assert r["p95_duration"] in ds
        ranks = [i for i, v in enumerate(ds) if v == r["p95_duration"]]
        assert min(abs(i - 0.95 * n) for i in ranks) <= 0.01 * n + 1


def test_retention_split_is_whole(spark):
    layer = read_table(spark, ROOT, "raw_layer")
    swept = layer_store.retention_sweep(layer, dt.datetime(2026, 12, 1), 8)
    assert swept.count() == layer.count()
    assert swept.where("expired").count() > 0 and swept.where("not expired").count() > 0
    # Month arithmetic clamps to the month's end: 2026-05-31 minus 3 months is 2026-02-28.
    one = spark.createDataFrame([("2026-02-28T00:00:00Z",), ("2026-02-27T23:59:59Z",)], "ingested_at string")
    for c in layer_store.LEGACY_COLUMNS:
        if c != "ingested_at":
            one = one.withColumn(c, F.lit("x"))
    got = {r["ingested_at"]: r["expired"] for r in layer_store.retention_sweep(one, dt.datetime(2026, 5, 31), 3)
           .collect()}
    assert got == {"2026-02-28T00:00:00Z": False, "2026-02-27T23:59:59Z": True}


def test_layer_schema_merge_keeps_every_row(spark):
    merged = batch.layer_schema_merge(spark, ROOT)
    legacy = read_table(spark, ROOT, "raw_layer").count()
    current = batch.raw_layer_rows(spark, ROOT).count()
    assert merged.count() == legacy + current
    assert merged.where(F.col("seq").isNull()).count() == legacy


def test_curated_rebuild_only_phi_forms_and_registered_fields(spark):
    rebuilt = batch.curated_rebuild(spark, ROOT)
    resolved = common.registry(spark, ROOT)
    phi_forms = {r[0] for r in resolved.where("has_phi").select("form_id").collect()}
    assert {r[0] for r in rebuilt.select("form_id").distinct().collect()} <= phi_forms
    names = resolved.select("form_id", F.explode("fields").alias("f")).select("form_id", "f.field_name")
    got = rebuilt.select("form_id", F.explode("fields").alias("f")).select("form_id", "f.field_name")
    assert got.join(names, ["form_id", "field_name"], "left_anti").count() == 0


def test_response_trend_grains(spark):
    layer = read_table(spark, ROOT, "raw_layer")
    for grain in ("day", "week", "month"):
        t = reports.response_trend(layer, grain)
        assert t.agg(F.sum("responses")).first()[0] == layer.count()
    weeks = reports.response_trend(layer, "week").select(F.dayofweek("period_start").alias("d")).distinct()
    assert [r[0] for r in weeks.collect()] == [2]


def test_audit_sample_is_repeatable_and_minimal(spark):
    a = [tuple(r) for r in batch.audit_sample(spark, ROOT).collect()]
    b = [tuple(r) for r in batch.audit_sample(spark, ROOT).collect()]
    assert a == b and len(a) == 20
    keys = [r[3] for r in a]
    assert keys == sorted(keys)


def test_exact_percentile_matches_builtin_on_skewed_groups(spark):
    from formwarden.operators.ordering import exact_percentile

    # Made-up values: one group holds most rows, others are tiny, one has ties.
    rows = [("hot", float(i % 997) + i / 10000.0) for i in range(20000)] + [("one", 5.0)] + \
           [("two", 1.0), ("two", 3.0)] + [("ties", 2.0)] * 7 + [("ties", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r["k"]: r["p"] for r in exact_percentile(df, "k", "v", 0.95, "p").collect()}
    want = {r["k"]: r["p"] for r in df.groupBy("k").agg(F.percentile("v", 0.95).alias("p")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9

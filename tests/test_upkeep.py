"""Releases, erasures and registry refreshes against plain versions of the same rules."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formwarden.operators import drift
from formwarden.plans import batch, common
from tests.conftest import tables
from tests.helpers import bag


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_released_values_single_out_nobody(spark, sf, scratch_dir):
    root, k = tables(sf), 5
    rules = {r["form_id"]: {f["question_id"]: f for f in r["fields"]} for r in common.registry(spark, root).collect()}
    ids = {r["seq"]: r["response_id"] for r in batch.submission_parse(spark, root).select("seq", "response_id").collect()}
    leaks = {(r["seq"], r["pos"]) for r in batch.curated_leak_audit(spark, root).collect()}
    curated = batch.curated_layer_rows(spark, root).collect()

    def generalised(form, field):
        rule = rules[form][field["question_id"]]
        return bool(rule["contains_phi"]) and rule["deid_method"] == "generalize"

    rows, groups = {}, defaultdict(set)
    for r in curated:
        fields = [dict(f.asDict(), value="[REDACTED]" if (r["seq"], f["pos"]) in leaks else f["value"]) for f in r["fields"]]
        profile = frozenset((f["question_id"], f["value"]) for f in fields if generalised(r["form_id"], f))
        own = ids[r["seq"]]
        groups[r["form_id"], profile].add(own if own and not own.startswith("raw-") else r["seq"])
        rows[r["seq"]] = r["form_id"], fields, profile
    expected = {}
    for seq, (form, fields, profile) in rows.items():
        withheld = bool(profile) and len(groups[form, profile]) < k
        values = [dict(f, value="[GENERALIZED]") if withheld and generalised(form, f) else f for f in fields]
        expected[seq] = form, values, withheld

    released = batch.curated_release(spark, root, k, scratch_dir)
    found = {r["seq"]: (r["form_id"], [f.asDict() for f in r["fields"]], r["withheld"]) for r in released.collect()}
    assert found == expected and len(found) == len(curated)
    assert {withheld for _, _, withheld in found.values()} == {True, False}
    stored = spark.read.parquet(f"{scratch_dir}/version=0")
    assert stored.columns == ["form_id", "fields", "withheld"]
    assert bag(stored.collect()) == bag(released.drop("seq").collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refreshed_registry_follows_the_live_questions(spark, sf, scratch_dir):
    root = tables(sf)
    listings = {r["form_id"]: r for r in spark.read.parquet(f"{root}/form_listings.parquet").collect()}
    expected = []
    for form in common.registry(spark, root).collect():
        listing, live = listings.get(form["form_id"]), {}
        fetched = listing is not None and listing["fetch_status"] in (200, 404)
        if fetched and listing["fetch_status"] == 200:
            for q in json.loads(listing["body"] or "{}").get("value") or []:
                if q and q.get("id") is not None:
                    live[q["id"]] = q.get("title") or ""
        rules = [
            (f["question_id"], f["field_name"], live.get(f["question_id"]) or f["question_text"], f["contains_phi"],
             f["deid_method"], f["field_type"], fetched and f["question_id"] not in live)
            for f in form["fields"]
        ]
        known = {f["question_id"] for f in form["fields"]}
        rules += [(q, title or q, title, True, "redact", None, False) for q, title in live.items() if q not in known]
        expected += [(form["form_id"], i, *rule) for i, rule in enumerate(rules)]
    found = batch.registry_refresh(spark, root, scratch_dir).collect()
    assert bag(found) == bag(expected)
    assert {r["deprecated"] for r in found} == {True, False}

    # The next version goes on from there: nothing is left to add, and other changes can follow.
    after = batch.resolve_registry(spark.read.parquet(f"{scratch_dir}/version=1"))
    changes = drift.schema_drift_check(after, spark.read.parquet(f"{root}/form_listings.parquet"))
    assert changes.where("change_type = 'added'").count() == 0
    assert bag(batch.registry_refresh(spark, root, scratch_dir).collect()) == bag(found)
    assert batch.register_forms(spark, root, scratch_dir).count() > 0

"""Registry operators: resolve, registration, activation, replay, listing, validation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formwarden.functions.text import slug, url_form_id
from formwarden.operators import registry_ops
from formwarden.plans import batch
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table
from tests.conftest import tables

FIELD = "struct<question_id:string,field_name:string,contains_phi:boolean,deid_method:string,field_type:string," \
        "question_text:string,sensitivity:string,granularity:string>"
REG_SCHEMA = f"seq bigint, form_id string, form_name string, target_table string, status string, fields array<{FIELD}>"


def f(qid, name, phi=None, method=None, ftype=None):
    return (qid, name, phi, method, ftype, None, None, None)


def registry(spark, rows):
    return spark.createDataFrame(rows, REG_SCHEMA)


@pytest.mark.parametrize("url,expected", [
    ("https://forms.example/Pages/ResponsePage.aspx?id=abc123&origin=shell", "abc123"),
    ("https://forms.example/x?id=a%2Bb+c", "a+b c"),
    ("https://forms.example/r/Ab_1?id=", "Ab_1"),
    ("https://forms.example/x?id=&id=z", "z"),
    ("https://forms.example/x?id=%zz1", "%zz1"),
    ("https://forms.example/nothing-here", None),
])
def test_url_form_id(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(url_form_id(F.col("u"))).first()[0] == expected


@pytest.mark.parametrize("name,expected", [("Ward 7: Intake!", "ward_7_intake"), ("***", "unnamed_form"),
                                           ("  Café Survey  ", "caf_survey")])
def test_slug(spark, name, expected):
    assert spark.createDataFrame([(name,)], "n string").select(slug(F.col("n"))).first()[0] == expected


def test_resolve_last_wins(spark):
    reg = registry(spark, [
        (1, "a", "A", "a", "inactive", [f("q1", "one")]),
        (2, "b", "B", "b", None, [f("q1", "x", True, "hash"), f("q2", "y"), f("q1", "z", None, "redact")]),
        (3, "a", "A2", "a2", "pending_review", []),
    ])
    r = {x["form_id"]: x for x in resolve_registry(reg).collect()}
    assert r["a"]["form_name"] == "A2" and r["a"]["duplicates"] == 1 and r["a"]["field_count"] == 0
    assert r["b"]["status"] == "active"
    assert [(x["question_id"], x["field_name"], x["contains_phi"]) for x in r["b"]["fields"]] == [
        ("q2", "y", False), ("q1", "z", False)]
    assert r["b"]["has_phi"] is False


# Made-up registration bodies for the test.
REQUESTS = [
    (1, '{"form_url": "https://forms.example/x?id=abc123&origin=shell", "description": "Ward 7: Intake!", '
        '"has_phi": false}'),
    (2, '{"form_url": "https://forms.example/x?id=abc123", "has_phi": true}'),
    (3, '{"form_url": "https://forms.example/x?id=new1", "has_phi": "Yes"}'),
    (4, '{"form_url": "", "has_phi": true}'),
    (5, '{"form_url": "https://forms.example/x?id=new2"}'),
    (6, '{"form_url": "https://forms.example/nothing", "has_phi": true}'),
    (7, '{"raw_response": {"responder": "a@example.com", "@odata.etag": "1", "r1": "https://forms.example/r/Pos_1"}}'),
    (8, '{"raw_response": {"responder": "a@example.com", "r1": "https://forms.example/r/Pos_2", "r2": "Name", '
        '"r3": "y"}}'),
    (9, '{"form_url": "https://forms.example/x?id=known", "has_phi": true}'),
    (10, '{"form_url": "https://forms.example/x?id=t1", "description": "***", "has_phi": 1}'),
    (11, 'not json'),
]


def test_register_forms_cases(spark):
    req = spark.createDataFrame(REQUESTS, "seq bigint, body string").withColumn(
        "received_at", F.lit("2026-01-01").cast("timestamp"))
    reg = resolve_registry(registry(spark, [(1, "known", "Known", "known", "active", [])]))
    outcomes, first = registry_ops.register_forms(req, reg)
    o = {r["seq"]: r for r in outcomes.collect()}
    assert (o[1]["status_code"], o[1]["status"], o[1]["form_id"], o[1]["target_table"]) == (
        200, "active", "abc123", "ward_7_intake")
    assert o[2]["status"] == "already_registered" and o[2]["target_table"] == "ward_7_intake"
    assert o[3]["status"] == "pending_review"
    assert (o[4]["status_code"], o[4]["message"]) == (400, "Missing required field: form_url")
    assert (o[5]["status_code"], o[5]["message"]) == (400, "Missing required field: has_phi")
    assert (o[6]["status_code"], o[6]["message"]) == (400, "Cannot extract form_id from URL")
    assert (o[7]["form_id"], o[7]["has_phi"], o[7]["status"]) == ("Pos_1", False, "active")
    assert (o[8]["form_id"], o[8]["has_phi"], o[8]["form_name"]) == ("Pos_2", False, "Name")
    assert o[9]["status"] == "already_registered"
    assert (o[10]["status"], o[10]["form_name"], o[10]["target_table"]) == ("pending_review", "***", "unnamed_form")
    assert (o[11]["status_code"], o[11]["message"], o[11]["status"]) == (400, "Invalid JSON body", "error")
    assert sorted(r["form_id"] for r in first.collect()) == ["Pos_1", "Pos_2", "abc123", "new1", "t1"]


def test_activate_forms_cases(spark):
    reg = resolve_registry(registry(spark, [
        (1, "pend", "P", "p", "pending_review", [f("q1", "name", True, "hash")]),
        (2, "act", "A", "a", None, []),
        (3, "off", "O", "o", "inactive", []),
        (4, "bad", "B", "b", "pending_review", [f("q1", "dob", True, None), f("q2", "x", True, "")]),
        (5, "empty", "E", "e", "pending_review", []),
    ]))
    req = spark.createDataFrame(
        [(1, "pend"), (2, "pend"), (3, "act"), (4, "off"), (5, "bad"), (6, None), (7, ""), (8, "nope"),
         (9, "empty"), (10, " pend")],
        "seq bigint, form_id string").withColumn("received_at", F.lit("2026-01-01").cast("timestamp"))
    outcomes, activated = registry_ops.activate_forms(req, reg)
    o = {r["seq"]: r for r in outcomes.collect()}
    assert (o[1]["status_code"], o[1]["message"]) == (200, "Form activated successfully")
    assert (o[2]["status_code"], o[2]["message"]) == (200, "already active")
    assert o[3]["message"] == "already active"
    assert (o[4]["status_code"], o[4]["message"]) == (400, "cannot activate an inactive form")
    assert (o[5]["status_code"], o[5]["fields"]) == (400, ["dob", "x"])
    assert o[6]["message"] == o[7]["message"] == "Missing required field: form_id"
    assert (o[8]["status_code"], o[8]["message"]) == (404, "Form 'nope' not found in registry")
    assert o[9]["message"] == "Form activated successfully"
    assert o[10]["status_code"] == 404
    assert sorted(r[0] for r in activated.collect()) == ["empty", "pend"]


def _sequential_replay(registry_rows, registrations, activations):
    """Apply every request one at a time, in arrival order."""
    forms = {r["form_id"]: dict(r, registered_seq=None, activated_at=None) for r in registry_rows}
    events = [(r["received_at"], 0, r["seq"], r) for r in registrations] + \
             [(a["received_at"], 1, a["seq"], a) for a in activations]
    for _, kind, seq, e in sorted(events, key=lambda x: x[:3]):
        if kind == 0:
            if e["intake_error"] is None and e["form_id"] not in forms:
                forms[e["form_id"]] = {"form_id": e["form_id"], "status": "pending_review" if e["has_phi"]
                                       else "active", "unconf": 0, "field_count": 0, "registered_seq": seq,
                                       "activated_at": None}
        else:
            fid = e["form_id"]
            if not fid or fid not in forms:
                continue
            g = forms[fid]
            if g["status"] in ("active", "inactive") or g["unconf"] > 0:
                continue
            g["status"] = "active"
            g["activated_at"] = e["received_at"]
    return {k: (v["status"], v["registered_seq"], v["activated_at"], v["field_count"]) for k, v in forms.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lifecycle_replay_equals_one_at_a_time(spark, sf):
    root = tables(sf)
    resolved = resolve_registry(read_table(spark, root, "registry"))
    prof = registry_ops.form_phi_profile(resolved).join(resolved.select("form_id", "field_count"), "form_id")
    reg_rows = [{"form_id": r["form_id"], "status": r["status"], "unconf": len(r["unconfigured"]),
                 "field_count": r["field_count"]} for r in prof.collect()]
    intake = registry_ops.registration_intake(read_table(spark, root, "registration_requests")).collect()
    acts = read_table(spark, root, "activation_requests").collect()
    expected = _sequential_replay(reg_rows, [r.asDict() for r in intake], [a.asDict() for a in acts])
    got = {r["form_id"]: (r["status"], r["registered_seq"], r["activated_at"], r["field_count"])
           for r in batch.registry_lifecycle_replay(spark, root).collect()}
    norm = lambda d: {k: (v[0], v[1], v[2].replace(tzinfo=None) if isinstance(v[2], dt.datetime) else v[2], v[3])
                      for k, v in d.items()}
    assert norm(got) == norm(expected)


def test_registry_listing_positions_and_flows(spark):
    reg = resolve_registry(registry(spark, [
        (5, "b" * 35, "Beta", "beta", "active", [f("q1", "x")]),
        (2, "a", "Alpha", "alpha", None, []),
    ]))
    flows = spark.createDataFrame([("Form delivery - Alpha", "Stopped"), ("Form delivery - Alpha", "Started"),
                                   ("Other", "Started")], "display_name string, state string").coalesce(1)
    rows = registry_ops.registry_listing(reg, flows).orderBy("position").collect()
    assert [(r["position"], r["form_id"], r["flow_state"]) for r in rows] == [
        (1, "a", "Stopped"), (2, "b" * 35, "Not deployed")]
    assert rows[1]["id_short"] == "b" * 30 + "..."


def test_registry_validate_rules(spark):
    reg = registry(spark, [
        (1, "a", "  ", "Bad Name", "archived", [f("q1", "", True, None), f("q1", "n", False, "mask", "zip")]),
        (2, "a", "A", "t", "active", []),
        (3, "c", "C", "t", None, []),
    ])
    got = {(r["seq"], r["question_id"], r["rule"]) for r in registry_ops.registry_validate(reg).collect()}
    assert got == {
        (1, None, "empty_form_name"), (1, None, "bad_status"), (1, None, "bad_table_name"),
        (2, None, "duplicate_form_id"), (2, None, "table_collision"), (3, None, "table_collision"),
        (1, "q1", "empty_field_name"), (1, "q1", "phi_without_method"), (1, "q1", "bad_method"),
        (1, "q1", "bad_field_type"), (1, "q1", "duplicate_question_id"),
    }


def test_remove_forms(spark):
    reg = resolve_registry(registry(spark, [
        (1, "a", "A", "ta", "active", [f("q1", "x", True, "hash")]),
        (2, "b", "B", "tb", "active", []),
    ]))
    ids = spark.createDataFrame([("a",), ("a",), ("zz",)], "form_id string")
    rows = {r["form_id"]: r for r in registry_ops.remove_forms(reg, ids).collect()}
    assert rows["a"]["leftover_tables"] == ["ta_raw", "ta_curated"] and rows["a"]["removed"]
    assert rows["zz"]["outcome"] == "not_found" and rows["zz"]["leftover_tables"] is None
    assert len(rows) == 2


def test_dimension_join_broadcasts_only_within_limits(spark):
    from formwarden.sources.registry import dimension_size, join_dimension

    fact = spark.range(100).withColumn("k", F.col("id") % 5)
    dim = spark.createDataFrame([(i, "x" * 100) for i in range(5)], "k long, v string")
    n, size = dimension_size(dim)
    assert n == 5 and size > 500
    import contextlib
    import io

    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        join_dimension(fact, dim, "k").explain()
    assert "BroadcastHashJoin" in plan.getvalue()
    big = join_dimension(fact, dim, "k", byte_limit=100)
    assert big.count() == 100

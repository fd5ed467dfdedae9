"""Drift and access audits on small made-up listings."""

import datetime as dt
import json

from pyspark.sql import functions as F

from formwarden.operators import access, drift
from formwarden.sources.registry import resolve_registry
from tests.test_registry import f, registry

NOW = dt.datetime(2026, 12, 1)


def listings(spark, rows):
    return spark.createDataFrame(
        [(fid, NOW, status, None if qs is None else json.dumps({"value": qs})) for fid, status, qs in rows],
        "form_id string, fetched_at timestamp, fetch_status int, body string",
    )


def test_drift_cases(spark):
    reg = resolve_registry(registry(spark, [
        (1, "same", "Same", "s", "active", [f("q1", "Name"), f("q2", "Age")]),
        (2, "chg", "Changed", "c", "inactive", [f("q1", "Name"), f("q2", "Age")]),
        (3, "gone", "Gone", "g", "active", [f("q1", "Name")]),
        (4, "denied", "Denied", "d", "active", [f("q1", "Name")]),
        (5, "empty", "Empty", "e", "active", [f("q1", "Name"), f("q2", "Age")]),
        (6, "nolisting", "N", "n", "active", [f("q1", "Name")]),
    ]))
    live = listings(spark, [
        ("same", 200, [{"id": "q1", "title": "Name"}, {"id": "q2", "title": "Age"}]),
        ("chg", 200, [{"id": "q1", "title": "Full Name"}, {"id": "q3", "title": "Department"}, {"id": "q4"}]),
        ("gone", 404, None),
        ("denied", 403, None),
        ("empty", 200, []),
    ])
    rows = drift.schema_drift_check(reg, live).orderBy("form_id", "position").collect()
    got = [(r["form_id"], r["position"], r["change_type"], r["question_id"], r["field_name"], r["old_value"],
            r["new_value"]) for r in rows]
    assert got == [
        ("chg", 0, "added", "q3", None, None, "Department"),
        ("chg", 1, "added", "q4", None, None, ""),
        ("chg", 2, "removed", "q2", "Age", "Age", None),
        ("chg", 3, "renamed", "q1", "Name", "Name", "Full Name"),
        ("empty", 0, "removed", "q1", "Name", "Name", None),
        ("empty", 1, "removed", "q2", "Age", "Age", None),
        ("gone", 0, "removed", "*", "Gone", "entire form deleted", None),
    ]
    report = {r["form_id"]: r for r in drift.drift_report(reg, live, NOW).collect()}
    assert set(report) == {"same", "chg", "gone", "empty"}
    assert report["same"]["has_changes"] is False and report["chg"]["change_count"] == 4
    digest = {r["form_id"]: r["message"] for r in drift.drift_alert_digest(drift.drift_report(reg, live, NOW))
              .collect()}
    assert digest["chg"] == (
        "Schema changes detected for form 'Changed' (chg) at 2026-12-01T00:00:00+00:00:\n"
        "  + ADDED   question 'q3': 'Department'\n"
        "  + ADDED   question 'q4': ''\n"
        "  - REMOVED question 'q2': 'Age'\n"
        "  ~ RENAMED question 'q1': 'Name' -> 'Full Name'"
    )
    assert "same" not in digest


SERVICE = access.DEFAULT_SERVICE_ID


def workspaces(spark, rows):
    return spark.createDataFrame(
        [(w, NOW, json.dumps({"value": items})) for w, items in rows],
        "workspace_id string, fetched_at timestamp, body string",
    )


def item(pid, ptype, name, role):
    a = {"principal": {"id": pid, "type": ptype, "displayName": name}}
    if role is not None:
        a["role"] = role
    return a


def test_access_cases(spark):
    ws = workspaces(spark, [
        ("ok", [item("g1", "Group", "IT-Admins", "Admin"), item(SERVICE, "ServicePrincipal", "svc", "Contributor"),
                item("u1", "User", "Viewer Person", "Viewer")]),
        ("bad", [item("u2", "User", "Someone", "Contributor"), item("g2", "User", "IT-Admins ", "Member"),
                 item("u3", "User", "No Role", None)]),
        ("empty", []),
    ])
    v = access.access_violations(ws).orderBy("workspace_id", "pos").collect()
    assert [(r["workspace_id"], r["pos"], r["display_name"]) for r in v] == [("bad", 0, "Someone"),
                                                                          ("bad", 1, "IT-Admins ")]
    assert v[0]["reason"] == "Principal 'Someone' has 'Contributor' role but is not in the allowed group 'IT-Admins'"
    audit = {r["workspace_id"]: r for r in access.access_audit(ws, NOW).collect()}
    assert audit["empty"]["is_compliant"] and audit["empty"]["total_assignments"] == 0
    assert audit["bad"]["violators"] == ["Someone", "IT-Admins "] and not audit["bad"]["is_compliant"]
    lines = access.access_alert_digest(access.access_audit(ws, NOW)).orderBy("workspace_id", "line").collect()
    bad = [(r["line"], r["level"], r["message"]) for r in lines if r["workspace_id"] == "bad"]
    assert bad[-1] == (2, "WARNING", "RBAC audit FAILED for workspace bad — 2 violation(s) out of 3 assignments.")
    assert bad[0][2].startswith("RBAC VIOLATION in workspace bad: Someone (User) has role 'Contributor'. Principal")
    ok = [r["message"] for r in lines if r["workspace_id"] == "ok"]
    assert ok == ["RBAC audit PASSED for workspace ok — 3 assignments, 0 violations."]
    # An empty service id exempts nobody.
    strict = access.access_violations(ws, service_id="").where(F.col("workspace_id") == "ok").count()
    assert strict == 1


def test_audit_jobs_append_history(spark, scratch_dir):
    from formwarden.plans import audit_jobs

    reg = resolve_registry(registry(spark, [
        (1, "chg", "Changed", "c", "active", [f("q1", "Name")]),
        (2, "denied", "Denied", "d", "active", [f("q1", "Name")]),
        (3, "nolisting", "N", "n", "active", [f("q1", "Name")]),
    ]))
    live = listings(spark, [("chg", 200, [{"id": "q2", "title": "New"}]), ("denied", 403, None)])
    later = NOW + dt.timedelta(hours=6)
    for when in (NOW, later):
        audit_jobs.run_drift_audit(spark, reg, live, scratch_dir, when)
    changes = spark.read.parquet(f"{scratch_dir}/changes")
    assert changes.count() == 4 and changes.select("checked_at").distinct().count() == 2
    skipped = {(r["form_id"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/skipped").collect()}
    assert skipped == {("denied", "denied"), ("nolisting", "no_listing")}
    ws = workspaces(spark, [("bad", [item("u2", "User", "Someone", "Contributor")])])
    audit_jobs.run_access_audit(spark, ws, f"{scratch_dir}/acc", NOW)
    audit_jobs.run_access_audit(spark, ws, f"{scratch_dir}/acc", later)
    assert spark.read.parquet(f"{scratch_dir}/acc/violations").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/acc/report").count() == 2


def test_safe_access_policy_requires_group_type(spark):
    ws = workspaces(spark, [("w", [item("u9", "User", "IT-Admins", "Admin"), item("g1", "Group", "IT-Admins", "Admin")])])
    assert access.access_violations(ws).count() == 0
    strict = access.access_violations(ws, policy="safe").collect()
    assert [(r["principal_id"], r["principal_type"]) for r in strict] == [("u9", "User")]

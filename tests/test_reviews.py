"""Reviews of protected data, registry documents and failure causes on small hand-made tables."""

import json

import pytest
from pyspark.sql import functions as F

from formwarden.functions.text import url_form_id
from formwarden.operators import ingest, registry_ops, reviews
from formwarden.session import configure
from formwarden.sources import registry_documents
from formwarden.sources.landing import parse_submissions
from formwarden.sources.registry import resolve_registry

RULE = "struct<question_id:string,field_name:string,contains_phi:boolean,deid_method:string,field_type:string>"
REGISTRY = f"seq bigint, form_id string, form_name string, target_table string, status string, fields array<{RULE}>"


def admitted(spark, rules, responses):
    """Responses (form, id, e-mail, {question: answer}), made up for the tests, under {form: rules}."""
    configure(spark)
    forms = [(i, form, form, form, "active", fields) for i, (form, fields) in enumerate(rules.items())]
    bodies = [
        (seq, json.dumps({
            "form_id": form, "response_id": own_id, "respondent_email": mail, "submitted_at": f"2026-09-0{seq + 1}T00:00:00Z",
            "answers": [{"question_id": q, "question": q, "answer": a} for q, a in answers.items()],
        }))
        for seq, (form, own_id, mail, answers) in enumerate(responses)
    ]
    landing = spark.createDataFrame(bodies, "seq bigint, body string").withColumn("received_at", F.lit("2026-09-10").cast("timestamp"))
    return ingest.admit(parse_submissions(landing), resolve_registry(spark.createDataFrame(forms, REGISTRY)))


def test_one_person_is_linked_across_forms(spark):
    rules = {f: [("id", "id", True, "hash", None)] for f in ("a", "b")}
    rows = admitted(spark, rules, [
        ("a", "1", "x@clinic.example", {"id": "P7"}), ("b", "1", "y@clinic.example", {"id": "P7"}),
        ("b", "1", "y@clinic.example", {"id": "P7"}), ("b", "2", " ", {"id": " "}), ("b", "3", " ", {"id": " "}),
    ])
    (row,) = reviews.linked_records(rows).collect()
    assert (row["responses"], row["form_ids"]) == (2, ["a", "b"])
    assert (row["first_submitted"].day, row["last_submitted"].day) == (1, 3)
    assert len(row["link_id"]) == 64


def test_rare_ages_single_people_out(spark):
    rules = {"a": [("age", "age", True, "generalize", "age")], "open": [("age", "age", False, "none", "age")]}
    ages = ["31", "34", "77"]
    rows = admitted(spark, rules, [("a", str(i), "", {"age": age}) for i, age in enumerate(ages)] + [("open", "9", "", {"age": "5"})])
    assert [tuple(r) for r in reviews.reidentification_risk(rows).collect()] == [("a", 3, 2, 1, 1)]


def test_patient_data_in_open_answers(spark):
    rules = {"a": [("note", "note", False, "none", None), ("kept", "kept", True, "redact", None)]}
    notes = ["write to me@clinic.example", "MRN: 1234567", "on 2026-02-31 or 12/02/2026", "2026-13-01", "MRN 1234"]
    rows = admitted(spark, rules, [("a", str(i), "", {"note": n, "kept": n}) for i, n in enumerate(notes)])
    found = {r["kind"]: tuple(r) for r in reviews.phi_content_scan(rows).collect()}
    assert found == {k: ("a", "note", k, "note", False, 5, 1) for k in ("email", "record_number", "date")}


def test_repeated_registration_with_another_flag(spark):
    configure(spark)
    link = "https://forms.example/r/{}"
    bodies = [json.dumps({"form_url": link.format(f), "has_phi": flag}) for f, flag in
              (("new", True), ("new", False), ("new", True), ("same", True), ("same", True))]
    requests = spark.createDataFrame(list(enumerate(bodies)), "seq bigint, body string").withColumn(
        "received_at", F.lit("2026-09-10").cast("timestamp"))
    resolved = resolve_registry(spark.createDataFrame([], REGISTRY))
    outcomes, _ = registry_ops.register_forms(requests, resolved)
    rows = registry_ops.reregistration_review(outcomes, resolved).collect()
    assert [tuple(r) for r in rows] == [("new", True, 2, 1, True, 2)]


def saved(spark, *documents):
    configure(spark)
    rows = spark.createDataFrame(list(enumerate(documents, 1)), "version bigint, document string")
    return rows.withColumn("saved_at", F.lit("2026-09-10").cast("timestamp"))


def test_changes_between_saved_registries(spark):
    a, b = {"form_id": "a", "status": "pending_review"}, {"form_id": "b"}
    saves = [{"forms": [a, b, {"form_id": 5}]}, "broken", {"forms": [a, {**a, "status": None}]}, {"forms": []}, {"forms": []}]
    documents = saved(spark, *[x if x == "broken" else json.dumps(x) for x in saves])
    rows = registry_documents.registry_versions(documents).orderBy("version").drop("saved_at").collect()
    assert [tuple(r) for r in rows] == [
        (1, 2, 2, 2, 0, 0, ["registration"]), (2, None, None, None, None, None, None),
        (3, 2, 1, 0, 1, 1, ["activation", "removal"]), (4, 0, 0, 0, 0, 1, ["removal"]), (5, 0, 0, 0, 0, 0, [])]


def test_restored_registry_survives_export(spark):
    fields = [{"question_id": "q", "field_name": "n", "contains_phi": None, "more": 1}, {"question_id": "q", "contains_phi": True}]
    good = {"forms": [{"form_id": "a", "form_name": "A", "fields": fields}, {"form_id": None}, {"form_id": "a", "status": "inactive"}]}
    restored = registry_documents.restore_registry(saved(spark, json.dumps(good), "[]", '{"forms": 1}'))
    rows = restored.orderBy("seq").collect()
    assert [(r["seq"], r["form_id"], r["status"]) for r in rows] == [(1, "a", "active"), (3, "a", "inactive")]
    assert [(f["field_name"], f["contains_phi"]) for f in rows[0]["fields"]] == [("n", False), (None, True)]
    again = registry_documents.restore_registry(saved(spark, registry_documents.registry_document(restored).first()[0]))
    assert [r[1:] for r in again.orderBy("seq").collect()] == [r[1:] for r in rows]
    with pytest.raises(ValueError):
        registry_documents.restore_registry(saved(spark, "[]"))


def test_blank_ids_in_links_do_not_count(spark):
    links = spark.createDataFrame([("https://forms.example/?id=%20&id=x%2By",), ("https://forms.example/r/tok?id=",)], "u string")
    assert [r[0] for r in links.select(url_form_id(F.col("u"))).collect()] == ["x+y", "tok"]

"""The whole service replayed at once against the same requests applied one at a time."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from formwarden.plans import batch
from formwarden.plans.registry_store import read_registry
from tests import model
from tests.test_registry import REG_SCHEMA, f

START = dt.datetime(2026, 9, 1)
FORMS = [f"form{i}" for i in range(9)]


def history(rng):
    """A made-up history over few forms and few points in time, so that ties are common."""

    def requests(n, body):
        return [(seq, START + dt.timedelta(hours=rng.randrange(8)), body(rng.choice(FORMS))) for seq in range(1, n + 1)]

    def registration(form):
        url = rng.choice([f"https://forms.example/r/{form}"] * 8 + [""])
        return json.dumps({"form_url": url, "description": f"About {form}", "has_phi": rng.random() < 0.5})

    def response(form):
        answers = [{"question_id": "q1", "question": "?", "answer": "Ann"}, {"question_id": "q9", "question": "?", "answer": "9"}]
        return json.dumps({"form_id": rng.choice([form] * 9 + [None]), "answers": answers[: rng.choice([0, 2, 2, 2])]})

    rules = ([], [f("q1", "name", True, "hash")], [f("q1", "name", True, None)])
    entries = [
        (seq, form, form.upper(), f"t_{form}", rng.choice(["active", "pending_review", "inactive", "archived", None]), rng.choice(rules))
        for seq, form in enumerate(rng.sample(FORMS, 5) + [FORMS[0]], 1)
    ]
    return entries, requests(12, registration), requests(12, lambda form: rng.choice([form] * 9 + ["", None])), requests(60, response)


def one_at_a_time(entries, registrations, activations, landing):
    names = REG_SCHEMA.split(", fields")[0].replace(" bigint", "").replace(" string", "").split(", ")
    keys = ("question_id", "field_name", "contains_phi", "deid_method", "field_type")
    forms = model.resolve([dict(zip(names, e, strict=False)) | {"fields": [dict(zip(keys, x, strict=False)) for x in e[5]]} for e in entries])
    outcomes, raw, curated = {}, {}, {}
    queue = sorted((t, kind, seq, body) for kind, rows in enumerate((registrations, activations, landing)) for seq, t, body in rows
                   if body is not None or kind == 2)
    for received_at, kind, seq, body in queue:
        if kind == 0:
            request = json.loads(body)
            form = request["form_url"].rpartition("/")[2]
            if form and form not in forms:
                status = "pending_review" if request["has_phi"] else "active"
                table = request["description"].lower().replace(" ", "_")
                forms[form] = {"status": status, "fields": [], "target_table": table, "form_name": request["description"], "has_phi": False}
        elif kind == 1 and body in forms and forms[body]["status"] != "inactive":
            if all(x["deid_method"] for x in forms[body]["fields"] if x["contains_phi"]):
                forms[body]["status"] = "active"
        elif kind == 2:
            row = {"seq": seq, "received_at": received_at, "body": body}
            outcome, raw_row, curated_row = model.ingest([row], forms)[seq]
            outcomes[seq] = (outcome[1], outcome[3], forms[outcome[3]]["status"] if outcome[3] in forms else None)
            raw |= {seq: raw_row[3]} if raw_row else {}
            curated |= {seq: curated_row[6]} if curated_row else {}
    return outcomes, raw, curated, {form: entry["status"] for form, entry in forms.items()}


@pytest.mark.parametrize("seed", [0, 3])
def test_replay_equals_one_request_at_a_time(spark, scratch_dir, seed):
    entries, registrations, activations, landing = history(random.Random(seed))
    root = f"{scratch_dir}/tables"
    for name, rows, schema in (
        ("registry", entries, REG_SCHEMA), ("registration_requests", registrations, "seq bigint, received_at timestamp, body string"),
        ("activation_requests", activations, "seq bigint, received_at timestamp, form_id string"),
        ("landing", landing, "seq bigint, received_at timestamp, body string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    outcomes, raw, curated, statuses = one_at_a_time(entries, registrations, activations, landing)
    for _ in range(2):  # the second run finds the store complete
        found = batch.service_replay(spark, root, store=f"{scratch_dir}/store").collect()
        assert {r["seq"]: tuple(r)[1:] for r in found} == outcomes and len(found) == len(landing)
        stored = spark.read.parquet(f"{scratch_dir}/store/raw")
        assert sorted((r["seq"], r["target_table"]) for r in stored.collect()) == sorted(raw.items())
        fields = F.transform("fields", lambda x: F.struct("seq", x["value"]))
        kept = spark.read.schema(stored.schema).parquet(f"{scratch_dir}/store/curated").select("seq", fields).collect()
        assert {r[0]: [x[1] for x in r[1]] for r in kept} == {seq: [x[3] for x in rows] for seq, rows in curated.items()}
        final = batch.resolve_registry(read_registry(spark, f"{scratch_dir}/store/registry"))
        assert {r["form_id"]: r["status"] for r in final.collect()} == statuses

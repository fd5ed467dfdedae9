"""A plain-Python model of ingest, written from the documented rules, used as
the brute-force check of the Spark operators on small tables."""

import datetime as dt
import hashlib
import json
import re

ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
META = {"responder", "submitDate", "responseId"}


def parse_iso(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    t = s.replace(",", ".").replace("z", "Z").replace("Z", "+00:00")
    if " " in t[:11]:
        t = t.replace(" ", "T", 1)
    m = re.match(r"^(.*T\d{2}:\d{2}(:\d{2})?)(\.\d+)?(.*)$", t)
    if m:
        frac = (m.group(3) or "")[:7].ljust(7, "0") if m.group(3) else ""
        t = m.group(1) + (frac if frac else "") + m.group(4)
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def validate(body):
    if body is None or not body.strip():
        return "invalid_json", None
    try:
        o = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(o, dict):
        return "not_object", o
    if o.get("form_id") is None:
        return "missing_form_id", o
    if not isinstance(o["form_id"], str):
        return "form_id_not_text", o
    if "answers" in o:
        a = o["answers"]
        if not isinstance(a, list):
            return "answer_incomplete", o
        for x in a:
            if not isinstance(x, dict) or any(k not in x for k in ("question_id", "question", "answer")):
                return "answer_incomplete", o
        for x in a:
            if not all(isinstance(x[k], str) for k in ("question_id", "question", "answer")):
                return "answer_not_text", o
    if o.get("submitted_at") is not None and parse_iso(o["submitted_at"]) is None:
        return "bad_submitted_at", o
    for k in ("response_id", "respondent_email"):
        if k in o and not isinstance(o[k], str):
            return "metadata_not_text", o
    return None, o


def resolve(registry_rows):
    forms = {}
    for r in sorted(registry_rows, key=lambda r: r["seq"]):
        forms.setdefault(r["form_id"], []).append(r)
    out = {}
    for fid, rows in forms.items():
        r = rows[-1]
        fields = list(r["fields"] or [])
        kept = []
        for i, f in enumerate(fields):
            if any(g["question_id"] == f["question_id"] for g in fields[i + 1:]):
                continue
            f = dict(f)
            f["contains_phi"] = bool(f["contains_phi"])
            kept.append(f)
        out[fid] = {"status": r["status"] or "active", "fields": kept, "target_table": r["target_table"],
                    "form_name": r["form_name"], "has_phi": any(f["contains_phi"] for f in kept)}
    return out


def deid(value, rule):
    if rule is None or not rule["contains_phi"]:
        return value
    m = rule["deid_method"]
    if m == "hash":
        return hashlib.sha256(value.encode("utf-8")).hexdigest()
    if m == "redact":
        return "[REDACTED]"
    if m == "generalize":
        t = rule["field_type"]
        if t == "date":
            return value[:7] if re.match(r"^[0-9]{4}-[0-9]{2}", value) else value
        if t == "age":
            if re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
                n = int(value)
                low = (n // 10) * 10
                return f"{low}-{low + 9}"
            return value
        return "[GENERALIZED]"
    return value


def derived_id(seq, body):
    h = hashlib.sha256(f"{seq}:{body}".encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def ingest(landing_rows, registry):
    """Per landing row: (outcome tuple, raw row or None, curated row or None)."""
    results = {}
    for row in landing_rows:
        seq, received_at, body = row["seq"], row["received_at"], row["body"]
        err, o = validate(body)
        if err == "invalid_json":
            results[seq] = ((seq, 400, "error", "", "", "Invalid JSON in request body"), None, None)
            continue
        if err is not None:
            results[seq] = ((seq, 400, "error", "", "", "Payload validation failed: " + err), None, None)
            continue
        fid = o["form_id"]
        answers = [(a["question_id"], a["question"], a["answer"]) for a in o.get("answers") or []]
        passthrough = False
        rr = o.get("raw_response")
        if not answers and isinstance(rr, dict) and rr:
            passthrough = True
            answers = [(k, k, text(v)) for k, v in rr.items() if k not in META and not k.startswith("@")]
        rid = o.get("response_id") or ""
        if not rid and passthrough:
            rid = "" if rr.get("responseId") is None else text(rr.get("responseId"))
        email = text(rr.get("responder")) if passthrough else (o.get("respondent_email") or "")
        sub = parse_iso(o.get("submitted_at")) or received_at
        stored = derived_id(seq, body) if (rid == "" or rid.startswith("raw-")) else rid
        form = registry.get(fid)
        if form is None:
            results[seq] = ((seq, 404, "error", fid, stored, f"Unknown form_id: {fid}"), None, None)
            continue
        if not answers:
            results[seq] = ((seq, 400, "error", fid, stored, "answers array must not be empty"), None, None)
            continue
        if form["status"] != "active":
            results[seq] = ((seq, 403, "error", fid, stored,
                             f"Form '{fid}' is not active (status: {form['status']})"), None, None)
            continue
        rules = {f["question_id"]: f for f in form["fields"] if f["question_id"] is not None}
        raw_fields, cur_fields = [], []
        for i, (q, _, a) in enumerate(answers):
            r = rules.get(q)
            name = r["field_name"] if r else q
            raw_fields.append((i, q, name, a))
            if r:
                cur_fields.append((i, q, name, deid(a, r)))
        head = (seq, stored, fid, form["target_table"], sub, email)
        results[seq] = (
            (seq, 200, "success", fid, stored, "Response processed successfully"),
            head + (tuple(raw_fields),),
            head + (tuple(cur_fields),) if form["has_phi"] else None,
        )
    return results

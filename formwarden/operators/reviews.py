"""Reviews of protected data: linked people, people who can be singled out, unprotected answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwarden.functions.deid import apply_rule, deid_hash
from formwarden.functions.text import strip_unicode
from formwarden.operators.ingest import accepted, answers_with_rules, curated_fields

#: What patient data looks like inside an answer.
CONTENT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "record_number": r"(?i)MRN[ :#-]*[0-9]{5}",
    "date": r"(?<![0-9])([0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
            r"|(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4})(?![0-9])",
}


def _response() -> Column:
    """What tells responses apart: form and response id, or the request itself where it has no id of its own."""
    own = (F.coalesce("response_id", F.lit("")) == "") | F.col("response_id").startswith("raw-")
    return F.struct("form_id", F.when(~own, F.col("response_id")).alias("id"), F.when(own, F.col("seq")).alias("seq"))


def _protected_by(rule: Column, method: str) -> Column:
    return F.coalesce(rule["contains_phi"] & (rule["deid_method"] == method), F.lit(False))


def _answers_under(method: str) -> Column:
    return F.filter("answers", lambda a: _protected_by(F.try_element_at("rules", a["question_id"]), method))


def linked_records(admitted: DataFrame) -> DataFrame:
    """Hashed identifiers found in at least two responses, with the forms and times of those."""
    hashed = F.transform(_answers_under("hash"), lambda a: a["answer"])
    values = F.filter(F.array_append(hashed, F.col("respondent_email")), lambda v: strip_unicode(v) != "")
    found = accepted(admitted).select(
        F.explode_outer(F.array_distinct(F.transform(values, deid_hash))).alias("link_id"),
        _response().alias("response"),
        "submitted_at",
    ).where("link_id is not null")
    # One row per identifier and response first, so that a frequent identifier is counted in parts.
    per_response = found.groupBy("link_id", "response").agg(
        F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last")
    )
    return per_response.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.array_sort(F.collect_set("response.form_id")).alias("form_ids"),
        F.min("first").alias("first_submitted"),
        F.max("last").alias("last_submitted"),
    ).where("responses > 1")


def reidentification_risk(admitted: DataFrame) -> DataFrame:
    """Per form, how small the groups of responses with equal generalised answers are."""
    def generalised(a):
        r = F.try_element_at("rules", a["question_id"])
        value = apply_rule(a["answer"], r["contains_phi"], r["deid_method"], r["field_type"])
        return F.struct(a["question_id"].alias("question_id"), value.alias("value"))

    profile = F.array_sort(F.array_distinct(F.transform(_answers_under("generalize"), generalised)))
    concerned = F.exists(F.map_values("rules"), lambda r: _protected_by(r, "generalize"))
    rows = accepted(admitted).where(concerned)
    rows = rows.select("form_id", profile.alias("profile"), _response().alias("response")).distinct()
    groups = rows.groupBy("form_id", "profile").agg(F.count(F.lit(1)).alias("size")).groupBy("form_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.min("size").alias("smallest_group"),
        F.count_if(F.col("size") == 1).alias("singled_out"),
    )
    responses = rows.groupBy("form_id").agg(F.count_distinct("response").alias("responses"))
    return responses.join(groups, "form_id").select("form_id", "responses", "groups", "smallest_group", "singled_out")


def release_candidates(admitted: DataFrame) -> DataFrame:
    """Curated rows as (seq, form_id, response, fields), with protected values that passed unchanged redacted.

    Each field also tells whether its value is generalised, and so could single a person out with others."""
    def checked(f):
        rule = F.try_element_at("rules", f["question_id"])
        unchanged = rule["contains_phi"] & (f["value"] == F.get("answers", f["pos"])["answer"]) & (f["value"] != "")
        return F.struct(
            f["pos"].alias("pos"), f["question_id"].alias("question_id"), f["field_name"].alias("field_name"),
            F.when(unchanged, "[REDACTED]").otherwise(f["value"]).alias("value"),
            _protected_by(rule, "generalize").alias("generalised"),
        )

    rows = accepted(admitted).where("has_phi")
    return rows.select("seq", "form_id", _response().alias("response"), F.transform(curated_fields(), checked).alias("fields"))


def curated_release(candidates: DataFrame, k: int = 5) -> DataFrame:
    """(seq, form_id, fields, withheld): rows whose generalised values fewer than k responses share lose these values."""
    pairs = F.transform(F.filter("fields", lambda f: f["generalised"]), lambda f: F.struct(f["question_id"], f["value"]))
    rows = candidates.withColumn("profile", F.array_sort(F.array_distinct(pairs)))
    # One row per response first, so that a frequent profile is counted in parts.
    responses = rows.where(F.size("profile") > 0).select("form_id", "profile", "response").distinct()
    rare = responses.groupBy("form_id", "profile").count().where(F.col("count") < k)
    marked = rows.join(rare, ["form_id", "profile"], "left").withColumn("withheld", F.col("count").isNotNull())

    def released(f):
        value = F.when(F.col("withheld") & f["generalised"], "[GENERALIZED]").otherwise(f["value"])
        return F.struct(*[f[name].alias(name) for name in ("pos", "question_id", "field_name")], value.alias("value"))

    return marked.select("seq", "form_id", F.transform("fields", released).alias("fields"), "withheld")


def phi_content_scan(admitted: DataFrame) -> DataFrame:
    """Registered questions whose answers pass unchanged although they look like patient data."""
    r, answer = F.col("rule"), F.col("answer")
    released = apply_rule(answer, r["contains_phi"], r["deid_method"], r["field_type"])
    rows = answers_with_rules(admitted).where(r.isNotNull() & (released == answer))
    per_question = rows.groupBy("form_id", "question_id").agg(
        F.first("rule.field_name").alias("field_name"),
        F.first("rule.contains_phi").alias("contains_phi"),
        F.count(F.lit(1)).alias("answers"),
        *[F.count_if(answer.rlike(pattern)).alias(kind) for kind, pattern in CONTENT_PATTERNS.items()],
    )
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("matches")) for k in CONTENT_PATTERNS])
    return per_question.select("*", F.inline(kinds)).where("matches > 0").select(
        "form_id", "question_id", "kind", "field_name", "contains_phi", "answers", "matches"
    )

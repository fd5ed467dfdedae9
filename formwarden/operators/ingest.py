"""Response ingest: admission outcomes, layer rows and de-identified answers.

All operators take parsed submissions (sources.landing.parse_submissions) and
the resolved registry (sources.registry.resolve_registry). The registry is a
dimension joined once; rule lookups then happen inside each row's answer
array, so the large side is never shuffled before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import explode_indexed
from formwarden.functions.deid import apply_rule, check_policy, deid_hash
from formwarden.operators.registry_ops import moment
from formwarden.sources.landing import parse_submissions
from formwarden.sources.registry import join_dimension, rule_map

OUTCOME_COLUMNS = ("seq", "status_code", "status", "form_id", "response_id", "message")


def derived_response_id(seq, body):
    """A response id for bodies that carry none: UUID-shaped text taken from the
    SHA-256 of the request number and body. It is the same in both layers and on
    every replay, and two people who give equal answers get different ids."""
    h = F.sha2(F.concat_ws(":", seq.cast("string"), body), 256)
    return F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")


def stored_response_id(seq, response_id, body):
    """Empty ids and placeholder ids ('raw-...') are replaced by the derived id."""
    return F.when(
        (F.coalesce(response_id, F.lit("")) == "") | response_id.startswith("raw-"),
        derived_response_id(seq, body),
    ).otherwise(response_id)


def attach_forms(parsed: DataFrame, resolved: DataFrame, *extra: str) -> DataFrame:
    """Join each submission to its form's entry and its extra columns (null when the form is unknown)."""
    dim = resolved.select(
        "form_id",
        F.lit(True).alias("known_form"),
        F.col("status").alias("form_status"),
        "form_name",
        "target_table",
        "has_phi",
        rule_map(F.col("fields")).alias("rules"),
        *extra,
    )
    return join_dimension(parsed, dim, "form_id", "left")


def admit(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Submissions with their form entry and admission outcome.

    The first matching rule sets the code: not JSON (400), failed validation
    (400), unknown form (404), no answers (400), form not active (403), else 200.
    """
    return _with_outcome(attach_forms(parsed, resolved))


def admit_on_arrival(parsed: DataFrame, timelines: DataFrame) -> DataFrame:
    """Like admit, with every response under its form's state at the time it arrived.

    timelines: registry entries with the moments they were registered and activated (registry_ops.form_timelines).
    """
    df = attach_forms(parsed, timelines, "registered", "activated")
    arrival = moment(F.col("received_at"), 2, F.col("seq"))
    there = F.col("known_form") & (F.col("registered").isNull() | (F.col("registered") < arrival))
    status = F.when(F.col("activated") < arrival, "active").otherwise(F.col("form_status"))
    return _with_outcome(df.withColumns({
        "known_form": there, "form_status": F.when(there, status), "form_name": F.when(there, F.col("form_name")),
    }).drop("registered", "activated"))


def _with_outcome(df: DataFrame) -> DataFrame:
    """Add code, status and message, and the id a response is stored with."""
    err = F.col("error")
    known = F.coalesce(F.col("known_form"), F.lit(False))
    no_answers = F.coalesce(F.size("answers"), F.lit(0)) <= 0
    code = (
        F.when(err == "invalid_json", 400)
        .when(err.isNotNull(), 400)
        .when(~known, 404)
        .when(no_answers, 400)
        .when(F.col("form_status") != "active", 403)
        .otherwise(200)
    )
    message = (
        F.when(err == "invalid_json", F.lit("Invalid JSON in request body"))
        .when(err.isNotNull(), F.concat(F.lit("Payload validation failed: "), err))
        .when(~known, F.concat(F.lit("Unknown form_id: "), F.col("form_id")))
        .when(no_answers, F.lit("answers array must not be empty"))
        .when(
            F.col("form_status") != "active",
            F.format_string("Form '%s' is not active (status: %s)", F.col("form_id"), F.col("form_status")),
        )
        .otherwise(F.lit("Response processed successfully"))
    )
    stored_id = stored_response_id(F.col("seq"), F.col("response_id"), F.col("body"))
    return (
        df.withColumn("status_code", code.cast("int"))
        .withColumn("message", message)
        .withColumn("status", F.when(F.col("status_code") == 200, "success").otherwise("error"))
        .withColumn("stored_response_id", F.when(err.isNull(), stored_id))
    )


def outcomes(admitted: DataFrame, *extra) -> DataFrame:
    """One outcome per landing row: code, status, form and response ids, message,
    followed by any extra columns of the admitted rows."""
    named = F.col("error").isNull()
    return admitted.select(
        "seq",
        "status_code",
        "status",
        F.when(named, F.col("form_id")).otherwise(F.lit("")).alias("form_id"),
        F.when(named, F.col("stored_response_id")).otherwise(F.lit("")).alias("response_id"),
        "message",
        *extra,
    )


def accepted(admitted: DataFrame) -> DataFrame:
    return admitted.where(F.col("status_code") == 200)


def _rule(rules, qid):
    return F.try_element_at(rules, qid)


def _ruled(answers, rules):
    """Each answer with its position and its rule, which is looked up once."""
    return F.transform(answers, lambda a, i: F.struct(
        i.cast("int").alias("pos"), a["question_id"].alias("question_id"), a["answer"].alias("answer"),
        _rule(rules, a["question_id"]).alias("rule")))


def _stored(ruled, deidentify: bool, safe: bool = False):
    """Answers from _ruled as a layer stores them."""
    def one(a):
        r, value = a["rule"], a["answer"]
        if deidentify:
            value = F.when(r.isNull(), value).otherwise(
                apply_rule(value, r["contains_phi"], r["deid_method"], r["field_type"], safe)
            )
        return F.struct(
            a["pos"].alias("pos"),
            a["question_id"].alias("question_id"),
            F.when(r.isNull(), a["question_id"]).otherwise(r["field_name"]).alias("field_name"),
            value.alias("value"),
        )

    return F.transform(ruled, one)


def _layer_select(df: DataFrame, fields, email=None) -> DataFrame:
    return df.select(
        "seq",
        F.col("stored_response_id").alias("response_id"),
        "form_id",
        "target_table",
        "submitted_at",
        (F.col("respondent_email") if email is None else email).alias("respondent_email"),
        fields.alias("fields"),
    )


def raw_layer_rows(admitted: DataFrame) -> DataFrame:
    """Every accepted response with all its answers unchanged, in order."""
    ok = accepted(admitted)
    return _layer_select(ok, _stored(_ruled(F.col("answers"), F.col("rules")), deidentify=False))


def curated_fields(safe: bool = False):
    """The de-identified answers to registered questions, each with its position among all answers."""
    registered = F.filter(_ruled(F.col("answers"), F.col("rules")), lambda a: a["rule"].isNotNull())
    return _stored(registered, deidentify=True, safe=safe)


def curated_layer_rows(admitted: DataFrame, policy: str = "compat") -> DataFrame:
    """Registered answers only, de-identified, for forms with at least one PHI rule.

    Under the compat policy the e-mail stays in clear; under the safe policy
    it is hashed like a protected answer and loose rules are tightened
    (functions.deid.POLICIES).
    """
    safe = check_policy(policy)
    ok = accepted(admitted).where(F.col("has_phi"))
    email = deid_hash(F.col("respondent_email")) if safe else None
    return _layer_select(ok, curated_fields(safe), email)


def deidentified_answers(admitted: DataFrame, policy: str = "compat") -> DataFrame:
    """One row per answer of each accepted response with its rule, raw and de-identified value."""
    safe = check_policy(policy)
    ok = explode_indexed(accepted(admitted), "answers", ["seq", "form_id", "rules"], item="a")
    r = _rule(F.col("rules"), F.col("a.question_id"))
    return ok.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "form_id",
        F.col("a.question_id").alias("question_id"),
        F.when(r.isNull(), F.col("a.question_id")).otherwise(r["field_name"]).alias("field_name"),
        r.isNotNull().alias("registered"),
        F.col("a.answer").alias("raw_value"),
        F.when(r.isNull(), F.col("a.answer"))
        .otherwise(apply_rule(F.col("a.answer"), r["contains_phi"], r["deid_method"], r["field_type"], safe))
        .alias("deid_value"),
    )


def answers_with_rules(admitted: DataFrame) -> DataFrame:
    """Accepted answers in long form with their rule struct (null when unregistered)."""
    ok = explode_indexed(accepted(admitted), "answers", ["seq", "received_at", "form_id", "rules"], item="a")
    return ok.select(
        "seq",
        "received_at",
        "form_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.question_id").alias("question_id"),
        F.col("a.question").alias("question"),
        F.col("a.answer").alias("answer"),
        _rule(F.col("rules"), F.col("a.question_id")).alias("rule"),
    )


def field_quarantine(admitted: DataFrame) -> DataFrame:
    """Answers to questions without a rule, per form and question."""
    q = answers_with_rules(admitted).where(F.col("rule").isNull())
    return q.groupBy("form_id", "question_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("seq").alias("responses"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min_by("question", F.struct("seq", "pos")).alias("sample_question"),
    )


def layer_fields_json(fields):
    """The stored text form of a layer's fields: a JSON list of {field_name, value}."""
    return F.to_json(F.transform(fields, lambda f: F.struct(f["field_name"].alias("field_name"),
                                                            f["value"].alias("value"))))


def replay_dead_letters(dead_letters: DataFrame, resolved: DataFrame) -> DataFrame:
    """Re-submit failed responses from the dead-letter table against a registry.

    dead_letters: dead-letter rows (source, seq, received_at, status_code, body).
    Each replayed response gets a fresh outcome next to the code it failed with,
    so operators see which failures a registry change (an activation, a new
    rule) has cleared.
    """
    failed = dead_letters.where(F.col("source") == "response").select(
        "seq", "received_at", "body", F.col("status_code").alias("previous_status_code")
    )
    parsed = parse_submissions(failed.select("seq", "received_at", "body"))
    again = outcomes(admit(parsed, resolved))
    return again.join(failed.select("seq", "previous_status_code"), "seq").select(
        "seq", "previous_status_code", *[c for c in OUTCOME_COLUMNS if c != "seq"]
    )

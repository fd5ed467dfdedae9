"""Schema drift between registered rules and the live questions of each form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import explode_indexed
from formwarden.functions.text import iso_utc_text
from formwarden.sources.listings import live_questions
from formwarden.sources.registry import FIELD_KEYS

CHANGE_FIELDS = ("change_type", "question_id", "field_name", "old_value", "new_value")


def _live_by_question(checked: DataFrame) -> DataFrame:
    """(form_id, question_id, live_pos, title) from (form_id, questions); a repeated id counts once, at its first
    place and with its last title."""
    return explode_indexed(checked, "questions", ["form_id"], item="q").groupBy("form_id", F.col("q.id").alias("question_id")).agg(
        F.min("pos").alias("live_pos"), F.max_by("q.title", "pos").alias("title"))


def _changes_by_form(checked: DataFrame) -> DataFrame:
    """(form_id, changes) of forms whose rules or live questions differ, from (form_id, fields, questions).

    Rules and questions meet as rows, so a form's cost is in proportion to its size. A rule without an id has no
    live question.
    """
    rules = explode_indexed(checked, "fields", ["form_id"], item="rule").select(
        "form_id", "rule.question_id", F.col("pos").alias("rule_pos"), "rule.field_name")
    live = _live_by_question(checked)
    name, title = F.col("field_name"), F.col("title")
    kind = F.when(F.col("rule_pos").isNull(), 0).when(F.col("live_pos").isNull(), 1).when(~name.eqNullSafe(title), 2)
    change = F.struct(
        kind.alias("kind"), F.coalesce("rule_pos", "live_pos").alias("pos"),
        F.element_at(F.array(*map(F.lit, ("added", "removed", "renamed"))), kind + 1).alias("change_type"),
        F.col("question_id"), name, name.alias("old_value"), title.alias("new_value"),
    )
    met = rules.join(live, ["form_id", "question_id"], "full_outer").where(kind.isNotNull())
    ordered = F.array_sort(F.collect_list(change))
    return met.groupBy("form_id").agg(F.transform(ordered, lambda c: F.struct(*[c[k].alias(k) for k in CHANGE_FIELDS])).alias("changes"))


def form_changes(resolved: DataFrame, listings: DataFrame) -> DataFrame:
    """Per checked form (fetch 200 or 404): form_id, form_name, and its changes: added, removed, then renamed."""
    lq = live_questions(listings).where(F.col("fetch_status").isin(200, 404))
    checked = resolved.select("form_id", "form_name", "fields").join(lq, "form_id", "inner")
    found = _changes_by_form(checked.where("fetch_status = 200"))
    deleted = F.array(F.struct(
        F.lit("removed").alias("change_type"), F.lit("*").alias("question_id"), F.col("form_name").alias("field_name"),
        F.lit("entire form deleted").alias("old_value"), F.lit(None).cast("string").alias("new_value")))
    changes = F.when(F.col("fetch_status") == 404, deleted).otherwise(F.coalesce("changes", F.array()))
    return checked.join(found, "form_id", "left").select("form_id", "form_name", changes.alias("changes"))


def schema_drift_check(resolved: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per detected change: added, then removed, then renamed, per form."""
    rows = explode_indexed(form_changes(resolved, listings), "changes", ["form_id"], pos="position", item="c")
    return rows.select("form_id", F.col("position").cast("int").alias("position"), *[F.col("c." + k).alias(k) for k in CHANGE_FIELDS])


def refreshed_registry(resolved: DataFrame, listings: DataFrame) -> DataFrame:
    """The registry with a rule for every live question, as the next version to store.

    Present rules keep their order and protection. Those whose question is gone are marked deprecated, and titles
    are brought up to date. New questions follow as redacted patient data, so that nothing is released before
    somebody has classified it. Forms that could not be fetched keep their rules as they are.
    """
    checked = live_questions(listings).where(F.col("fetch_status").isin(200, 404))
    live = _live_by_question(checked.join(resolved.select("form_id"), "form_id", "left_semi"))
    rules = explode_indexed(resolved, "fields", ["form_id"], item="rule").select(
        "form_id", F.col("rule.question_id").alias("question_id"), F.col("pos").alias("rule_pos"), "rule")
    met = rules.join(live, ["form_id", "question_id"], "full_outer").join(
        checked.select("form_id", F.lit(True).alias("fetched")).distinct(), "form_id", "left")
    new, title = F.col("rule_pos").isNull(), F.nullif("title", F.lit(""))
    values = {
        "question_id": F.col("question_id"),
        "field_name": F.when(new, F.coalesce(title, "question_id")).otherwise(F.col("rule.field_name")),
        "contains_phi": new | F.col("rule.contains_phi"),
        "deid_method": F.when(new, "redact").otherwise(F.col("rule.deid_method")),
        "question_text": F.when(new, F.col("title")).otherwise(F.coalesce(title, "rule.question_text")),
        "deprecated": F.col("live_pos").isNull() & F.col("fetched").isNotNull(),
    }
    field = F.struct(*[values.get(k, F.col(f"rule.{k}")).alias(k) for k in (*FIELD_KEYS, "deprecated")])
    ordered = F.array_sort(F.collect_list(F.struct(new.alias("new"), F.coalesce("rule_pos", "live_pos").alias("pos"), field.alias("field"))))
    fields = met.groupBy("form_id").agg(F.transform(ordered, lambda f: f["field"]).alias("fields"))
    return resolved.drop("fields").join(fields, "form_id", "left").withColumn("fields", F.coalesce("fields", F.array()))


def drift_report(resolved: DataFrame, listings: DataFrame, now) -> DataFrame:
    """One row per checked form with its ordered changes, including unchanged forms."""
    fc = form_changes(resolved, listings)
    return fc.select(
        "form_id",
        "form_name",
        F.lit(now).cast("timestamp").alias("checked_at"),
        (F.size("changes") > 0).alias("has_changes"),
        F.size("changes").cast("int").alias("change_count"),
        "changes",
    )


def drift_alert_digest(report: DataFrame) -> DataFrame:
    """One alert text block per form whose schema changed."""

    def line(c):
        return (
            F.when(c["change_type"] == "added",
                   F.format_string("  + ADDED   question '%s': '%s'", c["question_id"], c["new_value"]))
            .when(c["change_type"] == "removed",
                  F.format_string("  - REMOVED question '%s': '%s'", c["question_id"], c["old_value"]))
            .when(c["change_type"] == "renamed",
                  F.format_string("  ~ RENAMED question '%s': '%s' -> '%s'",
                                  c["question_id"], c["old_value"], c["new_value"]))
        )

    head = F.format_string(
        "Schema changes detected for form '%s' (%s) at %s:",
        F.col("form_name"), F.col("form_id"), iso_utc_text(F.col("checked_at")),
    )
    body = F.array_join(F.transform("changes", lambda c: F.concat(F.lit("\n"), line(c))), "")
    return report.where("has_changes").select("form_id", F.concat(head, body).alias("message"))

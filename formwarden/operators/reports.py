"""Response reports over stored layers and ingest outcomes.

Shares are computed by joining value counts to per-field totals rather than
with a window over all values of a field: a free-text or hashed field of a
popular form has as many values as responses, and a window would gather them
in one task. The totals table has one row per field and is broadcast by
adaptive execution when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import inline_rows
from formwarden.functions.text import parse_iso_utc
from formwarden.sources.layer_store import stored_fields


def _value_shares(rows: DataFrame, keys, value: str = "value") -> DataFrame:
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("answers"))
    totals = counts.groupBy(*[F.col(k).alias("_t_" + k) for k in keys]).agg(F.sum("answers").alias("_total"))
    cond = [F.col(k).eqNullSafe(F.col("_t_" + k)) for k in keys]
    return counts.join(totals, cond, "inner").select(
        *keys, value, "answers", (F.col("answers") / F.col("_total")).alias("share"),
    )


def answer_breakdown(normalized: DataFrame) -> DataFrame:
    """Count and share of each stored value per form and field."""
    return _value_shares(normalized, ["form_id", "field_name"])


def answer_distribution(curated_rows: DataFrame) -> DataFrame:
    """Count and share of each de-identified value per form and field."""
    fields = inline_rows(curated_rows, "fields", ["form_id"]).select("form_id", "field_name", "value")
    return _value_shares(fields, ["form_id", "field_name"])


def _valid_email():
    return ~F.col("respondent_email").isin("", "None") & F.col("respondent_email").isNotNull()


def response_counts(layer: DataFrame) -> DataFrame:
    """Stored rows, distinct responses and distinct respondents (by hashed e-mail) per form."""
    return layer.groupBy("form_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct(F.when(_valid_email(), F.sha2(F.col("respondent_email"), 256))).alias("respondents"),
    )


def distinct_respondents_approx(layer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondents per form with a HyperLogLog++ sketch.

    Distinct e-mails and distinct e-mail hashes have the same count, so the
    sketch reads the e-mail directly and skips hashing every row.
    """
    return layer.groupBy("form_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.approx_count_distinct(F.when(_valid_email(), F.col("respondent_email")), rsd).alias("respondents_approx"),
    )


GRAINS = ("day", "week", "month")


def response_trend(layer: DataFrame, grain: str = "day") -> DataFrame:
    """Stored rows per form per day, week (from Monday) or month of event time."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    t = F.coalesce(parse_iso_utc(F.col("submitted_at")), parse_iso_utc(F.col("ingested_at")))
    return (
        layer.select("form_id", F.date_trunc(grain, t).alias("period_start"))
        .groupBy("form_id", "period_start")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def ingest_outcome_summary(outcome_rows: DataFrame) -> DataFrame:
    """Outcome counts per form and code, with first and last receipt.

    outcome_rows: ingest outcomes carrying received_at.
    """
    return outcome_rows.groupBy("form_id", "status_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """The names in order, numbered from 2 where one is taken already, upper and lower case alike."""
    used, out = {name.lower() for name in taken}, []
    for name in names:
        unique, number = name, 2
        while unique.lower() in used:
            unique, number = f"{name}_{number}", number + 1
        used.add(unique.lower())
        out.append(unique)
    return out


def responses_wide(layer: DataFrame, resolved: DataFrame, form_id: str,
                   since=None, until=None, answer_filters=None) -> DataFrame:
    """One row per stored response of one form, one column per registered field.

    Columns come from the registry's field list for the form, so a field added
    later reads null for older responses. Each stored row is widened on its
    own (a map lookup per field), so there is no shuffle. Rows can be limited
    to an event-time range [since, until) and to exact answers given as
    {field_name: value}.

    Column names differ in more than case: a field whose name is taken, by a
    column before it or by one of the response itself, gets a number.
    """
    names = [
        r["field_name"]
        for r in resolved.where(F.col("form_id") == form_id)
        .select(F.explode("fields").alias("f"))
        .select("f.field_name")
        .where(F.col("field_name").isNotNull())
        .distinct()
        .orderBy("field_name")
        .collect()
    ]
    rows = layer.where(F.col("form_id") == form_id)
    answers = F.map_from_entries(
        F.transform(
            F.filter(stored_fields(F.col("fields_json")), lambda f: f["field_name"].isNotNull()),
            lambda f: F.struct(f["field_name"], f["value"]),
        )
    )
    t = F.coalesce(parse_iso_utc(F.col("submitted_at")), parse_iso_utc(F.col("ingested_at")))
    wide = rows.select(
        "form_id", "target_table", "response_id", "respondent_email",
        parse_iso_utc(F.col("submitted_at")).alias("submitted_at"),
        parse_iso_utc(F.col("ingested_at")).alias("ingested_at"),
        t.alias("event_time"),
        answers.alias("_answers"),
    )
    for field, value in (answer_filters or {}).items():
        wide = wide.where(F.col("_answers")[F.lit(field)] == F.lit(value))
    fixed = [c for c in wide.columns if c != "_answers"]
    columns = distinct_names(names, fixed)
    wide = wide.select(*fixed, *[F.col("_answers")[F.lit(n)].alias(c) for n, c in zip(names, columns)])
    if since is not None:
        wide = wide.where(F.col("event_time") >= F.lit(since).cast("timestamp"))
    if until is not None:
        wide = wide.where(F.col("event_time") < F.lit(until).cast("timestamp"))
    return wide

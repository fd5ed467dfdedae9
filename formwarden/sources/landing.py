"""Landing: raw request bodies posted for response ingest.

The landing table holds (seq, received_at, body). Each body is parsed once
into a VARIANT; type checks and field reads work on that value. Pass-through
answers are read in document order from a map, because a VARIANT object
keeps its keys sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import with_values
from formwarden.functions.text import (
    CHANGING_NUMBER,
    PASSTHROUGH_METADATA_KEYS,
    enclosed_json,
    is_text,
    loses_digits,
    object_entries,
    parse_iso_utc,
    quote_numbers,
    variant_text,
    whole_value,
)

ANSWER_TYPE = "array<struct<question_id:string,question:string,answer:string>>"

# What is read of a parsed body; a value of another shape than an array or object here reads as null.
BODY_TYPE = (
    "struct<form_id:variant,response_id:variant,submitted_at:variant,respondent_email:variant,"
    "answers:array<struct<question_id:variant,question:variant,answer:variant>>>"
)
BODY_COLUMNS = ("_form_id", "_response_id", "_submitted_at", "_respondent_email", "_answers")

# Validation failures, in the order they are checked.
VALIDATION_ERRORS = (
    "invalid_json",
    "not_object",
    "missing_form_id",
    "form_id_not_text",
    "answer_incomplete",
    "answer_not_text",
    "bad_submitted_at",
    "metadata_not_text",
)


def starts_with_brace(body):
    """The first non-blank character is '{' (only the head of a long body is scanned)."""
    head = F.regexp_replace(F.substring(body, 1, 256), r"^\s+", "")
    return F.when(head != "", F.substring(head, 1, 1) == "{").otherwise(body.rlike(r"^\s*\{"))


def _present(v):
    """Key present in the object (a JSON null still counts as present)."""
    return v.isNotNull()


def _null_or_missing(v):
    return v.isNull() | F.is_variant_null(v)


def _answer_item_incomplete(x):
    return x.isNull() | x["question_id"].isNull() | x["question"].isNull() | x["answer"].isNull()


def _answer_item_not_text(x):
    return ~(is_text(x["question_id"]) & is_text(x["question"]) & is_text(x["answer"]))


def _read_bodies(landing: DataFrame) -> DataFrame:
    """Add the parsed body `v`, whether it `is_object`, and its known keys (BODY_COLUMNS)."""
    # Each value comes out of a one-row generator. Predicates written later on
    # fields can then be pushed down only as far as these values, never into
    # the parse itself, so each body is parsed once.
    df = with_values(landing, _items=enclosed_json(F.col("body")))
    df = with_values(df, v=whole_value(F.col("_items")), _brace=starts_with_brace(F.col("body")))
    is_object = F.col("v").isNotNull() & F.col("_brace")
    keys = F.inline_outer(F.array(F.try_variant_get("v", "$", BODY_TYPE))).alias(*BODY_COLUMNS)
    return df.select(*landing.columns, "v", is_object.alias("is_object"), keys)


def _validation_error():
    """The first validation failure of a body from _read_bodies, null when it is valid."""
    v = F.col("v")
    fid, rid, sub, mail, items = (F.col(c) for c in BODY_COLUMNS)
    answers_bad_shape = items.isNull() & _present(F.variant_get(v, "$.answers", "variant"))
    sub_bad = _present(sub) & ~F.is_variant_null(sub) & (
        ~is_text(sub) | parse_iso_utc(F.variant_get(sub, "$", "string")).isNull()
    )
    meta_bad = (_present(rid) & ~is_text(rid)) | (_present(mail) & ~is_text(mail))
    return (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(_null_or_missing(fid), F.lit("missing_form_id"))
        .when(~is_text(fid), F.lit("form_id_not_text"))
        .when(
            answers_bad_shape | F.coalesce(F.exists(items, _answer_item_incomplete), F.lit(False)),
            F.lit("answer_incomplete"),
        )
        .when(F.coalesce(F.exists(items, _answer_item_not_text), F.lit(False)), F.lit("answer_not_text"))
        .when(sub_bad, F.lit("bad_submitted_at"))
        .when(meta_bad, F.lit("metadata_not_text"))
    )


def validate_bodies(landing: DataFrame) -> DataFrame:
    """Add the parsed body `v` and the first validation failure `error` (null when valid)."""
    return _read_bodies(landing).withColumn("error", _validation_error()).drop("is_object", *BODY_COLUMNS)


def _passthrough_answers(body):
    """Answers of a pass-through body, in document order, metadata keys skipped and numbers as written."""

    def kept(text, kind):
        read = object_entries(F.from_json(text, f"struct<raw_response: map<string, {kind}>>")["raw_response"])
        return F.filter(read, lambda e: ~e["key"].isin(*PASSTHROUGH_METADATA_KEYS) & ~e["key"].startswith("@"))

    # Only bodies with numbers that parsing may change are read a second time, with their numbers as strings.
    quoted = F.when(body.rlike(CHANGING_NUMBER), quote_numbers(body))
    entries = F.transform(
        kept(body, "variant"),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), F.schema_of_variant(e["value"]).alias("kind")))
    return F.zip_with(
        entries, F.coalesce(kept(quoted, "string"), F.array()),
        lambda e, written: F.struct(
            e["key"].alias("question_id"), e["key"].alias("question"),
            F.when(loses_digits(e["value"], e["kind"]), written["value"])
            .otherwise(variant_text(e["value"], e["kind"])).alias("answer"),
        ),
    )


def _metadata_text(value, body, key):
    """A metadata value of a pass-through body as text, '' when missing or null, numbers as written."""
    written = F.try_variant_get(F.try_parse_json(quote_numbers(body)), f"$.raw_response.{key}", "string")
    return F.when(_null_or_missing(value), F.lit("")).when(loses_digits(value), written).otherwise(variant_text(value))


def parse_submissions(landing: DataFrame) -> DataFrame:
    """Typed submissions for every landing row.

    Columns: seq, received_at, body, v, error, valid_json, is_object,
    form_id, passthrough, answers, respondent_email, submitted_at,
    response_id. Rows that are not JSON objects keep null fields.
    """
    v, obj, passthrough = (F.col(c) for c in ("v", "is_object", "passthrough"))
    df = with_values(_read_bodies(landing), error=_validation_error(),
                     direct=F.when(obj, F.try_variant_get(v, "$.answers", ANSWER_TYPE)))
    direct_empty = F.coalesce(F.size("direct"), F.lit(0)) <= 0
    raw_map = F.try_variant_get(v, "$.raw_response", "map<string,variant>")
    df = with_values(df, passthrough=obj & direct_empty & (F.coalesce(F.size(raw_map), F.lit(0)) > 0))
    answers = F.when(passthrough, _passthrough_answers(F.col("body"))).otherwise(
        F.coalesce("direct", F.array().cast(ANSWER_TYPE))
    )
    df = with_values(df, answers=F.when(obj, answers), **{
        f"_{key}": F.when(passthrough, F.variant_get(v, f"$.raw_response.{key}", "variant")) for key in ("responder", "responseId")})

    def text(key):
        return F.when(is_text(F.col(f"_{key}")), F.variant_get(F.col(f"_{key}"), "$", "string"))

    response_id = (
        F.when(F.coalesce(text("response_id"), F.lit("")) != "", text("response_id"))
        .when(passthrough, _metadata_text(F.col("_responseId"), F.col("body"), "responseId"))
        .otherwise(F.lit(""))
    )
    email = F.when(passthrough, _metadata_text(F.col("_responder"), F.col("body"), "responder")).otherwise(
        F.coalesce(text("respondent_email"), F.lit("")))
    submitted = F.coalesce(parse_iso_utc(text("submitted_at")), F.col("received_at"))
    return df.select(
        "seq",
        "received_at",
        "body",
        "v",
        "error",
        "is_object",
        F.when(obj, text("form_id")).alias("form_id"),
        "passthrough",
        "answers",
        F.when(obj, email).alias("respondent_email"),
        F.when(obj, submitted).alias("submitted_at"),
        F.when(obj, response_id).alias("response_id"),
    )

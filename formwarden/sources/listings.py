"""Exports fetched from the form service and the lakehouse workspace service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import inline_rows

QUESTION_LIST = "struct<value: array<struct<id:string,title:string,type:string>>>"
ASSIGNMENT_LIST = (
    "struct<value: array<struct<principal: struct<id:string,type:string,displayName:string>, role:string>>>"
)


def fetch_class(status):
    return (
        F.when(status == 200, "ok")
        .when(status == 404, "not_found")
        .when(status == 403, "denied")
        .otherwise("error")
    )


def live_questions(listings: DataFrame) -> DataFrame:
    """Per listing: form_id, fetch_status, fetch_class and the question array
    (items without an id dropped; missing title or type read as '')."""
    items = F.from_json("body", QUESTION_LIST)["value"]
    questions = F.filter(
        F.transform(
            items,
            lambda q, i: F.struct(
                i.cast("int").alias("pos"),
                q["id"].alias("id"),
                F.coalesce(q["title"], F.lit("")).alias("title"),
                F.coalesce(q["type"], F.lit("")).alias("type"),
            ),
        ),
        lambda q: q["id"].isNotNull(),
    )
    return listings.select(
        "form_id",
        "fetch_status",
        fetch_class(F.col("fetch_status")).alias("fetch_class"),
        F.when(F.col("fetch_status") == 200, F.coalesce(questions, F.array())).alias("questions"),
    )


def live_question_scan(listings: DataFrame) -> DataFrame:
    """One row per live question of each fetched form; one row per failed fetch."""
    lq = live_questions(listings)
    ok = inline_rows(lq.where(F.col("fetch_class") == "ok"), "questions", ["form_id", "fetch_class"])
    failed = lq.where(F.col("fetch_class") != "ok").select(
        "form_id",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("type"),
        "fetch_class",
    )
    return ok.select("form_id", "pos", "id", "title", "type", "fetch_class").unionByName(failed)


def assignments(listings: DataFrame) -> DataFrame:
    """Per workspace: its role assignments as an array of
    (pos, principal_id, principal_type, display_name, role), missing values as ''."""
    items = F.coalesce(F.from_json("body", ASSIGNMENT_LIST)["value"], F.array())
    return listings.select(
        "workspace_id",
        F.transform(
            items,
            lambda a, i: F.struct(
                i.cast("int").alias("pos"),
                F.coalesce(a["principal"]["id"], F.lit("")).alias("principal_id"),
                F.coalesce(a["principal"]["type"], F.lit("")).alias("principal_type"),
                F.coalesce(a["principal"]["displayName"], F.lit("")).alias("display_name"),
                F.coalesce(a["role"], F.lit("")).alias("role"),
            ),
        ).alias("assignments"),
    )


def role_assignment_scan(listings: DataFrame) -> DataFrame:
    """One row per role assignment of each workspace."""
    return inline_rows(assignments(listings), "assignments", ["workspace_id"])

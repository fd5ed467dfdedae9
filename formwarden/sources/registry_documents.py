"""The registry as JSON documents: reading them back, comparing saves, and export.

A document is an object whose `forms` is a list of form entries. Anything else
counts as unreadable. Entries without a text form id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.text import is_text, json_text, parse_whole_json
from formwarden.operators.ordering import ordered_position
from formwarden.sources.registry import FIELD_KEYS

FIELDS_TYPE = "array<struct<{}>>".format(
    ",".join(f"{k}:{'boolean' if k == 'contains_phi' else 'string'}" for k in FIELD_KEYS)
)


def _text(entry, key: str):
    return json_text(F.variant_get(entry, f"$.{key}", "variant"))


def document_forms(documents: DataFrame) -> DataFrame:
    """(version, saved_at, forms): the list of form entries, null for an unreadable document."""
    forms = F.try_variant_get(parse_whole_json(F.col("document")), "$.forms", "array<variant>")
    return documents.select("version", "saved_at", forms.alias("forms"))


def _entries(forms: DataFrame) -> DataFrame:
    """One row per form entry, with its place in the list from 1 as seq."""
    listed = forms.select("version", F.posexplode("forms").alias("pos", "entry"))
    listed = listed.where(is_text(F.variant_get("entry", "$.form_id", "variant")))
    return listed.select(
        "version",
        (F.col("pos") + 1).cast("bigint").alias("seq"),
        _text(F.col("entry"), "form_id").alias("form_id"),
        F.coalesce(_text(F.col("entry"), "status"), F.lit("active")).alias("status"),
        "entry",
    )


def restore_registry(documents: DataFrame, version: int | None = None) -> DataFrame:
    """The registry table of one document (default: the newest readable one). Fails when there is none."""
    readable = document_forms(documents).where("forms is not null")
    if version is not None:
        readable = readable.where(F.col("version") == version)
    newest = readable.agg(F.max("version")).first()[0]
    if newest is None:
        raise ValueError("no readable registry document")

    def field(item):
        flag = F.coalesce(F.try_variant_get(item, "$.contains_phi", "boolean"), F.lit(False))
        return F.struct(*[(flag if k == "contains_phi" else _text(item, k)).alias(k) for k in FIELD_KEYS])

    items = F.try_variant_get("entry", "$.fields", "array<variant>")
    return _entries(readable.where(F.col("version") == newest)).select(
        "seq",
        "form_id",
        _text(F.col("entry"), "form_name").alias("form_name"),
        _text(F.col("entry"), "target_table").alias("target_table"),
        "status",
        F.coalesce(F.transform(items, field), F.array().cast(FIELDS_TYPE)).alias("fields"),
    )


def registry_document(registry: DataFrame) -> DataFrame:
    """The whole registry as one JSON document, forms in seq order."""
    entry = F.struct("seq", F.struct("form_id", "form_name", "target_table", "status", "fields").alias("form"))
    forms = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["form"])
    return registry.agg(F.to_json(F.struct(forms.alias("forms"))).alias("document"))


def registry_versions(documents: DataFrame) -> DataFrame:
    """What each save changed against the readable save before it, and how many forms it holds."""
    forms = document_forms(documents)
    places = ordered_position(forms.where("forms is not null").select("version"), ["version"])
    entries = _entries(forms)
    states = entries.groupBy("version", "form_id").agg(
        F.count(F.lit(1)).alias("entries"), (F.max_by("status", "seq") == "active").alias("active")
    ).join(F.broadcast(places), "version")
    before = states.select((F.col("position") + 1).alias("position"), "form_id", F.col("active").alias("was_active"))
    changed = states.join(before, ["position", "form_id"], "full").groupBy("position").agg(
        F.sum("entries").alias("entries"),
        F.count("active").alias("forms"),
        F.count_if(F.col("was_active").isNull()).alias("registered"),
        F.count_if(F.col("active") & ~F.col("was_active")).alias("activated"),
        F.count_if(F.col("active").isNull()).alias("removed"),
    )
    counts = ["entries", "forms", "registered", "activated", "removed"]
    known = places.join(changed, "position", "left").select(
        "version", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    kinds = {"registration": "registered", "activation": "activated", "removal": "removed"}
    changes = F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(kind)) for kind, c in kinds.items()]))
    return documents.select("version", "saved_at").join(known, "version", "left").select(
        "version", "saved_at", *counts, F.when(F.col("entries").isNotNull(), changes).alias("changes")
    )

"""Reading stored layers.

The legacy writer stored six text columns plus the table name, with answers
as one JSON text `[{"field_name", "value"}]`. The current writer stores typed
times and a native `fields` array with positions and question ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import inline_rows
from formwarden.functions.text import json_text, parse_iso_utc, parse_whole_json

LEGACY_COLUMNS = (
    "target_table", "response_id", "form_id", "submitted_at", "respondent_email", "ingested_at", "fields_json",
)


def stored_items(fields_json):
    """The stored answer list as array<variant>; null when the text is not a JSON list."""
    return F.try_variant_get(parse_whole_json(fields_json), "$", "array<variant>")


def stored_fields(fields_json):
    """The stored answer list as array<struct<pos, field_name, value>> (text values)."""
    return F.transform(
        stored_items(fields_json),
        lambda e, i: F.struct(
            i.cast("int").alias("pos"),
            json_text(F.variant_get(e, "$.field_name", "variant")).alias("field_name"),
            json_text(F.variant_get(e, "$.value", "variant")).alias("value"),
        ),
    )


def raw_layer_normalize(layer: DataFrame) -> DataFrame:
    """One row per stored answer, the inverse of the layer writer."""
    rows = layer.select(
        "form_id",
        "target_table",
        "response_id",
        "respondent_email",
        parse_iso_utc(F.col("submitted_at")).alias("submitted_at"),
        parse_iso_utc(F.col("ingested_at")).alias("ingested_at"),
        stored_fields(F.col("fields_json")).alias("_fields"),
    )
    keep = ["form_id", "target_table", "response_id", "respondent_email", "submitted_at", "ingested_at"]
    return inline_rows(rows, "_fields", keep)


def layer_snapshot(layer: DataFrame, as_of) -> DataFrame:
    """Rows of an append-only layer as it stood at as_of (ingested at or before it)."""
    t = parse_iso_utc(F.col("ingested_at"))
    return layer.where(t <= F.lit(as_of).cast("timestamp")).select(*LEGACY_COLUMNS)


def expired(now, months: int):
    """True for rows ingested before now minus the given calendar months.
    Rows whose ingest time cannot be read are kept."""
    if months is None:
        raise ValueError("months is required: the retention period has no default")
    cutoff = F.lit(now).cast("timestamp") - F.make_ym_interval(F.lit(0), F.lit(int(months)))
    return F.coalesce(parse_iso_utc(F.col("ingested_at")) < cutoff, F.lit(False))


def retention_sweep(layer: DataFrame, now, months: int) -> DataFrame:
    """Every row with `expired`."""
    return layer.select(*LEGACY_COLUMNS, expired(now, months).alias("expired"))


def legacy_to_current(layer: DataFrame) -> DataFrame:
    """Legacy rows in the current layout: typed times, native fields, without seq and question ids."""
    fields = F.transform(
        stored_fields(F.col("fields_json")),
        lambda f: F.struct(
            f["pos"].alias("pos"),
            f["field_name"].alias("field_name"),
            f["value"].alias("value"),
        ),
    )
    return layer.select(
        "target_table",
        "response_id",
        "form_id",
        parse_iso_utc(F.col("submitted_at")).alias("submitted_at"),
        "respondent_email",
        parse_iso_utc(F.col("ingested_at")).alias("ingested_at"),
        fields.alias("fields"),
    )

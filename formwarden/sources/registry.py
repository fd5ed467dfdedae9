"""The form registry: scanning, resolving and the small-dimension join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.session import configure

# The field-rule struct as the library carries it.
FIELD_KEYS = (
    "question_id",
    "field_name",
    "contains_phi",
    "deid_method",
    "field_type",
    "question_text",
    "sensitivity",
    "granularity",
)

# Largest dimension that is shipped to every task as a broadcast, in rows and
# in bytes of its rows written as JSON (a fair upper estimate of the in-memory
# size). Larger registries are joined with a shuffle; adaptive execution
# splits partitions of popular forms.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _normalised_field(f):
    return F.struct(
        *[
            (F.coalesce(f[k], F.lit(False)) if k == "contains_phi" else f[k]).alias(k)
            for k in FIELD_KEYS
        ]
    )


def with_all_field_keys(registry: DataFrame) -> DataFrame:
    present = set(registry.schema["fields"].dataType.elementType.fieldNames())
    missing = [k for k in FIELD_KEYS if k not in present]
    if not missing:
        return registry
    fill = {k: F.lit(None).cast("boolean" if k == "contains_phi" else "string") for k in missing}
    return registry.withColumn(
        "fields",
        F.transform(
            "fields",
            lambda f: F.struct(*[(f[k] if k in present else fill[k]).alias(k) for k in FIELD_KEYS]),
        ),
    )


def last_entry_per_question(fields):
    """Keep, for each question id, only its last entry, where that entry stands.

    Of repeated map keys the last value stays, which is the place of the last entry."""
    places = F.transform(fields, lambda f, i: F.struct(F.coalesce(F.concat(F.lit("="), f["question_id"]), F.lit("")), i))
    return F.transform(F.array_sort(F.map_values(F.map_from_entries(places))), lambda i: F.get(fields, i))


def resolve_registry(registry: DataFrame) -> DataFrame:
    """One effective entry per form id.

    The entry with the greatest seq wins; a null status means active; a null
    PHI flag means false; among repeated question ids the last entry wins.
    Adds the rule lookup map, field count, PHI flag and duplicate count.

    The aggregation is a hash aggregate with map-side combining, so a form id
    repeated many times never gathers its rows in one task.
    """
    configure(registry.sparkSession)  # repeated map keys keep their last value
    registry = with_all_field_keys(registry)
    entry = F.struct("seq", "form_name", "target_table", "status", "fields")
    resolved = registry.groupBy("form_id").agg(
        F.max_by(entry, F.col("seq")).alias("e"), (F.count(F.lit(1)) - 1).alias("duplicates")
    )
    fields = F.transform(last_entry_per_question(F.col("e.fields")), _normalised_field)
    return (
        resolved.select(
            "form_id",
            F.col("e.seq").alias("seq"),
            F.col("e.form_name").alias("form_name"),
            F.col("e.target_table").alias("target_table"),
            F.coalesce(F.col("e.status"), F.lit("active")).alias("status"),
            F.coalesce(fields, F.array().cast(
                "array<struct<question_id:string,field_name:string,contains_phi:boolean,"
                "deid_method:string,field_type:string,question_text:string,sensitivity:string,"
                "granularity:string>>")).alias("fields"),
            "duplicates",
        )
        .withColumn("field_count", F.size("fields").cast("int"))
        .withColumn("has_phi", F.exists("fields", lambda f: f["contains_phi"]))
    )


def rule_map(fields):
    """question_id -> rule, for lookups inside array lambdas."""
    keyed = F.filter(fields, lambda f: f["question_id"].isNotNull())
    return F.map_from_entries(F.transform(keyed, lambda f: F.struct(f["question_id"].alias("k"), f.alias("v"))))


def dimension_size(dim: DataFrame) -> tuple[int, int]:
    """(rows, bytes of the rows written as JSON), measured in one job."""
    row = dim.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns)))), F.lit(0)).alias("b"),
    ).first()
    return int(row["n"]), int(row["b"])


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when
    its measured size is under both limits."""
    n, size = dimension_size(dim)
    if n <= row_limit and size <= byte_limit:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)

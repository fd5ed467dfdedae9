"""De-identification beyond the ingest defaults: reversible encryption,
configurable generalisation, masking and removal, sensitivity classes, and
PHI suggestions for unclassified questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.functions.deid import GENERALIZED, band, trimmed_integer
from formwarden.operators.ingest import answers_with_rules

# The granularity a quasi-identifier gets when its rule names none.
DEFAULT_GRANULARITY = {"date": "month", "age": "decade", "postal": "prefix_3"}


def _protected(admitted: DataFrame, methods) -> DataFrame:
    a = answers_with_rules(admitted)
    r = F.col("rule")
    return a.where(r.isNotNull() & F.coalesce(r["contains_phi"], F.lit(False)) & r["deid_method"].isin(*methods))


def deid_encrypt(admitted: DataFrame, key: str) -> DataFrame:
    """AES-GCM encryption of protected answers whose rule asks for it.

    The output is base64 of nonce, ciphertext and tag; `recovered` decrypts it
    again with the same key (null under a wrong key). Nonces are random, so
    equal values encrypt differently.
    """
    _check_key(key)
    rows = _protected(admitted, ["encrypt"])
    enc = F.base64(F.aes_encrypt(F.col("answer"), _secret(key), F.lit("GCM")))
    out = rows.select("seq", "pos", "form_id", F.col("rule.field_name").alias("field_name"), enc.alias("encrypted"))
    return out.withColumn("recovered", decrypt(F.col("encrypted"), key))


def decrypt(encrypted, key: str):
    """Inverse of deid_encrypt; null when the key does not fit or the text is damaged."""
    return F.try_aes_decrypt(F.unbase64(encrypted), _secret(key), F.lit("GCM")).cast("string")


def _secret(key: str) -> Column:
    """The key as the value of a one-row table, so that query plans and event logs do not show it."""
    return SparkSession.active().createDataFrame([(key,)], "secret string").scalar()


def _check_key(key: str):
    if len(key.encode("utf-8")) not in (16, 24, 32):
        raise ValueError("key must be 16, 24 or 32 bytes")


def reidentify(encrypted: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    """Decrypt the requested (seq, field_name) pairs; absent pairs or a wrong key give null.

    requests: a DataFrame of (seq, field_name), duplicates allowed.
    """
    _check_key(key)
    wanted = requests.select("seq", "field_name").distinct()
    first = encrypted.groupBy("seq", "field_name").agg(F.min_by("encrypted", F.col("pos")).alias("encrypted"))
    return wanted.join(first, ["seq", "field_name"], "left").select(
        "seq", "field_name", decrypt(F.col("encrypted"), key).alias("value")
    )


def generalize_level(value, field_type, granularity):
    """Generalise by a chosen granularity; values or settings that do not fit give the marker."""
    ym = value.rlike(r"^[0-9]{4}-[0-9]{2}")
    year = F.substring(value, 1, 4)
    month = F.substring(value, 6, 2).cast("int")
    date = (
        F.when(~ym, F.lit(GENERALIZED))
        .when(granularity == "year", year)
        .when(granularity == "month", F.substring(value, 1, 7))
        .when(granularity == "quarter", F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string")))
        .otherwise(F.lit(GENERALIZED))
    )
    n = trimmed_integer(value)
    age = (
        F.when(n.isNull(), F.lit(GENERALIZED))
        .when(granularity == "decade", band(n, 10))
        .when(granularity == "range_5", band(n, 5))
        .otherwise(F.lit(GENERALIZED))
    )
    compact = F.upper(F.regexp_replace(value, r"(?U)\s+", ""))

    def prefix(k):
        return F.when(F.char_length(compact) >= k, F.substring(compact, 1, k)).otherwise(F.lit(GENERALIZED))

    postal = (
        F.when(granularity == "prefix_3", prefix(3))
        .when(granularity == "prefix_4", prefix(4))
        .otherwise(F.lit(GENERALIZED))
    )
    return (
        F.when(field_type == "date", date)
        .when(field_type == "age", age)
        .when(field_type == "postal", postal)
        .otherwise(F.lit(GENERALIZED))
    )


def deid_generalize_levels(admitted: DataFrame) -> DataFrame:
    """Protected answers generalised to their rule's granularity."""
    rows = _protected(admitted, ["generalize"]).where(F.col("rule.granularity").isNotNull())
    r = F.col("rule")
    return rows.select(
        "seq", "pos", "form_id", r["field_name"].alias("field_name"), r["granularity"].alias("granularity"),
        generalize_level(F.col("answer"), r["field_type"], r["granularity"]).alias("value"),
    )


def deid_mask_remove(admitted: DataFrame, mask_text: str | None = None) -> DataFrame:
    """Mask protected answers (one '*' per character, or a fixed text) or drop them."""
    rows = _protected(admitted, ["mask", "remove"])
    method = F.col("rule.deid_method")
    masked = F.lit(mask_text) if mask_text is not None else F.repeat(F.lit("*"), F.char_length("answer"))
    return rows.select(
        "seq", "pos", "form_id", F.col("rule.field_name").alias("field_name"),
        F.when(method == "mask", masked).alias("value"),
        (method == "remove").alias("removed"),
    )


def sensitivity_rules(resolved: DataFrame, link_records: bool = True) -> DataFrame:
    """Concrete rules from documented sensitivity classes, with conflicts against existing methods."""
    f = resolved.select("form_id", F.explode("fields").alias("f")).where(F.col("f.sensitivity").isNotNull())
    s = F.col("f.sensitivity")
    ftype = F.col("f.field_type")
    quasi_method = F.when(ftype.isin("date", "age", "postal"), "generalize").otherwise("redact")
    method = (
        F.when(s == "direct_identifier", F.lit("hash" if link_records else "redact"))
        .when(s == "quasi_identifier", quasi_method)
        .when(s == "non_sensitive", F.lit("none"))
    )
    phi = (
        F.when(s.isin("direct_identifier", "quasi_identifier"), F.lit(True))
        .when(s == "non_sensitive", F.lit(False))
    )
    default_gran = F.lit(None).cast("string")
    for t, g in DEFAULT_GRANULARITY.items():
        default_gran = F.when(ftype == t, F.lit(g)).otherwise(default_gran)
    existing = F.col("f.deid_method")
    return f.select(
        "form_id",
        F.col("f.question_id").alias("question_id"),
        s.alias("sensitivity"),
        phi.alias("contains_phi"),
        method.alias("deid_method"),
        F.coalesce(F.col("f.granularity"), default_gran).alias("granularity"),
        (existing.isNotNull() & ~existing.eqNullSafe(method)).alias("conflicts"),
    )

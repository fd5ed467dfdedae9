"""De-identification expressions.

Every helper takes and returns Columns, so the work runs inside the JVM as
part of whole-stage code generation or array lambdas; there is no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers written in place of protected values.
REDACTED = "[REDACTED]"
GENERALIZED = "[GENERALIZED]"

# A value that starts with a year and month, e.g. 2024-01-15 or 2024-01.
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}"
# An integer after trimming white space (Unicode white space counts), sign allowed.
_INTEGER = r"(?U)^\s*[+-]?[0-9]+\s*$"


def deid_hash(value: Column) -> Column:
    """Unsalted SHA-256 of the UTF-8 text, lower-case hex; keeps records linkable."""
    return F.sha2(value, 256)


def deid_redact(value: Column) -> Column:
    """Replace every value, even the empty text, with the redaction marker."""
    return F.lit(REDACTED)


def trimmed_integer(value: Column) -> Column:
    """The value as a number of up to 38 digits when it is an integer after trimming, else null."""
    digits = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    return F.when(value.rlike(_INTEGER), digits.try_cast("decimal(38,0)"))


def band(n: Column, width: int) -> Column:
    """Floor an integer to a band of the given width: 34 -> '30-39', -5 -> '-10--1'."""
    low = n - F.pmod(n, F.lit(width))
    return F.concat(low.cast("string"), F.lit("-"), (low + F.lit(width - 1)).cast("string"))


# Policies. "compat" applies the rules exactly as the ingest service always
# has; "safe" closes the gaps where that lets protected text through:
# unknown or missing methods on PHI fields redact, values a generalisation
# cannot read become the marker, and curated rows carry a hashed e-mail.
POLICIES = ("compat", "safe")


def check_policy(policy: str) -> bool:
    """True for the safe policy; raises on an unknown name."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    return policy == "safe"


def generalize_date(value: Column, safe: bool = False) -> Column:
    """Keep a leading YYYY-MM, with no calendar check; anything else passes
    through (or becomes the marker under the safe policy)."""
    other = F.lit(GENERALIZED) if safe else value
    return F.when(value.rlike(_YEAR_MONTH), F.substring(value, 1, 7)).otherwise(other)


def generalize_age(value: Column, safe: bool = False) -> Column:
    """Integer ages become decade bands; other text passes through (or becomes
    the marker under the safe policy). Integers too long to band become the marker."""
    n = trimmed_integer(value)
    banded = F.when(n.isNotNull(), band(n, 10)).when(value.rlike(_INTEGER), F.lit(GENERALIZED))
    return banded.otherwise(F.lit(GENERALIZED) if safe else value)


def generalize(value: Column, field_type: Column, safe: bool = False) -> Column:
    """Pick the date or age rule by the field type; any other or null type gives the marker."""
    return (
        F.when(field_type == "date", generalize_date(value, safe))
        .when(field_type == "age", generalize_age(value, safe))
        .otherwise(F.lit(GENERALIZED))
    )


def apply_rule(value: Column, contains_phi: Column, method: Column, field_type: Column,
               safe: bool = False) -> Column:
    """The de-identified value of one answer under its rule.

    A method applies only when the field is flagged as PHI. An unknown or
    missing method leaves the value unchanged, or redacts it under the safe
    policy.
    """
    phi = F.coalesce(contains_phi, F.lit(False))
    return (
        F.when(~phi, value)
        .when(method == "hash", deid_hash(value))
        .when(method == "redact", F.lit(REDACTED))
        .when(method == "generalize", generalize(value, field_type, safe))
        .otherwise(F.lit(REDACTED) if safe else value)
    )

"""Workspace access audit: write-level roles held by anyone but the service
identity and the allowed administrators group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.arrays import explode_indexed, inline_rows
from formwarden.functions.deid import check_policy
from formwarden.sources.listings import assignments

DEFAULT_ALLOWED_GROUP = "IT-Admins"
DEFAULT_SERVICE_ID = "5f0c9e2a-7d41-4b8e-a3c6-0d9e8f1a2b3c"
WRITE_ROLES = ("Admin", "Member", "Contributor")


def _is_violation(a, allowed_group: str, service_id: str, group_type_required: bool = False):
    exempt_service = (a["principal_id"] == F.lit(service_id)) if service_id else F.lit(False)
    exempt_group = a["display_name"] == F.lit(allowed_group)
    if group_type_required:
        exempt_group = exempt_group & (a["principal_type"] == F.lit("Group"))
    return a["role"].isin(*WRITE_ROLES) & ~exempt_service & ~exempt_group


def _reason(a, allowed_group: str):
    return F.format_string(
        "Principal '%s' has '%s' role but is not in the allowed group '%s'",
        a["display_name"], a["role"], F.lit(allowed_group),
    )


def _with_violations(listings: DataFrame, allowed_group: str, service_id: str, policy: str = "compat") -> DataFrame:
    """Assignments with their violations. Under the safe policy the allowed
    group exempts a principal only when its type is Group, not a user who
    happens to carry the group's display name."""
    strict = check_policy(policy)
    df = assignments(listings)
    return df.withColumn(
        "violations",
        F.transform(
            F.filter("assignments", lambda a: _is_violation(a, allowed_group, service_id, strict)),
            lambda a: a.withField("reason", _reason(a, allowed_group)),
        ),
    )


def access_violations(listings: DataFrame, allowed_group: str = DEFAULT_ALLOWED_GROUP,
                      service_id: str = DEFAULT_SERVICE_ID, policy: str = "compat") -> DataFrame:
    """One row per assignment that breaks the access policy, with the reason."""
    return inline_rows(_with_violations(listings, allowed_group, service_id, policy), "violations",
                       ["workspace_id"])


def access_audit(listings: DataFrame, now, allowed_group: str = DEFAULT_ALLOWED_GROUP,
                 service_id: str = DEFAULT_SERVICE_ID) -> DataFrame:
    """Per workspace: assignment total, violation count, violators in order, verdict.

    Each listing row holds a whole workspace, so the audit is a per-row map
    with no shuffle.
    """
    df = _with_violations(listings, allowed_group, service_id)
    return df.select(
        "workspace_id",
        F.lit(now).cast("timestamp").alias("checked_at"),
        F.size("assignments").cast("bigint").alias("total_assignments"),
        F.size("violations").cast("bigint").alias("violation_count"),
        F.transform("violations", lambda a: a["display_name"]).alias("violators"),
        (F.size("violations") == 0).alias("is_compliant"),
        "violations",
    )


def access_alert_digest(audit: DataFrame) -> DataFrame:
    """The audit log lines per workspace, numbered from 0."""
    dash = "—"
    passed = F.array(
        F.struct(
            F.lit("INFO").alias("level"),
            F.format_string(
                f"RBAC audit PASSED for workspace %s {dash} %d assignments, 0 violations.",
                F.col("workspace_id"), F.col("total_assignments"),
            ).alias("message"),
        )
    )
    warnings = F.transform(
        "violations",
        lambda a: F.struct(
            F.lit("WARNING").alias("level"),
            F.format_string(
                "RBAC VIOLATION in workspace %s: %s (%s) has role '%s'. %s",
                F.col("workspace_id"), a["display_name"], a["principal_type"], a["role"], a["reason"],
            ).alias("message"),
        ),
    )
    summary = F.array(
        F.struct(
            F.lit("WARNING").alias("level"),
            F.format_string(
                f"RBAC audit FAILED for workspace %s {dash} %d violation(s) out of %d assignments.",
                F.col("workspace_id"), F.col("violation_count"), F.col("total_assignments"),
            ).alias("message"),
        )
    )
    lines = F.when(F.col("is_compliant"), passed).otherwise(F.concat(warnings, summary))
    return explode_indexed(audit, lines, ["workspace_id"], pos="line", item="l").select(
        "workspace_id", F.col("line").cast("int").alias("line"), F.col("l.level").alias("level"),
        F.col("l.message").alias("message"),
    )

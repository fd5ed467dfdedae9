"""Scheduled audits that keep a history: each run appends its results with the check time.

- drift: the change table, and the forms that could not be checked (fetch
  denied, failed or missing) with their reason; a form that cannot be
  checked never fails the run.
- access: the violation table and the per-workspace report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.operators import access, drift
from formwarden.sources.listings import live_questions

log = logging.getLogger(__name__)


def _append(df: DataFrame, path: str):
    df.write.mode("append").partitionBy("check_date").parquet(path)


def run_drift_audit(spark: SparkSession, resolved: DataFrame, listings: DataFrame, out: str, now) -> dict:
    """Append this run's changes to out/changes and unchecked forms to out/skipped."""
    checked_at = F.lit(now).cast("timestamp")
    changes = drift.schema_drift_check(resolved, listings).withColumn("checked_at", checked_at)
    fetched = live_questions(listings).select("form_id", "fetch_status", "fetch_class")
    skipped = (
        resolved.select("form_id", "form_name")
        .join(fetched, "form_id", "left")
        .where(F.col("fetch_status").isNull() | ~F.col("fetch_status").isin(200, 404))
        .select("form_id", "form_name", F.coalesce("fetch_class", F.lit("no_listing")).alias("reason"),
                checked_at.alias("checked_at"))
    )
    day = F.to_date(F.col("checked_at"))
    _append(changes.withColumn("check_date", day), f"{out}/changes")
    _append(skipped.withColumn("check_date", day), f"{out}/skipped")
    n_skipped = spark.read.parquet(f"{out}/skipped").where(F.col("checked_at") == checked_at).count()
    if n_skipped:
        log.warning("schema drift check skipped %d form(s); see %s/skipped", n_skipped, out)
    return {"skipped": n_skipped}


def run_access_audit(spark: SparkSession, listings: DataFrame, out: str, now,
                     allowed_group: str = access.DEFAULT_ALLOWED_GROUP,
                     service_id: str = access.DEFAULT_SERVICE_ID) -> None:
    """Append this run's violations to out/violations and the report to out/report."""
    day = F.to_date(F.lit(now).cast("timestamp"))
    violations = access.access_violations(listings, allowed_group, service_id).withColumn(
        "checked_at", F.lit(now).cast("timestamp"))
    report = access.access_audit(listings, now, allowed_group, service_id).drop("violations")
    _append(violations.withColumn("check_date", day), f"{out}/violations")
    _append(report.withColumn("check_date", day), f"{out}/report")

"""Query functions over a deployment's tables: (spark, root, **params) -> DataFrame.

`root` is the folder holding the deployment's tables. Report times default to
the first midnight after the latest event in the table a query reads.
Functions whose job also writes (ingest, registry changes, rebuilds, sweeps)
take the folder of a lasting store, on which each run builds upon the one
before. Without one they write below a fresh folder under spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.functions.arrays import explode_indexed
from formwarden.operators import (
    access,
    audits,
    drift,
    ingest,
    prescreen,
    privacy,
    registry_ops,
    reports,
    reviews,
    telemetry,
)
from formwarden.plans import audit_jobs, common
from formwarden.plans.ingest_job import erase_forms, read_layer, run_ingest
from formwarden.plans.registry_store import next_version_path, open_registry, read_registry, write_registry
from formwarden.session import new_run_dir
from formwarden.sources import layer_store, listings, registry_documents, stored_layer
from formwarden.sources.registry import resolve_registry
from formwarden.sources.tables import read_table

DEFAULT_RETENTION_MONTHS = 84
#: What a retention period counts back from, unless another time is given.
RETENTION_TIME = dt.datetime(2026, 12, 1)


# -------------------------------------------------------------- registry, drift

def registry_resolve(spark: SparkSession, root: str) -> DataFrame:
    """One effective entry per form with defaults and last-wins rules applied."""
    return common.registry(spark, root).select(
        "form_id", "seq", "form_name", "target_table", "status", "fields", "field_count", "has_phi", "duplicates"
    )


def registry_validate(spark: SparkSession, root: str, table_pattern: str = registry_ops.TABLE_NAME_PATTERN):
    """Every broken constraint of the stored registry, one row each."""
    return registry_ops.registry_validate(read_table(spark, root, "registry"), table_pattern)


def form_phi_profile(spark: SparkSession, root: str) -> DataFrame:
    """PHI gates per form: flags, unconfigured fields, unknown methods."""
    return registry_ops.form_phi_profile(common.registry(spark, root))


def live_question_scan(spark: SparkSession, root: str) -> DataFrame:
    """Live questions per form with each fetch classified."""
    return listings.live_question_scan(read_table(spark, root, "form_listings"))


def schema_drift_check(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Added, removed and renamed questions of every checked form.

    The run is also appended to a change history (with checked_at) and a list
    of forms that could not be checked, below a fresh folder."""
    fl = read_table(spark, root, "form_listings")
    resolved = common.registry(spark, root)
    out = new_run_dir(spark, "drift_audit")
    audit_jobs.run_drift_audit(spark, resolved, fl, out, now or common.as_of(fl, "fetched_at"))
    return spark.read.parquet(f"{out}/changes").select(
        "form_id", "position", "change_type", "question_id", "field_name", "old_value", "new_value")


def drift_report(spark: SparkSession, root: str, now=None) -> DataFrame:
    """One report row per checked form with its ordered changes."""
    fl = read_table(spark, root, "form_listings")
    now = now or common.as_of(fl, "fetched_at")
    return drift.drift_report(common.registry(spark, root), fl, now)


def drift_alert_digest(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The alert text for each form whose schema changed."""
    return drift.drift_alert_digest(drift_report(spark, root, now))


def role_assignment_scan(spark: SparkSession, root: str) -> DataFrame:
    """Role assignments of every workspace, one row each."""
    return listings.role_assignment_scan(read_table(spark, root, "workspace_listings"))


def access_violations(spark: SparkSession, root: str, allowed_group: str = access.DEFAULT_ALLOWED_GROUP,
                      service_id: str = access.DEFAULT_SERVICE_ID, policy: str = "compat") -> DataFrame:
    """Write-level roles held outside the service identity and the allowed group."""
    return access.access_violations(read_table(spark, root, "workspace_listings"), allowed_group, service_id,
                                    policy)


def access_audit(spark: SparkSession, root: str, now=None, allowed_group: str = access.DEFAULT_ALLOWED_GROUP,
                 service_id: str = access.DEFAULT_SERVICE_ID) -> DataFrame:
    """Per-workspace access verdicts."""
    wl = read_table(spark, root, "workspace_listings")
    now = now or common.as_of(wl, "fetched_at")
    out = new_run_dir(spark, "access_audit")
    audit_jobs.run_access_audit(spark, wl, out, now, allowed_group, service_id)
    return spark.read.parquet(f"{out}/report").select(
        "workspace_id", "checked_at", "total_assignments", "violation_count", "violators", "is_compliant")


def access_alert_digest(spark: SparkSession, root: str, now=None,
                        allowed_group: str = access.DEFAULT_ALLOWED_GROUP,
                        service_id: str = access.DEFAULT_SERVICE_ID) -> DataFrame:
    """Audit log lines per workspace."""
    wl = read_table(spark, root, "workspace_listings")
    now = now or common.as_of(wl, "fetched_at")
    return access.access_alert_digest(access.access_audit(wl, now, allowed_group, service_id))


def sensitivity_rules(spark: SparkSession, root: str, link_records: bool = True) -> DataFrame:
    """Concrete rules from documented sensitivity classes."""
    return privacy.sensitivity_rules(common.registry(spark, root), link_records)


def registry_listing(spark: SparkSession, root: str, flow_prefix: str = "Form delivery - ") -> DataFrame:
    """Registered forms with field counts and delivery workflow state."""
    return registry_ops.registry_listing(common.registry(spark, root), read_table(spark, root, "flows"), flow_prefix)


def _stored_registry(spark: SparkSession, root: str, store: str | None) -> tuple[DataFrame, str, int]:
    """The registry that a change starts from, its store and its version there."""
    store = store or new_run_dir(spark, "registry")
    current, version = open_registry(spark, store, read_table(spark, root, "registry"))
    return current, store, version


def remove_forms(spark: SparkSession, root: str, ids, store: str | None = None) -> DataFrame:
    """Remove the given forms and write the next registry version."""
    wanted = spark.createDataFrame([(i,) for i in ids], "form_id string")
    return _removed(spark, root, wanted, store)


def remove_all_forms(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Purge the registry: its next version has no form."""
    return _removed(spark, root, None, store)


def _removed(spark: SparkSession, root: str, wanted: DataFrame | None, store: str | None) -> DataFrame:
    current, store, version = _stored_registry(spark, root, store)
    result = registry_ops.remove_forms(resolve_registry(current), wanted)
    removed = result.where("removed").select("form_id")
    write_registry(current.join(removed, "form_id", "left_anti"), store, version)
    return result


def register_forms(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply registration requests in seq order and write the next registry version."""
    current, store, version = _stored_registry(spark, root, store)
    outcomes, first = registry_ops.register_forms(
        read_table(spark, root, "registration_requests"), resolve_registry(current)
    )
    write_registry(current.unionByName(registry_ops.new_registry_entries(first, current)), store, version)
    return outcomes.drop("received_at", "body")


def registry_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rules of the next registry version, which follows the forms' live questions."""
    current, store, version = _stored_registry(spark, root, store)
    refreshed = drift.refreshed_registry(resolve_registry(current), read_table(spark, root, "form_listings"))
    written = read_registry(spark, store, write_registry(refreshed, store, version))
    rules = explode_indexed(written, "fields", ["form_id"], pos="position", item="rule")
    columns = ("question_id", "field_name", "question_text", "contains_phi", "deid_method", "field_type", "deprecated")
    return rules.select("form_id", "position", *[F.col(f"rule.{c}").alias(c) for c in columns])


def reregistration_review(spark: SparkSession, root: str) -> DataFrame:
    """Forms registered again with another answer on patient data than the registry holds."""
    resolved = common.registry(spark, root)
    outcomes, _ = registry_ops.register_forms(read_table(spark, root, "registration_requests"), resolved)
    return registry_ops.reregistration_review(outcomes, resolved)


def registry_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each saved registry document changed, and how many forms it holds."""
    return registry_documents.registry_versions(read_table(spark, root, "registry_documents"))


def registry_restore(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The registry restored from a saved document (default: the newest readable one).

    The restored registry is also exported, as one JSON document in a fresh folder."""
    restored = registry_documents.restore_registry(read_table(spark, root, "registry_documents"), version)
    registry_documents.registry_document(restored).write.text(new_run_dir(spark, "registry_document"))
    return restored


def form_name_derive(spark: SparkSession, root: str) -> DataFrame:
    """Display and table names derived from registration requests, with collisions."""
    return registry_ops.form_name_derive(read_table(spark, root, "registration_requests"),
                                         common.registry(spark, root))


def activate_forms(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply activation requests in seq order and write the next registry version."""
    current, store, version = _stored_registry(spark, root, store)
    outcomes, activated = registry_ops.activate_forms(
        read_table(spark, root, "activation_requests"), resolve_registry(current)
    )
    write_registry(registry_ops.apply_activations(current, activated), store, version)
    return outcomes


def registry_lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    """The final registry after all registrations and activations in arrival order."""
    return registry_ops.registry_lifecycle_replay(
        common.registry(spark, root),
        read_table(spark, root, "registration_requests"),
        read_table(spark, root, "activation_requests"),
    )


def service_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the service from its history: every response under the registry as it stood when it arrived.

    Writes both layers, the dead letters and outcomes, and the final registry as a new version. On a store that
    exists, the history is replayed from its first registry version, and only responses that are new are stored."""
    out = store or new_run_dir(spark, "service_replay")
    latest = open_registry(spark, f"{out}/registry", read_table(spark, root, "registry"))[1]
    start = read_registry(spark, f"{out}/registry", 0)
    path = next_version_path(spark, f"{out}/timelines")
    registry_ops.form_timelines(
        resolve_registry(start), read_table(spark, root, "registration_requests"),
        read_table(spark, root, "activation_requests"),
    ).write.mode("errorifexists").parquet(path)
    timelines = spark.read.parquet(path)
    run_ingest(spark, read_table(spark, root, "landing", spread=True), timelines, f"{out}/raw", f"{out}/curated",
               f"{out}/deadletter", f"{out}/outcomes", admit=ingest.admit_on_arrival)
    write_registry(registry_ops.registry_after(start, timelines), f"{out}/registry", latest)
    return spark.read.parquet(f"{out}/outcomes").select("seq", "status_code", "form_id", "form_status")


# ---------------------------------------------------------------------- ingest

def submission_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed submissions for landing bodies that are JSON objects."""
    p = common.parsed(spark, root)
    return p.where("is_object").select(
        "seq", "form_id", "response_id", "respondent_email", "submitted_at", "answers",
        (~F.coalesce(F.col("error").isNotNull(), F.lit(False))).alias("valid"),
    )


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """First validation failure of every landing body (null when valid)."""
    p = common.parsed(spark, root)
    return p.select("seq", F.col("error").isNull().alias("valid"), "error")


def ingest_responses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Batch ingest into raw, curated, dead-letter and outcome tables; returns the outcomes.

    A later run on the same store takes only the rows that have landed since."""
    out = store or new_run_dir(spark, "ingest")
    run_ingest(
        spark, read_table(spark, root, "landing", spread=True), common.registry(spark, root),
        f"{out}/raw", f"{out}/curated", f"{out}/deadletter", f"{out}/outcomes",
    )
    return spark.read.parquet(f"{out}/outcomes").select(*ingest.OUTCOME_COLUMNS)


def raw_layer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the raw layer receives."""
    return ingest.raw_layer_rows(common.admitted(spark, root))


def curated_layer_rows(spark: SparkSession, root: str, policy: str = "compat") -> DataFrame:
    """Rows the curated layer receives (policy: compat or safe, see functions.deid)."""
    return ingest.curated_layer_rows(common.admitted(spark, root), policy)


def deidentified_answers(spark: SparkSession, root: str, policy: str = "compat") -> DataFrame:
    """Every accepted answer with its rule, raw and de-identified value."""
    return ingest.deidentified_answers(common.admitted(spark, root), policy)


def field_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Answers to unregistered questions per form and question."""
    return ingest.field_quarantine(common.admitted(spark, root))


def failure_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Dead-letter records of failed responses and registrations, appended to a table that has each once."""
    resolved = common.registry(spark, root)
    regs, _ = registry_ops.register_forms(read_table(spark, root, "registration_requests"), resolved)
    feed = audits.failure_feed(common.admitted(spark, root), regs, resolved)
    out = store or new_run_dir(spark, "dead_letters")
    known = _read_or_empty(spark, out, "source string, seq bigint").select("source", "seq")
    feed.join(known, ["source", "seq"], "left_anti").select(feed.columns).write.mode("append").parquet(out)
    return spark.read.schema(feed.schema).parquet(out)


def retry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery per (form_id, response_id) and its repeat count."""
    return audits.retry_dedup(common.parsed(spark, root))


def ingest_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per form and code with first and last receipt."""
    return reports.ingest_outcome_summary(ingest.outcomes(common.admitted(spark, root), "received_at"))


def answer_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of de-identified answers per form and field: ingest to report."""
    return reports.answer_distribution(ingest.curated_layer_rows(common.admitted(spark, root)))


def deid_encrypt(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Reversible encryption of protected answers whose rule asks for it."""
    return privacy.deid_encrypt(common.admitted(spark, root), common.deid_key(spark, key))


def reidentify(spark: SparkSession, root: str, pairs, key: str | None = None,
               access_log: str | None = None) -> DataFrame:
    """Decrypt requested (seq, field_name) pairs and record every recovery.

    The recoveries are appended to an access log table (a fresh folder when none is given).
    """
    wanted = spark.createDataFrame(list(pairs), "seq bigint, field_name string")
    return _reidentified(spark, root, wanted, key, access_log)


def reidentify_all(spark: SparkSession, root: str, key: str | None = None,
                   access_log: str | None = None) -> DataFrame:
    """Decrypt every encrypted answer and record every recovery."""
    return _reidentified(spark, root, None, key, access_log)


def _reidentified(spark: SparkSession, root: str, wanted: DataFrame | None, key: str | None,
                  access_log: str | None) -> DataFrame:
    k = common.deid_key(spark, key)
    enc = privacy.deid_encrypt(common.admitted(spark, root), k)
    out = privacy.reidentify(enc, k, enc if wanted is None else wanted)
    log_path = access_log or f"{new_run_dir(spark, 'reidentify')}/access_log"
    out.select("seq", "field_name", F.col("value").isNotNull().alias("recovered"),
               F.current_timestamp().alias("requested_at")).write.mode("append").parquet(log_path)
    return out


def deid_generalize_levels(spark: SparkSession, root: str) -> DataFrame:
    """Protected answers generalised to their rule's granularity."""
    return privacy.deid_generalize_levels(common.admitted(spark, root))


def deid_mask_remove(spark: SparkSession, root: str, mask_text: str | None = None) -> DataFrame:
    """Masked or removed protected answers."""
    return privacy.deid_mask_remove(common.admitted(spark, root), mask_text)


def curated_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Protected values that reached curated unchanged."""
    return audits.curated_leak_audit(common.admitted(spark, root))


def audit_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Repeatable sample of curated rows for manual review."""
    adm = common.admitted(spark, root)
    body_id = F.coalesce(F.col("response_id"), F.lit(""))
    given = adm.where((body_id != "") & ~body_id.startswith("raw-"))
    return audits.audit_sample(ingest.curated_layer_rows(given), n)


def department_scope(spark: SparkSession, root: str, viewer: str | None = None, field: str = "department") -> DataFrame:
    """Curated rows that a viewer (default: each one) may see, by department."""
    grants = read_table(spark, root, "entitlements")
    if viewer is not None:
        grants = grants.where(F.col("viewer") == viewer)
    curated = ingest.curated_layer_rows(common.admitted(spark, root))
    return audits.department_scope(curated, grants, field).select("viewer", "seq", "form_id", "department")


def linked_records(spark: SparkSession, root: str) -> DataFrame:
    """Responses that share a hashed identifier, such as one person's answers to several forms."""
    return reviews.linked_records(common.admitted(spark, root))


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per form, how many responses can be singled out by their generalised answers."""
    return reviews.reidentification_risk(common.admitted(spark, root))


def curated_release(spark: SparkSession, root: str, k: int = 5, store: str | None = None) -> DataFrame:
    """Curated answers for use outside the department: none of their generalised values singles out fewer than k responses.

    The release is written as a table of its own, the next version below store. It has no request numbers and is
    sorted by its contents, so that nothing leads back to the layers. The result names the requests, for review."""
    work = f"{new_run_dir(spark, 'release')}/candidates"
    candidates = reviews.release_candidates(common.admitted(spark, root))
    candidates.write.parquet(work)
    released = reviews.curated_release(spark.read.schema(candidates.schema).parquet(work), k)
    table = released.drop("seq").hint("rebalance").sortWithinPartitions("form_id", "fields")
    table.write.parquet(next_version_path(spark, store or new_run_dir(spark, "released")))
    return released


def form_erasure(spark: SparkSession, root: str, form_ids=None, store: str | None = None) -> DataFrame:
    """Erase all stored responses of forms from both layers, the dead letters and the earlier writer's layer.

    form_ids: the forms to erase; by default those that were deleted at their source.
    store: an ingest job's folder; landing is ingested first where that has not happened yet."""
    if form_ids is None:
        deleted = read_table(spark, root, "form_listings").where("fetch_status = 404")
    else:
        deleted = spark.createDataFrame([(i,) for i in form_ids], "form_id string")
    paths = _ingested(spark, root, store)
    legacy = f"{paths['raw']}_legacy"
    if _missing(spark, f"{legacy}/_SUCCESS"):
        _append(read_table(spark, root, "raw_layer", spread=True), legacy, "legacy")
    stores = {"raw": (paths["raw"], paths["outcomes"]), "curated": (paths["curated"], paths["outcomes"]),
              "dead_letter": (paths["deadletter"], paths["outcomes"]), "legacy": (legacy, None)}
    return erase_forms(spark, deleted.select("form_id").where("form_id is not null").distinct(), stores)


def phi_content_scan(spark: SparkSession, root: str) -> DataFrame:
    """Registered questions whose unprotected answers look like patient data."""
    return reviews.phi_content_scan(common.admitted(spark, root))


def _ingested(spark: SparkSession, root: str, store: str | None = None):
    """Where an ingest job keeps its tables, after it has taken what landed since its last run."""
    out = store or new_run_dir(spark, "ingest")
    paths = {k: f"{out}/{k}" for k in ("raw", "curated", "deadletter", "outcomes", "source_keys", "leaks")}
    run_ingest(spark, read_table(spark, root, "landing", spread=True), common.registry(spark, root),
               paths["raw"], paths["curated"], paths["deadletter"], paths["outcomes"],
               source_keys_root=paths["source_keys"], leaks_root=paths["leaks"])
    return paths


def _reconciled(spark: SparkSession, paths) -> DataFrame:
    keys = spark.read.parquet(paths["source_keys"]).drop("batch_id")
    return audits.reconcile(keys, read_layer(spark, paths["raw"]))


def dead_letter_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest landing, apply the activation requests to the registry, then replay
    every failed response from the dead-letter table against the new registry.

    Responses that pass now are stored in both layers. Their outcomes are recorded in the store, so that
    another replay on it does not store them again."""
    paths = _ingested(spark, root, store)
    reg_raw = read_table(spark, root, "registry")
    _, activated = registry_ops.activate_forms(read_table(spark, root, "activation_requests"),
                                               common.registry(spark, root))
    after = resolve_registry(registry_ops.apply_activations(reg_raw, activated))
    letters = read_layer(spark, paths["deadletter"])
    replayed = ingest.replay_dead_letters(letters, after)
    path = next_version_path(spark, f"{paths['deadletter']}_replays")
    replayed.write.parquet(path)
    replayed = spark.read.schema(replayed.schema).parquet(path)
    cleared = replayed.where("status_code = 200").select("seq")
    run_ingest(spark, letters.where("source = 'response'").join(cleared, "seq", "left_semi").select("seq", "received_at", "body"),
               after, paths["raw"], paths["curated"], paths["deadletter"], f"{paths['outcomes']}_replayed",
               source_keys_root=paths["source_keys"], leaks_root=paths["leaks"], label="replay-")
    return replayed


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Responses that should be stored against the raw layer as written and read back.

    The ingest job writes the layers and, from the same cached rows, the
    content keys of what it accepted; the check compares the two tables."""
    return _reconciled(spark, _ingested(spark, root))


def pilot_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Pilot pass criteria per form, from the tables one ingest run writes."""
    paths = _ingested(spark, root)
    outcomes = spark.read.parquet(paths["outcomes"])
    leaks = _read_or_empty(spark, paths["leaks"], "form_id string")
    return audits.pilot_acceptance(outcomes, _reconciled(spark, paths), leaks)


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table written by a run, or an empty one when the run wrote no rows there."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ddl)
        raise


# --------------------------------------------------------------- stored layers

def raw_layer_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Stored answers, one row each."""
    return layer_store.raw_layer_normalize(read_table(spark, root, "raw_layer", spread=True))


def layer_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The raw layer as it stood at as_of, written as its own table and read back."""
    layer = read_table(spark, root, "raw_layer", spread=True)
    as_of = as_of or common.as_of(layer.select(F.try_to_timestamp("ingested_at").alias("t")), "t")
    out = f"{new_run_dir(spark, 'snapshot')}/raw_layer"
    layer_store.layer_snapshot(layer, as_of).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def retention_sweep(spark: SparkSession, root: str, months: int | None = None, now=RETENTION_TIME,
                    store: str | None = None) -> DataFrame:
    """Split the raw layer into kept and expired rows, and remove the expired ones from the stored layer.

    months: the retention period; when not given, the session setting
    `formwarden.retention.months`, else the documented seven years.
    store: the stored layer to sweep; the raw layer is copied there if it is new. Tables without expired rows
    are not rewritten.
    """
    if months is None:
        months = int(spark.conf.get("formwarden.retention.months", str(DEFAULT_RETENTION_MONTHS)))
    layer = store or f"{new_run_dir(spark, 'retention')}/raw"
    if _missing(spark, layer):
        _append(read_table(spark, root, "raw_layer", spread=True), layer, "legacy")
    swept = layer_store.retention_sweep(stored_layer.read_layer(spark, layer), now, months)
    stored_layer.merge_files(spark, layer, drop=layer_store.expired(now, months))
    return swept


def _missing(spark: SparkSession, path: str) -> bool:
    """Whether nothing was written at path yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _append(rows: DataFrame, layer: str, batch: str) -> None:
    """Add a batch of rows to a stored layer; files of other batches are left alone."""
    tagged = rows.withColumn("batch_id", F.lit(batch)).hint("rebalance", "target_table")
    tagged.write.mode("append").partitionBy("target_table", "batch_id").parquet(layer)


def layer_schema_merge(spark: SparkSession, root: str) -> DataFrame:
    """A layer whose appends added columns over time, read as one table in the current layout.

    Rows of the earlier writer have neither request numbers nor question ids. The rows of landing bring both
    columns along; the files written before stay as they are, and read as null there."""
    layer = f"{new_run_dir(spark, 'grown_layer')}/raw"
    earlier = layer_store.legacy_to_current(read_table(spark, root, "raw_layer", spread=True))
    _append(earlier, layer, "earlier")
    _append(ingest.raw_layer_rows(common.admitted(spark, root)), layer, "current")
    fields = F.transform("fields", lambda f: F.struct(*[f[k].alias(k) for k in ("pos", "question_id", "field_name", "value")]))
    return stored_layer.read_layer(spark, layer).select(
        "seq", "target_table", "response_id", "form_id", "submitted_at", "respondent_email", "ingested_at", fields.alias("fields"))


def curated_rebuild(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Curated rows regenerated from the stored raw layer under today's rules.

    They are written as the next complete version of the curated layer, partitioned
    by target_table: it replaces every table, and forms without PHI rules have none."""
    rebuilt = audits.curated_rebuild(read_table(spark, root, "raw_layer", spread=True), common.registry(spark, root))
    out = next_version_path(spark, store or new_run_dir(spark, "curated_rebuild"))
    rebuilt.hint("rebalance", "target_table").write.mode("errorifexists").partitionBy("target_table").parquet(out)
    return stored_layer.read_partitions(spark, out).select(
        "target_table", "response_id", "form_id", "submitted_at", "respondent_email", "ingested_at", "fields"
    )


def response_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, responses and respondents per form."""
    return reports.response_counts(read_table(spark, root, "raw_layer", spread=True))


def distinct_respondents_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct respondents per form."""
    return reports.distinct_respondents_approx(read_table(spark, root, "raw_layer", spread=True))


def response_trend(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Stored responses per form per period."""
    return reports.response_trend(read_table(spark, root, "raw_layer", spread=True), grain)


def answer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each stored answer per form and field."""
    return reports.answer_breakdown(layer_store.raw_layer_normalize(read_table(spark, root, "raw_layer", spread=True)))


def responses_wide(spark: SparkSession, root: str, form_id: str | None = None, since=None, until=None,
                   answer_filters=None) -> DataFrame:
    """One row per stored response of a form (default: the form with most stored rows),
    one column per registered field."""
    layer = read_table(spark, root, "raw_layer", spread=True)
    resolved = common.registry(spark, root)
    if form_id is None:
        top = (
            layer.join(resolved.select("form_id"), "form_id", "left_semi")
            .groupBy("form_id").count().orderBy(F.desc("count"), "form_id").first()
        )
        if top is None:
            return layer.limit(0)
        form_id = top["form_id"]
    return reports.responses_wide(layer, resolved, form_id, since, until, answer_filters)


def delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Submit-to-store delay and request error rate per stored form."""
    return audits.delivery_scorecard(read_table(spark, root, "raw_layer", spread=True), read_table(spark, root, "request_log"))


# ------------------------------------------------------------------- telemetry

def _requests(spark, root):
    return read_table(spark, root, "request_log")


def failed_executions(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Failed executions of the last seven days, newest first."""
    r = _requests(spark, root)
    return telemetry.failed_executions(r, now or common.as_of(r, "timestamp"))


def latency_by_form(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Latency per form over the last day, slowest first."""
    r = _requests(spark, root)
    return telemetry.latency_by_form(r, now or common.as_of(r, "timestamp"))


def latency_by_form_approx(spark: SparkSession, root: str) -> DataFrame:
    """Mean and approximate p95 latency per form over the whole log."""
    return telemetry.latency_by_form_approx(_requests(spark, root))


def failures_by_form(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Failures per form over the last seven days."""
    r = _requests(spark, root)
    return telemetry.failures_by_form(r, now or common.as_of(r, "timestamp"))


def failure_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests by probable cause: exceptions and failed calls of the same operation."""
    logs = [read_table(spark, root, name) for name in ("request_log", "dependency_log", "exception_log")]
    return telemetry.failure_diagnosis(*logs)


def outage_report(spark: SparkSession, root: str, limit_minutes: int = 240) -> DataFrame:
    """Periods in which no response could be processed, against the longest downtime allowed."""
    return telemetry.outages(_requests(spark, root), limit_minutes)


def service_health(spark: SparkSession, root: str, now=None, hours: int = 24) -> DataFrame:
    """Health grades of the ingest service."""
    r = _requests(spark, root)
    return telemetry.service_health(r, read_table(spark, root, "dependency_log"),
                                    now or common.as_of(r, "timestamp"), hours)


def operation_trace(spark: SparkSession, root: str, operation_id: str | None = None) -> DataFrame:
    """Everything logged for one operation (default: the latest failed request)."""
    r = _requests(spark, root)
    if operation_id is None:
        last = r.where(F.col("success") == F.lit(False)).orderBy(F.desc("timestamp")).select("operation_id").first()
        if last is None:
            last = r.orderBy(F.desc("timestamp")).select("operation_id").first()
        operation_id = last["operation_id"] if last else ""
    return telemetry.operation_trace(r, read_table(spark, root, "dependency_log"),
                                     read_table(spark, root, "exception_log"), operation_id)


def drift_log_search(spark: SparkSession, root: str, now=None, phrase: str = "schema change detected"):
    """Schema-change log lines of the last seven days."""
    t = read_table(spark, root, "trace_log")
    return telemetry.drift_log_search(t, now or common.as_of(t, "timestamp"), phrase)


def access_log_search(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Access-violation log lines of the last thirty days."""
    t = read_table(spark, root, "trace_log")
    return telemetry.access_log_search(t, now or common.as_of(t, "timestamp"))


def unmapped_log_search(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Unmapped-question and schema-mismatch warnings of the last seven days."""
    t = read_table(spark, root, "trace_log")
    return telemetry.unmapped_log_search(t, now or common.as_of(t, "timestamp"))


def silent_form_alert(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Active forms without an ingest request in the last 24 hours."""
    r = _requests(spark, root)
    return telemetry.silent_form_alert(common.registry(spark, root), r, now or common.as_of(r, "timestamp"))


# ---------------------------------------------------------------- admin views

def form_overview(spark: SparkSession, root: str) -> DataFrame:
    """One operational row per registered form."""
    resolved = common.registry(spark, root)
    adm = common.admitted(spark, root)
    listing = registry_ops.flow_states(resolved, read_table(spark, root, "flows"))
    ok = F.col("status_code") == 200
    unregistered = F.size(F.filter("answers", lambda a: F.try_element_at(F.col("rules"), a["question_id"]).isNull()))
    traffic = adm.where(F.col("error").isNull()).groupBy("form_id").agg(
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.max(F.when(ok, F.col("received_at"))).alias("last_received"),
        F.sum(F.when(ok, unregistered)).alias("quarantined"),
    )
    fl = read_table(spark, root, "form_listings")
    fetch = listings.live_questions(fl).select("form_id", "fetch_class")
    changes = drift.schema_drift_check(resolved, fl).groupBy("form_id").agg(F.count(F.lit(1)).alias("drift_changes"))
    z = F.lit(0).cast("bigint")
    return (
        resolved.select("form_id", "status", "field_count", "has_phi")
        .join(listing.select("form_id", "flow_state"), "form_id", "left")
        .join(traffic, "form_id", "left")
        .join(fetch, "form_id", "left")
        .join(changes, "form_id", "left")
        .select(
            "form_id", "status", "field_count", "has_phi", "flow_state",
            F.coalesce("accepted", z).alias("accepted"), F.coalesce("rejected", z).alias("rejected"),
            "last_received", F.coalesce("quarantined", z).cast("bigint").alias("quarantined"), "fetch_class",
            F.coalesce("drift_changes", z).alias("drift_changes"),
        )
    )


def phi_prescreen(spark: SparkSession, root: str) -> DataFrame:
    """Suggested PHI flags for unclassified questions."""
    resolved = common.registry(spark, root)
    return prescreen.phi_prescreen(
        read_table(spark, root, "registry"), resolved, ingest.field_quarantine(common.admitted(spark, root)),
        drift.schema_drift_check(resolved, read_table(spark, root, "form_listings")),
    )

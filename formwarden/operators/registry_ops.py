"""Registry management as set operations: registration, activation, removal,
listing, validation and PHI profiles.

Requests are applied "in seq order" without a per-request loop: the outcome
of a request depends only on its form's starting state and on whether an
earlier request for the same form already changed it, so the first effective
request per form is found with a grouped min and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.functions.text import (
    PASSTHROUGH_METADATA_KEYS,
    object_entries,
    parse_whole_json,
    slug,
    strip_unicode,
    url_form_id,
    variant_text,
)
from formwarden.functions.arrays import inline_rows
from formwarden.operators.ordering import ordered_position
from formwarden.sources.registry import FIELD_KEYS, join_dimension

ALREADY_REGISTERED_MESSAGE = "The registry has this form already; the request changes nothing."
STATUSES = ("active", "pending_review", "inactive")
METHODS = ("hash", "redact", "generalize", "encrypt", "none")
FIELD_TYPES = ("date", "age")
TABLE_NAME_PATTERN = r"^[a-z_][a-z0-9_]*$"
TRUE_WORDS = ("true", "yes", "1")


# ---------------------------------------------------------------- registration

def registration_intake(requests: DataFrame) -> DataFrame:
    """Parse registration bodies: url, description and PHI flag, keyed or positional.

    Adds: intake_error (message or null), form_url, description, has_phi, form_id.
    """
    v = parse_whole_json(F.col("body"))
    df = requests.withColumn("_v", v)
    v = F.col("_v")
    is_object = v.isNotNull() & F.col("body").rlike(r"^\s*\{")
    raw_map = F.try_variant_get(v, "$.raw_response", "map<string,variant>")
    positional = is_object & (F.coalesce(F.size(raw_map), F.lit(0)) > 0)
    entries = object_entries(F.from_json("body", "struct<raw_response: map<string, variant>>")["raw_response"])
    values = F.transform(
        F.filter(entries, lambda e: ~e["key"].isin(*PASSTHROUGH_METADATA_KEYS) & ~e["key"].startswith("@")),
        lambda e: variant_text(e["value"]),
    )
    df = df.withColumn("_vals", F.when(positional, values))
    vals = F.col("_vals")

    def keyed(path):
        x = F.variant_get(v, path, "variant")
        return F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string")).otherwise(variant_text(x))

    url = F.when(positional, F.coalesce(F.get(vals, 0), F.lit(""))).otherwise(keyed("$.form_url"))
    description = F.when(positional, F.coalesce(F.get(vals, 1), F.lit(""))).otherwise(
        F.coalesce(keyed("$.description"), F.lit(""))
    )
    flag_text = F.lower(strip_unicode(F.coalesce(F.get(vals, 2), F.lit("No"))))
    kf = F.variant_get(v, "$.has_phi", "variant")
    kt = F.schema_of_variant(kf)
    keyed_flag = (
        F.when(kf.isNull() | F.is_variant_null(kf), F.lit(None).cast("boolean"))
        .when(kt == "BOOLEAN", kf.cast("boolean"))
        .when(kt == "STRING", F.lower(strip_unicode(kf.cast("string"))).isin(*TRUE_WORDS))
        .when(kt.startswith("OBJECT") | kt.startswith("ARRAY"),
              F.coalesce(F.size(F.try_variant_get(kf, "$", "array<variant>")), F.size(
                  F.try_variant_get(kf, "$", "map<string,variant>"))) > 0)
        .otherwise(kf.cast("double") != 0)
    )
    flag = F.when(positional, flag_text.isin(*TRUE_WORDS)).otherwise(keyed_flag)
    df = df.select(
        *requests.columns,
        is_object.alias("_obj"), url.alias("form_url"), description.alias("description"), flag.alias("has_phi"),
    )
    form_id = url_form_id(F.col("form_url"))
    error = (
        F.when(~F.col("_obj"), F.lit("Invalid JSON body"))
        .when(F.coalesce(F.col("form_url"), F.lit("")) == "", F.lit("Missing required field: form_url"))
        .when(F.col("has_phi").isNull(), F.lit("Missing required field: has_phi"))
        .when(F.coalesce(form_id, F.lit("")) == "", F.lit("Cannot extract form_id from URL"))
    )
    return df.withColumn("intake_error", error).withColumn(
        "form_id", F.when(F.col("intake_error").isNull(), form_id)
    ).drop("_obj")


def derived_names(intake: DataFrame) -> DataFrame:
    """form_name: trimmed description cut to 50 characters, else the id cut to 40;
    target_table: the slug of form_name."""
    desc = strip_unicode(F.col("description"))
    name = F.when(desc != "", F.substring(desc, 1, 50)).otherwise(F.substring(F.col("form_id"), 1, 40))
    return intake.withColumn("new_form_name", name).withColumn("new_target_table", slug(F.col("new_form_name")))


def form_name_derive(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Derived names per request that yields a form id, with table-name collisions."""
    d = derived_names(registration_intake(requests)).where(F.col("form_id").isNotNull())
    rows = d.select("seq", "form_id", F.col("new_form_name").alias("form_name"),
                    F.col("new_target_table").alias("target_table"))
    tables = (
        resolved.select("form_id", "target_table")
        .unionByName(rows.select("form_id", "target_table"))
        .groupBy("target_table")
        .agg(F.count_distinct("form_id").alias("_owners"))
    )
    return rows.join(tables, "target_table", "left").select(
        "seq", "form_id", "form_name", "target_table", (F.col("_owners") > 1).alias("collides")
    )


def _first_registrations(valid: DataFrame, resolved: DataFrame, by_arrival: bool = False) -> DataFrame:
    """The first valid request for each form id not yet in the registry: by seq,
    or by (received_at, seq) when requests are replayed in arrival order."""
    unseen = valid.join(resolved.select("form_id"), "form_id", "left_anti")
    order = F.struct("received_at", "seq") if by_arrival else F.col("seq")
    return unseen.groupBy("form_id").agg(
        F.min_by(F.struct("seq", "has_phi", "new_form_name", "new_target_table", "received_at"), order)
        .alias("first")
    ).select(
        "form_id",
        F.col("first.seq").alias("reg_seq"),
        F.col("first.has_phi").alias("reg_phi"),
        F.col("first.new_form_name").alias("reg_form_name"),
        F.col("first.new_target_table").alias("reg_target_table"),
        F.col("first.received_at").alias("reg_received_at"),
    )


def register_forms(requests: DataFrame, resolved: DataFrame):
    """Apply registration requests in seq order.

    Returns (outcomes, new_entries). new_entries are registry rows for the
    forms added, with no fields, status pending_review when flagged as PHI,
    else active, and seq placed after every existing entry in request order.
    """
    intake = derived_names(registration_intake(requests))
    valid = intake.where(F.col("intake_error").isNull())
    first = _first_registrations(valid, resolved)
    existing = resolved.select(
        "form_id", F.col("form_name").alias("ex_form_name"), F.col("target_table").alias("ex_target_table")
    )
    known = join_dimension(intake, existing, "form_id", "left")
    known = known.join(first.select("form_id", "reg_seq", "reg_form_name", "reg_target_table"), "form_id", "left")
    is_new = F.col("seq") == F.col("reg_seq")
    err = F.col("intake_error")
    outcomes = known.select(
        "seq",
        F.when(err.isNotNull(), 400).otherwise(200).cast("int").alias("status_code"),
        F.when(err.isNotNull(), "error")
        .when(is_new, F.when(F.col("has_phi"), "pending_review").otherwise("active"))
        .otherwise("already_registered")
        .alias("status"),
        F.when(err.isNotNull(), err)
        .when(is_new, F.lit("Form registered"))
        .otherwise(F.lit(ALREADY_REGISTERED_MESSAGE))
        .alias("message"),
        "form_id",
        "has_phi",
        F.when(err.isNull(), F.coalesce("ex_form_name", "reg_form_name")).alias("form_name"),
        F.when(err.isNull(), F.coalesce("ex_target_table", "reg_target_table")).alias("target_table"),
        "received_at",
        "body",
    )
    return outcomes, first


def reregistration_review(outcomes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Forms registered again with another answer on patient data than the one the registry holds.

    outcomes: of register_forms against the resolved registry.
    """
    valid = outcomes.where("status_code = 200").withColumn("_repeat", F.col("status") == "already_registered")
    repeats = valid.where("_repeat").groupBy("form_id").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.count_if("has_phi").alias("_phi"),
        F.max_by("has_phi", "seq").alias("latest_phi"),
        F.max("seq").alias("latest_seq"),
    )
    held = resolved.select("form_id", F.col("has_phi").alias("registered_phi")).unionByName(
        valid.where("not _repeat").select("form_id", F.col("has_phi").alias("registered_phi"))
    )
    differing = F.when(F.col("registered_phi"), F.col("repeats") - F.col("_phi")).otherwise(F.col("_phi"))
    return repeats.join(held, "form_id").withColumn("differing", differing).where("differing > 0").select(
        "form_id", "registered_phi", "repeats", "differing", "latest_phi", "latest_seq"
    )


def new_registry_entries(first: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows (raw registry layout) for newly registered forms, placed after those of registry."""
    top = registry.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("top")).first()["top"]
    empty_fields = F.array().cast(registry.schema["fields"].dataType)
    return first.select(
        (F.lit(top) + F.col("reg_seq")).alias("seq"),
        "form_id",
        F.col("reg_form_name").alias("form_name"),
        F.col("reg_target_table").alias("target_table"),
        F.when(F.col("reg_phi"), "pending_review").otherwise("active").alias("status"),
        empty_fields.alias("fields"),
    )


# ------------------------------------------------------------------ activation

def form_phi_profile(resolved: DataFrame) -> DataFrame:
    """Per form: PHI flag and count, PHI fields lacking a method, unknown methods, gates."""
    phi = F.filter("fields", lambda f: f["contains_phi"])
    unconfigured = F.transform(
        F.filter(phi, lambda f: F.coalesce(f["deid_method"], F.lit("")) == ""), lambda f: f["field_name"]
    )
    unknown = F.transform(
        F.filter(phi, lambda f: ~f["deid_method"].isin("hash", "redact", "generalize") & (f["deid_method"] != "")),
        lambda f: f["field_name"],
    )
    return resolved.select(
        "form_id",
        "status",
        "has_phi",
        F.size(phi).cast("int").alias("phi_fields"),
        unconfigured.alias("unconfigured"),
        unknown.alias("unknown_methods"),
        F.col("has_phi").alias("curated"),
        ((F.col("status") != "inactive") & (F.size(unconfigured) == 0)).alias("activatable"),
    )


def _activation_state(resolved: DataFrame) -> DataFrame:
    p = form_phi_profile(resolved)
    return p.select("form_id", F.col("status").alias("form_status"), "unconfigured")


def activate_forms(requests: DataFrame, resolved: DataFrame):
    """Apply activation requests in seq order. Returns (outcomes, activated form ids)."""
    state = _activation_state(resolved)
    req = requests.select("seq", "received_at", "form_id")
    has_id = F.coalesce(F.col("form_id"), F.lit("")) != ""
    df = join_dimension(req, state.withColumn("_known", F.lit(True)), "form_id", "left")
    can = (
        has_id & F.col("_known") & (F.col("form_status") != "active") & (F.col("form_status") != "inactive")
        & (F.size("unconfigured") == 0)
    )
    first = df.where(can).groupBy("form_id").agg(F.min("seq").alias("_first"))
    df = df.join(first, "form_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    code = (
        F.when(~has_id, 400).when(~known, 404).when(F.col("form_status") == "active", 200)
        .when(F.col("form_status") == "inactive", 400).when(F.size("unconfigured") > 0, 400).otherwise(200)
    )
    message = (
        F.when(~has_id, F.lit("Missing required field: form_id"))
        .when(~known, F.format_string("Form '%s' not found in registry", F.col("form_id")))
        .when(F.col("form_status") == "active", F.lit("already active"))
        .when(F.col("form_status") == "inactive", F.lit("cannot activate an inactive form"))
        .when(F.size("unconfigured") > 0, F.lit("PHI fields missing deid_method configuration"))
        .when(F.col("seq") == F.col("_first"), F.lit("Form activated successfully"))
        .otherwise(F.lit("already active"))
    )
    outcomes = df.select(
        "seq",
        code.cast("int").alias("status_code"),
        F.when(code == 200, "active").otherwise("error").alias("status"),
        message.alias("message"),
        "form_id",
        F.when(known & (F.col("form_status") != "active") & (F.col("form_status") != "inactive")
               & (F.size("unconfigured") > 0), F.col("unconfigured")).alias("fields"),
    )
    return outcomes, first.select("form_id")


def apply_activations(registry: DataFrame, activated: DataFrame) -> DataFrame:
    """The registry with activated forms' status set to active (every entry of the form)."""
    flagged = activated.select("form_id", F.lit(True).alias("_act"))
    out = join_dimension(registry, flagged, "form_id", "left")
    return out.withColumn("status", F.when(F.col("_act"), F.lit("active")).otherwise(F.col("status"))).drop("_act")


def moment(received_at, kind: int, seq):
    """A request's place in the order of arrival; at one time, registrations (0) come before activations (1)
    and responses (2)."""
    return F.struct(received_at.alias("received_at"), F.lit(kind).alias("kind"), seq.alias("seq"))


def form_timelines(resolved: DataFrame, registrations: DataFrame, activations: DataFrame) -> DataFrame:
    """Every form's entry, with the moments of its registration and activation by these requests.

    Requests count in order of arrival. A form is there from the start (registered is null) or from its first
    valid registration. It has its status until the first later activation that its state allows
    (activated, else null), and is active from then on. No other request changes it.
    """
    valid = derived_names(registration_intake(registrations)).where(F.col("intake_error").isNull())
    added = _first_registrations(valid, resolved, by_arrival=True).select(
        "form_id",
        F.col("reg_form_name").alias("form_name"),
        F.col("reg_target_table").alias("target_table"),
        F.when(F.col("reg_phi"), "pending_review").otherwise("active").alias("status"),
        F.array().cast(resolved.schema["fields"].dataType).alias("fields"),
        F.lit(0).alias("field_count"),
        F.lit(False).alias("has_phi"),
        moment(F.col("reg_received_at"), 0, F.col("reg_seq")).alias("registered"),
    )
    forms = resolved.select(*added.columns[:-1]).unionByName(added, allowMissingColumns=True)
    activatable = form_phi_profile(forms).where("activatable and status != 'active'").select("form_id")
    first = (
        activations.where("form_id != ''").select("form_id", moment(F.col("received_at"), 1, F.col("seq")).alias("_at"))
        .join(activatable, "form_id")
        .join(added.select("form_id", "registered"), "form_id", "left")
        .where(F.col("registered").isNull() | (F.col("_at") > F.col("registered")))
        .groupBy("form_id").agg(F.min("_at").alias("activated"))
    )
    return forms.join(first, "form_id", "left")


def status_after(timelines: DataFrame) -> DataFrame:
    """The timelines' entries as they stand after all requests."""
    return timelines.withColumn("status", F.when(F.col("activated").isNotNull(), "active").otherwise(F.col("status")))


def registry_after(registry: DataFrame, timelines: DataFrame) -> DataFrame:
    """The registry after all requests: new forms follow the existing entries in order of registration."""
    activated = timelines.where("activated is not null and registered is null").select("form_id")
    top = registry.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("top")).first()["top"]
    added = status_after(timelines).where("registered is not null").select(
        (F.lit(top) + F.col("registered.seq")).alias("seq"), "form_id", "form_name", "target_table", "status",
        F.array().cast(registry.schema["fields"].dataType).alias("fields"))
    return apply_activations(registry, activated).unionByName(added)


def registry_lifecycle_replay(resolved: DataFrame, registrations: DataFrame, activations: DataFrame) -> DataFrame:
    """Final registry after replaying registrations and activations in arrival order."""
    return status_after(form_timelines(resolved, registrations, activations)).select(
        "form_id", "status", F.col("registered.seq").alias("registered_seq"),
        F.col("activated.received_at").alias("activated_at"), F.col("field_count").cast("int").alias("field_count"))


# --------------------------------------------------------- listing and removal

def flow_states(resolved: DataFrame, flows: DataFrame, flow_prefix: str = "Form delivery - ") -> DataFrame:
    """Per form: the state of the flow named flow_prefix + form_name (the last in text
    order when several share the name), else 'Not deployed'."""
    last_state = flows.groupBy("display_name").agg(F.max("state").alias("_state"))
    rows = resolved.select("form_id", F.concat(F.lit(flow_prefix), F.col("form_name")).alias("_flow"))
    joined = rows.join(last_state, rows["_flow"] == last_state["display_name"], "left")
    return joined.select("form_id", F.coalesce("_state", F.lit("Not deployed")).alias("flow_state"))


def registry_listing(resolved: DataFrame, flows: DataFrame, flow_prefix: str = "Form delivery - ") -> DataFrame:
    """Forms in registry order with id shortened to 30 characters, field count and flow state."""
    rows = resolved.select("seq", "form_id", "form_name", "target_table", "status", "field_count")
    joined = rows.join(flow_states(resolved, flows, flow_prefix), "form_id", "left")
    short = F.when(F.char_length("form_id") > 30, F.concat(F.substring("form_id", 1, 30), F.lit("...")))\
        .otherwise(F.col("form_id"))
    positioned = ordered_position(joined.select(
        "seq", "form_id", short.alias("id_short"), "form_name", "target_table", "status",
        F.col("field_count").alias("fields"), "flow_state",
    ), ["seq"])
    return positioned.select("position", "form_id", "id_short", "form_name", "target_table", "status", "fields",
                             "flow_state")


def remove_forms(resolved: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per requested id (or per form when ids is None, meaning purge):
    whether it was removed and the data tables left behind."""
    entries = resolved.select("form_id", "target_table", "has_phi", F.lit(True).alias("_hit"))
    if ids is None:
        rows = entries
    else:
        rows = ids.select("form_id").distinct().join(entries, "form_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    tables = F.when(
        hit,
        F.when(F.col("has_phi"), F.array(F.concat("target_table", F.lit("_raw")),
                                         F.concat("target_table", F.lit("_curated"))))
        .otherwise(F.array(F.concat("target_table", F.lit("_raw")))),
    )
    return rows.select(
        "form_id", hit.alias("removed"), F.when(hit, "removed").otherwise("not_found").alias("outcome"),
        tables.alias("leftover_tables"),
    )


# ------------------------------------------------------------------ validation

def registry_validate(registry: DataFrame, table_pattern: str = TABLE_NAME_PATTERN) -> DataFrame:
    """Every broken constraint of the registry's declared schema, one row each."""

    def violation(rule, cond, detail, qid=None):
        return F.when(cond, F.struct(
            (qid if qid is not None else F.lit(None).cast("string")).alias("question_id"),
            F.lit(rule).alias("rule"), detail.cast("string").alias("detail")))

    first_seq = registry.groupBy("form_id").agg(F.min("seq").alias("_first"))
    owners = registry.groupBy("target_table").agg(F.count_distinct("form_id").alias("_owners"))
    r = registry.join(first_seq, "form_id", "left").join(owners, "target_table", "left")
    fields = F.coalesce(F.col("fields"), F.array())
    form_level = F.array(
        violation("empty_form_name", F.coalesce(strip_unicode(F.col("form_name")), F.lit("")) == "", F.col("form_name")),
        violation("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES), F.col("status")),
        violation("bad_table_name", ~F.coalesce(F.col("target_table").rlike(table_pattern), F.lit(False)),
                  F.col("target_table")),
        violation("duplicate_form_id", F.col("seq") > F.col("_first"), F.col("form_id")),
        violation("table_collision", F.col("_owners") > 1, F.col("target_table")),
    )

    def field_rules(f, i):
        q = f["question_id"]
        earlier = F.slice(fields, F.lit(1), i)
        return F.array(
            violation("empty_field_name", F.coalesce(strip_unicode(f["field_name"]), F.lit("")) == "",
                      f["field_name"], q),
            violation("bad_method", f["deid_method"].isNotNull() & ~f["deid_method"].isin(*METHODS),
                      f["deid_method"], q),
            violation("bad_field_type", f["field_type"].isNotNull() & ~f["field_type"].isin(*FIELD_TYPES),
                      f["field_type"], q),
            violation("phi_without_method",
                      F.coalesce(f["contains_phi"], F.lit(False))
                      & (F.coalesce(strip_unicode(f["deid_method"]), F.lit("")) == ""),
                      F.lit(None), q),
            violation("duplicate_question_id", F.exists(earlier, lambda p: p["question_id"] == q), q, q),
        )

    field_level = F.flatten(F.transform(fields, field_rules))
    all_rules = F.filter(F.concat(form_level, field_level), lambda x: x.isNotNull())
    return inline_rows(r.select("seq", "form_id", all_rules.alias("_v")), "_v", ["seq", "form_id"]).select(
        "seq", "form_id", "question_id", "rule", "detail")


def registry_rows(resolved: DataFrame) -> DataFrame:
    """Resolved entries back in the stored registry layout."""
    return resolved.select("seq", "form_id", "form_name", "target_table", "status",
                           F.transform("fields", lambda f: F.struct(*[f[k].alias(k) for k in FIELD_KEYS]))
                           .alias("fields"))

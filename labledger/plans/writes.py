"""Validated change batches driven by web-form posts.

Each route's posts are de-duplicated, parsed and checked rule by rule; a post
failing a rule is rejected with that rule's name and changes nothing, exactly
as a single failed form submission would.  Valid posts are then applied as if
one at a time in post_id order:

* inserts get ids after the stored maximum, by rank among accepted posts;
* for updates the last valid post per key wins, found with ``max_by``
  aggregates, which combine map-side, so a key that receives a third of all
  posts still never lands whole in one task.

Rows carry an existence time ``_since``: stored rows exist from the start,
rows inserted by a post from that post on.  A post may refer only to rows that
exist before it, which lets several routes be applied together in arrival
order (see ``plans.workflows``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.columns import first_failure, utc_date
from labledger.functions.text import brace_list_items, lexemes
from labledger.operators.identity import assign_identity
from labledger.plans.posts import route_posts
from labledger.session import materialize
from labledger.schemas import (
    EXPERIMENT_STATUSES, INCIDENT_TYPES, INSPECTION_OUTCOMES, INSPECTION_TYPES, SCHEMAS,
)

Tables = Mapping[str, DataFrame]

SINCE = "_since"
STORED = -(2 ** 63)
REJECT_COLUMNS = ["post_id", "route", "actor_id", "rule"]
INSPECTION_KEY = ["laboratoryid", "inspectorid", "scheduleddate"]
DECISIONS = ["in-progress", "cancelled"]


@dataclass
class ChangeResult:
    """Outcome of one change batch.

    ``table``: the whole table afterwards (with ``_since``);
    ``accepted``: inserted rows with their post_id, or the applied changes;
    ``rejected``: post_id, route, actor_id and the failed rule.
    """
    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def with_since(df: DataFrame) -> DataFrame:
    return df if SINCE in df.columns else df.withColumn(SINCE, F.lit(STORED).cast("long"))


def stored_columns(df: DataFrame, table: str) -> DataFrame:
    """The table's declared columns, in order, without bookkeeping columns."""
    return df.select(*SCHEMAS[table].names)


def _exists_before(since_col: str) -> Column:
    return F.col(since_col).isNotNull() & (F.col("post_id") > F.col(since_col))


def _posted(posts: DataFrame, as_col: str, id_col: str) -> DataFrame:
    """Distinct ids the posts name, under the reference table's column name."""
    return (posts.select(F.col(as_col).alias(id_col)).where(F.col(id_col).isNotNull())
            .distinct())


def _flag_ids(posts: DataFrame, df: DataFrame, id_col: str, as_col: str,
              flag: str) -> DataFrame:
    """The posted ids present in a reference table, renamed and flagged.

    The table is first cut down to the posted ids (a semi join whose small
    side is the posts), so a large table is never aggregated whole.
    """
    present = df.select(id_col).join(_posted(posts, as_col, id_col), id_col, "left_semi")
    return (present.select(F.col(id_col).alias(as_col)).distinct()
            .withColumn(flag, F.lit(True)))


def _rows_by_id(posts: DataFrame, df: DataFrame, id_col: str, as_col: str, since_col: str,
                **carry: str) -> DataFrame:
    """Per posted id: when it first exists and some of its (equal) values.

    Only the rows of ids the posts name are aggregated.
    """
    rows = with_since(df).join(_posted(posts, as_col, id_col), id_col, "left_semi")
    return (rows.groupBy(F.col(id_col).alias(as_col))
            .agg(F.min(SINCE).alias(since_col),
                 *[F.any_value(src).alias(dst) for dst, src in carry.items()]))


def _split(validated: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected posts of a validated batch.

    The batch is written once to the shared folder and read back, so the
    accepted rows, the rejects and any later key checks all read the same
    rows instead of re-running the validation joins.
    """
    checked = materialize(validated.withColumn("rule", rule), "validated-posts")
    ok = checked.where(F.col("rule").isNull()).drop("rule")
    bad = checked.where(F.col("rule").isNotNull()).select(*REJECT_COLUMNS)
    return ok, bad


def _max_id(df: DataFrame, id_col: str) -> int:
    """Stored maximum id (one scalar aggregate; 0 for an empty table)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def _append(table: str, stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    cols = SCHEMAS[table].names
    added = new_rows.select(*cols, F.col("post_id").alias(SINCE))
    return with_since(stored).select(*cols, SINCE).unionByName(added)


# ---------------------------------------------------------------- experiments

def add_experiments(t: Tables) -> ChangeResult:
    """Register experiments posted by research entities, with new ids."""
    posts = route_posts(t, "add_experiment")
    entities = _flag_ids(posts, t["researchentity"], "entityid", "actor_id", "_entity_ok")
    checked = posts.join(entities, "actor_id", "left")
    rule = first_failure([
        ("unknown_entity", F.col("_entity_ok")),
        ("bad_status", F.col("exstatus").isin(*EXPERIMENT_STATUSES)),
        ("bad_start_date", F.col("startdate").isNotNull()),
        ("bad_end_date", F.col("enddate_blank") | (F.col("enddate") > F.col("startdate"))),
    ])
    ok, rejected = _split(checked, rule)
    rows = ok.select(
        "post_id", F.col("actor_id").alias("entityid"),
        F.col("exstatus").alias("experimentstatus"),
        F.col("startdate").alias("experimentstartdate"),
        F.when(~F.col("enddate_blank"), F.col("enddate")).alias("experimentcloseddate"))
    start = _max_id(t["experiment"], "experimentid") + 1
    accepted = assign_identity(rows, "experimentid", ["post_id"], start=start).select(
        "experimentid", "post_id", "entityid", "experimentstatus",
        "experimentstartdate", "experimentcloseddate")
    return ChangeResult(_append("experiment", t["experiment"], accepted), accepted, rejected)


def experiment_update_changes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Valid owner updates (expid, post_id, status, end date) and rejects."""
    posts = route_posts(t, "update_experiment")
    exps = _rows_by_id(posts, t["experiment"], "experimentid", "expid", "_exp_since",
                       _owner="entityid", _start="experimentstartdate")
    checked = posts.join(exps, "expid", "left")
    rule = first_failure([
        ("unknown_experiment", _exists_before("_exp_since")),
        ("not_owner", F.col("_owner") == F.col("actor_id")),
        ("bad_status", F.col("exstatus").isin(*EXPERIMENT_STATUSES)),
        ("bad_end_date", F.col("enddate_blank")
         | (F.col("enddate").isNotNull()
            & (F.col("_start").isNull() | (F.col("enddate") > F.col("_start"))))),
    ])
    ok, rejected = _split(checked, rule)
    changes = ok.select("expid", "post_id", F.col("exstatus").alias("status"),
                        F.when(~F.col("enddate_blank"), F.col("enddate")).alias("end"))
    return changes, rejected


def experiment_decision_changes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Valid approve/decline posts, by id alone, as the approval handler takes them."""
    posts = route_posts(t, "approve_exp")
    exps = _rows_by_id(posts, t["experiment"], "experimentid", "expid", "_exp_since")
    checked = posts.join(exps, "expid", "left")
    rule = first_failure([
        ("unknown_experiment", _exists_before("_exp_since")),
        ("bad_status", F.col("exstatus").isin(*EXPERIMENT_STATUSES)),
    ])
    ok, rejected = _split(checked, rule)
    changes = ok.select("expid", "post_id", F.col("exstatus").alias("status"),
                        F.lit(None).cast("date").alias("end"))
    return changes, rejected


def apply_experiment_changes(experiments: DataFrame, changes: DataFrame) -> DataFrame:
    """Status from the last valid change; end date from the last one that sets it."""
    last = changes.groupBy("expid").agg(
        F.max_by("status", "post_id").alias("_status"),
        F.max_by("end", F.when(F.col("end").isNotNull(), F.col("post_id"))).alias("_end"))
    exp = with_since(experiments)
    joined = exp.join(last, exp["experimentid"] == last["expid"], "left")
    return joined.select(
        *[F.coalesce("_status", "experimentstatus").alias(c) if c == "experimentstatus"
          else F.coalesce("_end", "experimentcloseddate").alias(c) if c == "experimentcloseddate"
          else F.col(c) for c in exp.columns])


def update_experiments(t: Tables) -> ChangeResult:
    """Apply owners' status and end-date changes where id and owner match."""
    changes, rejected = experiment_update_changes(t)
    return ChangeResult(apply_experiment_changes(t["experiment"], changes), changes, rejected)


def decide_experiments(t: Tables) -> ChangeResult:
    """Apply approval decisions by id, with no role or prior-status check."""
    changes, rejected = experiment_decision_changes(t)
    return ChangeResult(apply_experiment_changes(t["experiment"], changes), changes, rejected)


def decide_experiments_strict(t: Tables) -> ChangeResult:
    """Apply decisions only as the workflow intends.

    An administrator moves an ``initiated`` experiment to ``in-progress`` or
    ``cancelled``.  After the first such decision the experiment is no longer
    initiated, so later decisions on it are rejected as ``not_initiated``.
    """
    posts = route_posts(t, "approve_exp")
    admins = _flag_ids(posts, t["administrator"], "administratorid", "actor_id", "_admin_ok")
    exps = _rows_by_id(posts, t["experiment"], "experimentid", "expid", "_exp_since",
                       _status="experimentstatus")
    checked = posts.join(admins, "actor_id", "left").join(exps, "expid", "left")
    rule = first_failure([
        ("not_administrator", F.col("_admin_ok")),
        ("bad_decision", F.col("exstatus").isin(*DECISIONS)),
        ("unknown_experiment", _exists_before("_exp_since")),
        ("not_initiated", F.col("_status") == "initiated"),
    ])
    ok, rejected = _split(checked, rule)
    first = ok.groupBy("expid").agg(F.min("post_id").alias("_first"))
    ranked = ok.join(first, "expid", "inner")
    winners = ranked.where(F.col("post_id") == F.col("_first"))
    later = (ranked.where(F.col("post_id") != F.col("_first"))
             .withColumn("rule", F.lit("not_initiated")).select(*REJECT_COLUMNS))
    changes = winners.select("expid", "post_id", F.col("exstatus").alias("status"),
                             F.lit(None).cast("date").alias("end"))
    return ChangeResult(apply_experiment_changes(t["experiment"], changes), changes,
                        rejected.unionByName(later))


# ---------------------------------------------------------------- laboratories

def _level_ok(c: str, lo: int, hi: int) -> Column:
    return F.col(c).between(lo, hi)


def add_labs(t: Tables) -> ChangeResult:
    """Register laboratories posted by research entities, with new ids."""
    posts = route_posts(t, "add_lab")
    entities = _flag_ids(posts, t["researchentity"], "entityid", "actor_id", "_entity_ok")
    checked = posts.join(entities, "actor_id", "left")
    rule = first_failure([
        ("unknown_entity", F.col("_entity_ok")),
        ("bad_safety_level", _level_ok("safetylevel", 0, 3)),
        ("bad_managed_since_date", F.col("msdate").isNotNull()),
    ])
    ok, rejected = _split(checked, rule)
    rows = ok.select("post_id", "safetylevel", F.col("actor_id").alias("managingentityid"),
                     F.col("msdate").alias("managedsincedate"))
    start = _max_id(t["laboratory"], "laboratoryid") + 1
    accepted = assign_identity(rows, "laboratoryid", ["post_id"], start=start).select(
        "laboratoryid", "post_id", "safetylevel", "managingentityid", "managedsincedate")
    return ChangeResult(_append("laboratory", t["laboratory"], accepted), accepted, rejected)


def update_labs(t: Tables) -> ChangeResult:
    """Apply owners' safety-level and managed-since changes where id and owner match."""
    posts = route_posts(t, "update_lab")
    labs = _rows_by_id(posts, t["laboratory"], "laboratoryid", "labid", "_lab_since",
                       _owner="managingentityid")
    checked = posts.join(labs, "labid", "left")
    rule = first_failure([
        ("unknown_laboratory", _exists_before("_lab_since")),
        ("not_owner", F.col("_owner") == F.col("actor_id")),
        ("bad_safety_level", _level_ok("safetylevel", 0, 3)),
        ("bad_managed_since_date", F.col("msdate").isNotNull()),
    ])
    ok, rejected = _split(checked, rule)
    changes = ok.select("labid", "post_id", "safetylevel", "msdate")
    last = changes.groupBy("labid").agg(
        F.max_by(F.struct("safetylevel", "msdate"), "post_id").alias("_new"))
    lab = with_since(t["laboratory"])
    joined = lab.join(last, lab["laboratoryid"] == last["labid"], "left")
    table = joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new.safetylevel")).otherwise(F.col(c)).alias(c)
        if c == "safetylevel" else
        F.when(F.col("_new").isNotNull(), F.col("_new.msdate")).otherwise(F.col(c)).alias(c)
        if c == "managedsincedate" else F.col(c) for c in lab.columns])
    return ChangeResult(table, changes, rejected)


def audit_inserts(t: Tables, username: str, addedtime) -> ChangeResult:
    """Insert extended laboratory registrations and audit each inserted row.

    ``accepted`` holds the audit rows: the inserted row's six columns, the
    user and the date, one per inserted laboratory.  Only inserts through
    this route are audited.
    """
    posts = route_posts(t, "add_lab_extended")
    entities = _flag_ids(posts, t["researchentity"], "entityid", "actor_id", "_entity_ok")
    checked = (posts.join(entities, "actor_id", "left")
               .withColumn("_schedule", brace_list_items(F.col("schedule"))))
    rule = first_failure([
        ("unknown_entity", F.col("_entity_ok")),
        ("bad_safety_level", _level_ok("safetylevel", 0, 3)),
        ("bad_managed_since_date", F.col("msdate").isNotNull()),
        ("bad_schedule", F.col("_schedule").isNotNull()),
    ])
    ok, rejected = _split(checked, rule)
    rows = ok.select("post_id", "safetylevel", F.col("actor_id").alias("managingentityid"),
                     F.col("msdate").alias("managedsincedate"),
                     F.col("_schedule").alias("inspectionschedule"),
                     lexemes(F.col("certifications")).alias("inspectioncertifications"))
    start = _max_id(t["laboratory_with_array"], "laboratoryid") + 1
    numbered = assign_identity(rows, "laboratoryid", ["post_id"], start=start)
    audit = numbered.select(*SCHEMAS["laboratory_with_array"].names,
                            F.lit(username).alias("username"),
                            F.lit(addedtime).cast("date").alias("addedtime"), "post_id")
    return ChangeResult(_append("laboratory_with_array", t["laboratory_with_array"], numbered),
                        audit, rejected)


# ---------------------------------------------------------------- inspections

def _inspection_key_from_posts(df: DataFrame, inspector_col: str) -> DataFrame:
    """Posts with the inspection key they name, under the table's column names."""
    rest = [c for c in df.columns if c not in ("labid", "scheddate", "inspectorid")]
    return df.select(F.col("labid").alias("laboratoryid"),
                     F.col(inspector_col).alias("inspectorid"),
                     F.col("scheddate").alias("scheduleddate"), *rest)


def _existing_keys(inspections: DataFrame, wanted: DataFrame) -> DataFrame:
    """When each wanted inspection key first exists, read from the big table.

    The wanted keys (from posts) are the small side: the semi join lets
    Catalyst broadcast them, or shuffle both sides if they are not small,
    and only matching keys leave the scan side.
    """
    keys = wanted.select(*INSPECTION_KEY).distinct()
    return (with_since(inspections).select(*INSPECTION_KEY, SINCE)
            .join(keys, INSPECTION_KEY, "left_semi")
            .groupBy(*INSPECTION_KEY).agg(F.min(SINCE).alias("_key_since")))


def add_inspections(t: Tables) -> ChangeResult:
    """Append inspectors' reports unreviewed, so they enter the review queue."""
    posts = route_posts(t, "add_inspection")
    labs = _rows_by_id(posts, t["laboratory"], "laboratoryid", "labid", "_lab_since")
    inspectors = _flag_ids(posts, t["inspector"], "inspectorid", "actor_id", "_inspector_ok")
    checked = posts.join(labs, "labid", "left").join(inspectors, "actor_id", "left")
    rule = first_failure([
        ("unknown_laboratory", _exists_before("_lab_since")),
        ("unknown_inspector", F.col("_inspector_ok")),
        ("bad_scheduled_date", F.col("scheddate").isNotNull()),
        ("bad_inspection_type", F.col("insptype").isin(*INSPECTION_TYPES)),
        ("bad_outcome", F.col("inspoutcome").isin(*INSPECTION_OUTCOMES)),
    ])
    ok, rejected = _split(checked, rule)
    cand = _inspection_key_from_posts(ok, "actor_id")
    taken = _existing_keys(t["laboratoryinspection"], cand)
    cand = cand.join(taken, INSPECTION_KEY, "left")
    first = (cand.where(F.col("_key_since").isNull())
             .groupBy(*INSPECTION_KEY).agg(F.min("post_id").alias("_first")))
    cand = cand.join(first, INSPECTION_KEY, "left")
    key_rule = first_failure([
        ("duplicate_key", F.col("_key_since").isNull() & (F.col("post_id") == F.col("_first"))),
    ])
    ok2, rejected2 = _split(cand, key_rule)
    accepted = ok2.select(*INSPECTION_KEY, F.col("insptype").alias("inspectiontype"),
                          F.col("inspoutcome").alias("inspectionoutcome"),
                          F.col("inspnotes").alias("inspectionnotes"),
                          F.lit(None).cast("bigint").alias("reviewedbyfacilitatorid"),
                          "post_id")
    return ChangeResult(_append("laboratoryinspection", t["laboratoryinspection"], accepted),
                        accepted, rejected.unionByName(rejected2))


def review_inspections(t: Tables) -> ChangeResult:
    """Record facilitator reviews; every row of a reviewed key takes the last reviewer."""
    posts = route_posts(t, "review_inspection")
    facilitators = _flag_ids(posts, t["facilitator"], "facilitatorid", "actor_id", "_fac_ok")
    keyed = _inspection_key_from_posts(posts, "inspectorid")
    existing = _existing_keys(t["laboratoryinspection"], keyed)
    checked = keyed.join(facilitators, "actor_id", "left").join(existing, INSPECTION_KEY, "left")
    rule = first_failure([
        ("unknown_facilitator", F.col("_fac_ok")),
        ("unknown_inspection", _exists_before("_key_since")),
    ])
    ok, rejected = _split(checked, rule)
    changes = ok.select(*INSPECTION_KEY, "post_id", F.col("actor_id").alias("reviewer"))
    last = changes.groupBy(*INSPECTION_KEY).agg(
        F.max_by("reviewer", "post_id").alias("_reviewer"))
    insp = with_since(t["laboratoryinspection"])
    table = insp.join(last, INSPECTION_KEY, "left").select(*[
        F.coalesce("_reviewer", "reviewedbyfacilitatorid").alias(c)
        if c == "reviewedbyfacilitatorid" else F.col(c) for c in insp.columns])
    return ChangeResult(table, changes, rejected)


# ---------------------------------------------------------------- incidents

def add_incidents(t: Tables) -> ChangeResult:
    """Append incident reports as open, opened on the posting day, unassigned.

    The posting day is the UTC date of ``posted_at``; occurred < reported <
    that day, strictly, so an incident reported on the posting day is
    rejected.  The owner of the laboratory is not checked.
    """
    posts = route_posts(t, "add_incident")
    labs = _rows_by_id(posts, t["laboratory"], "laboratoryid", "labid", "_lab_since")
    checked = (posts.join(labs, "labid", "left")
               .withColumn("_today", utc_date("posted_at")))
    rule = first_failure([
        ("unknown_laboratory", _exists_before("_lab_since")),
        ("bad_reported_date", F.col("reportdate").isNotNull()),
        ("bad_occurred_date", F.col("occurdate").isNotNull()),
        ("bad_threat_level", F.col("threatlevel").between(1, 5)),
        ("bad_incident_type", F.col("inctype").isin(*INCIDENT_TYPES)),
        ("missing_summary", F.col("incsummary").isNotNull()),
        ("incident_occurred_before_reported", F.col("occurdate") < F.col("reportdate")),
        ("incident_reported_before_opened", F.col("reportdate") < F.col("_today")),
    ])
    ok, rejected = _split(checked, rule)
    rows = ok.select(
        "post_id", F.col("labid").alias("laboratoryid"),
        F.col("reportdate").alias("incidentreporteddate"),
        F.col("occurdate").alias("incidentoccurreddate"), "threatlevel",
        F.col("inctype").alias("incidenttype"), F.col("incsummary").alias("incidentsummary"),
        F.lit(None).cast("bigint").alias("investigatedbyfacilitatorid"),
        F.lit("open").alias("investigationstatus"),
        F.col("_today").alias("investigationopendate"),
        F.lit(None).cast("date").alias("investigationcloseddate"))
    start = _max_id(t["incident"], "incidentid") + 1
    accepted = assign_identity(rows, "incidentid", ["post_id"], start=start).select(
        "incidentid", "post_id", *SCHEMAS["incident"].names[1:])
    return ChangeResult(_append("incident", t["incident"], accepted), accepted, rejected)


def incident_assignment_changes(t: Tables) -> tuple[DataFrame, DataFrame]:
    posts = route_posts(t, "assign_investigation")
    facilitators = _flag_ids(posts, t["facilitator"], "facilitatorid", "actor_id", "_fac_ok")
    incidents = _rows_by_id(posts, t["incident"], "incidentid", "incid", "_inc_since",
                            _reported="incidentreporteddate")
    checked = posts.join(facilitators, "actor_id", "left").join(incidents, "incid", "left")
    rule = first_failure([
        ("unknown_facilitator", F.col("_fac_ok")),
        ("unknown_incident", _exists_before("_inc_since")),
        ("incident_opened_after_reported", F.col("opendate") > F.col("_reported")),
    ])
    ok, rejected = _split(checked, rule)
    return ok.select("incid", "post_id", F.col("actor_id").alias("facilitator"),
                     "opendate"), rejected


def incident_closure_changes(t: Tables) -> tuple[DataFrame, DataFrame]:
    posts = route_posts(t, "close_investigation")
    incidents = _rows_by_id(posts, t["incident"], "incidentid", "incid", "_inc_since")
    checked = posts.join(incidents, "incid", "left")
    rule = first_failure([
        ("unknown_incident", _exists_before("_inc_since")),
        ("bad_closed_date", F.col("closedate").isNotNull()),
    ])
    ok, rejected = _split(checked, rule)
    return ok.select("incid", "post_id", "closedate"), rejected


def apply_incident_changes(incidents: DataFrame, assignments: DataFrame | None,
                           closures: DataFrame | None) -> DataFrame:
    """Investigator and open date from the last valid assignment; status and
    closing date from the last valid closure.  The two touch different
    columns, so their relative order does not matter."""
    inc = with_since(incidents)
    cols = {c: F.col(c) for c in inc.columns}
    if assignments is not None:
        last = assignments.groupBy("incid").agg(
            F.max_by(F.struct("facilitator", "opendate"), "post_id").alias("_assign"))
        inc = inc.join(last, inc["incidentid"] == last["incid"], "left").drop("incid")
        hit = F.col("_assign").isNotNull()
        cols["investigatedbyfacilitatorid"] = F.when(hit, F.col("_assign.facilitator")).otherwise(
            F.col("investigatedbyfacilitatorid"))
        cols["investigationopendate"] = F.when(hit, F.col("_assign.opendate")).otherwise(
            F.col("investigationopendate"))
    if closures is not None:
        last = closures.groupBy("incid").agg(F.max_by("closedate", "post_id").alias("_closed"))
        inc = inc.join(last, inc["incidentid"] == last["incid"], "left").drop("incid")
        hit = F.col("_closed").isNotNull()
        cols["investigationstatus"] = F.when(hit, F.lit("closed")).otherwise(
            F.col("investigationstatus"))
        cols["investigationcloseddate"] = F.when(hit, F.col("_closed")).otherwise(
            F.col("investigationcloseddate"))
    return inc.select(*[v.alias(k) for k, v in cols.items()])


def assign_investigations(t: Tables) -> ChangeResult:
    """Record which facilitator investigates an incident and when it opened."""
    changes, rejected = incident_assignment_changes(t)
    return ChangeResult(apply_incident_changes(t["incident"], changes, None), changes, rejected)


def close_investigations(t: Tables) -> ChangeResult:
    """Close investigations with their closing date (the actor is not checked)."""
    changes, rejected = incident_closure_changes(t)
    return ChangeResult(apply_incident_changes(t["incident"], None, changes), changes, rejected)

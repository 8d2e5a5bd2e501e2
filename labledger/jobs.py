"""Ready-to-run jobs: one function per query, taking (spark, root).

``root`` is the folder holding the tables as ``<name>.parquet``.  Each job
loads what it reads with the declared schemas and returns a lazy DataFrame;
jobs that publish tables write under ``labledger.session.shared_root``.
The report parameters below are the defaults the dashboards use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.operators.sampling import sample_rows
from labledger.plans import (
    checks, history, loading, lookups, maintenance, posts, queues, summaries, synth, trends, workflows, writes,
)
from labledger.schemas import SCHEMAS
from labledger.session import materialize, new_run_dir
from labledger.sources.store import Store, open_store
from labledger.sources.tables import load_tables, stream_path
from labledger.streaming import incident_queue, posts as post_streams

# Report parameters used by the dashboards.
AS_OF = dt.datetime(2026, 7, 1, 12, 0, 0)
SCHEDULE_MONTH = "September"
CERTIFICATION_TERMS = ["HazardousMaterials", "Safety1"]
APPROVER_LAST_NAME = "Vantor"
ENTITY_ID = 1
SUMMARY_TERMS = ["Freezer", "leaking"]
STEMMED_SUMMARY_TERMS = ["freezers", "leaks"]
# Days after which an open investigation is escalated.
OVERDUE_DAYS = 30
# Audit user and date recorded for extended laboratory registrations.
AUDIT_USER = "compliance_app"
AUDIT_DATE = dt.date(2026, 7, 1)

# Seeds and sizes of the generation jobs.
GENERATION_DATE = dt.date(2026, 7, 1)
EXTENDED_CERTIFICATIONS = "Safety1 Safety2 HazardousMaterials"
SAMPLE_SIZE, SAMPLE_SEED = 1000, 7
# People, entities and materials are generated in this multiple of the given ones.
GROWTH = 10

# Year for which inspections are planned.
PLANNED_YEAR = 2027

# Months of the compliance trend.
TREND_START, TREND_END = dt.date(2017, 1, 1), dt.date(2026, 6, 30)

# Inspection keys carry the same names in the change rows.
INSPECTION_KEY_FROM = {k: k for k in writes.INSPECTION_KEY}

# Tables a write store starts from.
STORE_TABLES = ["administrator", "facilitator", "inspector", "bioagent", "researchentity",
                "laboratory", "laboratory_with_array", "experiment", "experiment_bioagent",
                "laboratoryinspection", "incident", "form_posts"]


def approval_queue(spark: SparkSession, root: str) -> DataFrame:
    return queues.approval_queue(load_tables(spark, root))


def labs_recently_passed(spark: SparkSession, root: str) -> DataFrame:
    return queues.labs_recently_passed(load_tables(spark, root), AS_OF)


def labs_due_inspection(spark: SparkSession, root: str) -> DataFrame:
    return queues.labs_due_inspection(load_tables(spark, root), AS_OF)


def lab_inspection_status(spark: SparkSession, root: str) -> DataFrame:
    return queues.lab_inspection_status(load_tables(spark, root), AS_OF)


def inspection_review_queue(spark: SparkSession, root: str) -> DataFrame:
    return queues.inspection_review_queue(load_tables(spark, root))


def inspection_review_queue_keyed(spark: SparkSession, root: str) -> DataFrame:
    return queues.inspection_review_queue_keyed(load_tables(spark, root))


def open_incident_queue(spark: SparkSession, root: str) -> DataFrame:
    return queues.open_incident_queue(load_tables(spark, root))


def open_incident_queue_keyed(spark: SparkSession, root: str) -> DataFrame:
    return queues.open_incident_queue_keyed(load_tables(spark, root))


def scheduled_labs_recently_passed(spark: SparkSession, root: str) -> DataFrame:
    return queues.scheduled_labs_recently_passed(load_tables(spark, root),
                                                 SCHEDULE_MONTH, AS_OF)


def scheduled_labs_due_inspection(spark: SparkSession, root: str) -> DataFrame:
    return queues.scheduled_labs_due_inspection(load_tables(spark, root),
                                                SCHEDULE_MONTH, AS_OF)


def certified_lab_incidents(spark: SparkSession, root: str) -> DataFrame:
    return queues.certified_lab_incidents(load_tables(spark, root), CERTIFICATION_TERMS)


def experiments_by_approver(spark: SparkSession, root: str) -> DataFrame:
    return lookups.experiments_by_approver(load_tables(spark, root), APPROVER_LAST_NAME)


def experiment_approvers(spark: SparkSession, root: str) -> DataFrame:
    return lookups.experiment_approvers(load_tables(spark, root))


def entity_labs(spark: SparkSession, root: str) -> DataFrame:
    return lookups.entity_labs(load_tables(spark, root), ENTITY_ID)


def entity_experiments(spark: SparkSession, root: str) -> DataFrame:
    return lookups.entity_experiments(load_tables(spark, root), ENTITY_ID)


def actor_directory(spark: SparkSession, root: str) -> DataFrame:
    return lookups.actor_directory(load_tables(spark, root))


def actor_name(spark: SparkSession, root: str) -> DataFrame:
    return lookups.actor_name(load_tables(spark, root))


def composite_administrators(spark: SparkSession, root: str) -> DataFrame:
    return lookups.composite_administrators(load_tables(spark, root))


def latest_successful_inspection(spark: SparkSession, root: str) -> DataFrame:
    return lookups.latest_successful_inspection(load_tables(spark, root))


def deduplicated_inspections(spark: SparkSession, root: str) -> DataFrame:
    return lookups.deduplicated_inspections(load_tables(spark, root))


def lab_schedule_months(spark: SparkSession, root: str) -> DataFrame:
    return lookups.lab_schedule_months(load_tables(spark, root))


def certification_index(spark: SparkSession, root: str) -> DataFrame:
    return lookups.certification_index(load_tables(spark, root))


def incident_summary_search(spark: SparkSession, root: str) -> DataFrame:
    return lookups.incident_summary_search(load_tables(spark, root), SUMMARY_TERMS)


def retried_form_posts(spark: SparkSession, root: str) -> DataFrame:
    return lookups.retried_form_posts(load_tables(spark, root))


def typed_form_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.typed_form_posts(load_tables(spark, root)["form_posts"])


# ------------------------------------------------------------------ writes

def _new_store(spark: SparkSession, root: str) -> Store:
    """A fresh store under the shared folder, starting from ``root``'s tables."""
    return open_store(spark, new_run_dir(spark, "store"), root, STORE_TABLES, fresh=True)


def _publish_insert(spark: SparkSession, root: str, table: str,
                    result: writes.ChangeResult) -> DataFrame:
    store = _new_store(spark, root)
    store.publish(1, {
        table: ("append", result.accepted.select(*SCHEMAS[table].names)),
        "rejected_posts": ("append", result.rejected),
    })
    return result.accepted


def _publish_update(spark: SparkSession, root: str, table: str,
                    result: writes.ChangeResult, key_from: dict[str, str]) -> DataFrame:
    """Publish the rows of the keys the valid posts changed as an upsert.

    ``key_from`` maps the table's key columns to the change rows' columns.
    Returns the table as read back from the store.
    """
    key = workflows.TABLE_KEYS[table]
    changed = result.accepted.select(*[F.col(key_from[k]).alias(k) for k in key]).distinct()
    touched = result.table.select(*SCHEMAS[table].names).join(changed, key, "left_semi")
    store = _new_store(spark, root)
    store.publish(1, {
        table: ("upsert:" + ",".join(key), touched),
        "rejected_posts": ("append", result.rejected),
    })
    return store.read(table)


def add_experiments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_insert(spark, root, "experiment", writes.add_experiments(t))


def update_experiments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "experiment", writes.update_experiments(t),
                           {"experimentid": "expid"})


def decide_experiments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "experiment", writes.decide_experiments(t),
                           {"experimentid": "expid"})


def decide_experiments_strict(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "experiment", writes.decide_experiments_strict(t),
                           {"experimentid": "expid"})


def add_labs(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_insert(spark, root, "laboratory", writes.add_labs(t))


def update_labs(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "laboratory", writes.update_labs(t),
                           {"laboratoryid": "labid"})


def add_inspections(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_insert(spark, root, "laboratoryinspection", writes.add_inspections(t))


def add_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_insert(spark, root, "incident", writes.add_incidents(t))


def review_inspections(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "laboratoryinspection", writes.review_inspections(t),
                           INSPECTION_KEY_FROM)


def assign_investigations(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "incident", writes.assign_investigations(t),
                           {"incidentid": "incid"})


def close_investigations(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return _publish_update(spark, root, "incident", writes.close_investigations(t),
                           {"incidentid": "incid"})


def audit_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Insert extended registrations; the audit rows publish with the insert."""
    t = load_tables(spark, root)
    result = writes.audit_inserts(t, AUDIT_USER, AUDIT_DATE)
    store = _new_store(spark, root)
    store.publish(1, {
        "laboratory_with_array": ("append", result.accepted.select(
            *SCHEMAS["laboratory_with_array"].names)),
        "laboratory_audit": ("append", result.accepted.select(
            *SCHEMAS["laboratory_audit"].names)),
        "rejected_posts": ("append", result.rejected),
    })
    return store.read("laboratory_audit")


def approval_queue_after_decisions(spark: SparkSession, root: str) -> DataFrame:
    return workflows.approval_queue_after_decisions(load_tables(spark, root))


def review_queue_after_posts(spark: SparkSession, root: str) -> DataFrame:
    return workflows.review_queue_after_posts(load_tables(spark, root))


def incident_queue_after_posts(spark: SparkSession, root: str) -> DataFrame:
    return workflows.incident_queue_after_posts(load_tables(spark, root))


def labs_due_inspection_after_posts(spark: SparkSession, root: str) -> DataFrame:
    return workflows.labs_due_inspection_after_posts(load_tables(spark, root), AS_OF)


def apply_form_posts(spark: SparkSession, root: str) -> DataFrame:
    """Apply every route's posts and publish the results as one batch.

    Returns what was published: per table, the kind of write and its rows.
    """
    store = _new_store(spark, root)
    batch = workflows.apply_posts(store.tables(), AUDIT_USER, AUDIT_DATE)
    workflows.publish_posts(store, batch, 1)
    return published_summary(store, 1)


def published_summary(store: Store, batch_id: int) -> DataFrame:
    parts = []
    for b, name, kind, path in store.manifest():
        if b != batch_id:
            continue
        parts.append(store.spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
            F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ upkeep

def sync_extended_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Merge the laboratories into the extended registrations, auditing the inserted ones."""
    result = maintenance.sync_extended_registrations(load_tables(spark, root))
    inserted = result.table.where(F.col("change") == "inserted").drop("change")
    _new_store(spark, root).publish(1, {
        "laboratory_with_array": ("snapshot", result.table.drop("change")),
        "laboratory_audit": ("append", inserted.withColumns({
            "username": F.lit(AUDIT_USER), "addedtime": F.lit(AUDIT_DATE)})),
        "refused_laboratories": ("append", result.refused),
    })
    return result.table


def standardize_domain_values(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables with misspelt values corrected; return what was replaced."""
    result = maintenance.standardize_domain_values(load_tables(spark, root))
    _new_store(spark, root).publish(1, {name: ("snapshot", df) for name, df in result.tables.items()})
    return result.replaced


def merge_duplicate_entities(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables with entities of one name merged; return the staying entities."""
    result = maintenance.merge_duplicate_entities(load_tables(spark, root))
    _new_store(spark, root).publish(1, {name: ("snapshot", df) for name, df in result.tables.items()})
    return result.entities


def plan_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Append next year's routine inspections to the inspection table and return them."""
    planned = materialize(maintenance.plan_inspections(load_tables(spark, root), PLANNED_YEAR), "planned-inspections")
    _new_store(spark, root).publish(1, {"laboratoryinspection": ("append", planned)})
    return planned


def load_constrained_store(spark: SparkSession, root: str) -> DataFrame:
    """Publish a new store of the rows that keep all constraints, and the refused ones; count both."""
    result = loading.load_constrained(load_tables(spark, root))
    store = Store(spark, new_run_dir(spark, "constrained-store"), fresh=True)
    store.publish(0, {**{name: ("snapshot", df) for name, df in result.tables.items()},
                      "refused_rows": ("snapshot", result.refused)})
    return result.summary


# ------------------------------------------------------------------ trends

def inspection_lapses(spark: SparkSession, root: str) -> DataFrame:
    return trends.inspection_lapses(load_tables(spark, root), TREND_START, TREND_END)


def incident_materials(spark: SparkSession, root: str) -> DataFrame:
    return trends.incident_materials(load_tables(spark, root))


def experiment_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.experiment_status_history(load_tables(spark, root))


def monthly_compliance_report(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_compliance_report(load_tables(spark, root), TREND_START, TREND_END)


def incident_followup_inspections(spark: SparkSession, root: str) -> DataFrame:
    return trends.incident_followup_inspections(load_tables(spark, root))


def entity_material_holdings(spark: SparkSession, root: str) -> DataFrame:
    return trends.entity_material_holdings(load_tables(spark, root))


# ------------------------------------------------------------------ quality

def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.not_null_violations(load_tables(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.domain_violations(load_tables(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.range_violations(load_tables(spark, root))


def date_order_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.date_order_violations(load_tables(spark, root))


def duplicate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_key_violations(load_tables(spark, root))


def orphan_reference_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_reference_violations(load_tables(spark, root))


def length_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.length_bound_violations(load_tables(spark, root))


def constraint_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Check the date rules over all rows and record the adopted ones in a store."""
    store = _new_store(spark, root)
    adoption = materialize(checks.constraint_adoption(store.tables()), "constraint-adoption")
    checks.record_adopted_rules(store, adoption, 1)
    return adoption


def validate_and_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean tables and a quarantine of bad rows; return rows per rule."""
    store = _new_store(spark, root)
    result = checks.quarantine_tables(store.tables())
    checks.publish_quarantine(store, result, 1)
    return checks.quarantine_summary(store)


# ------------------------------------------------------------------ generation

def sample_inspections(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sample_rows(t["laboratoryinspection"], SAMPLE_SIZE, SAMPLE_SEED)


def generate_experiments(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_experiments(spark, load_tables(spark, root), 11, GENERATION_DATE)


def generate_links(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_links(spark, load_tables(spark, root), 12)


def generate_labs(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_labs(load_tables(spark, root), 13, GENERATION_DATE, extended=True,
                               certifications=EXTENDED_CERTIFICATIONS)


def generate_inspections(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_inspections(spark, load_tables(spark, root), 14, GENERATION_DATE)


def derive_incidents(spark: SparkSession, root: str) -> DataFrame:
    return synth.derive_incidents(load_tables(spark, root), 15)


def randomize_columns(spark: SparkSession, root: str) -> DataFrame:
    return synth.randomize_columns(load_tables(spark, root), 16)


def _growth(t, names: list[str]) -> dict[str, int]:
    return {name: GROWTH * t[name].count() for name in names}


def generate_entities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return synth.generate_entities(spark, t, 17, GENERATION_DATE, _growth(t, ["researchentity"])["researchentity"])


def generate_staff(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_staff(spark, _growth(load_tables(spark, root), list(synth.STAFF)), 18)


def generate_materials(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_materials(spark, 19, _growth(load_tables(spark, root), ["bioagent"])["bioagent"])


def seed_store(spark: SparkSession, root: str) -> DataFrame:
    """Publish a generated, related, rule-abiding store the size of the given tables.

    Returns each published table with its rows and its rule violations.
    """
    given = load_tables(spark, root)
    counts = {name: given[name].count() for name in [*synth.STAFF, "researchentity", "bioagent"]}
    return publish_seed_store(spark, counts, 1)


def publish_seed_store(spark: SparkSession, counts: dict[str, int], seed: int) -> DataFrame:
    """Publish a generated store with ``counts`` people, entities and materials; all else follows from these."""
    parents = synth.generate_parents(spark, counts, seed + 10, GENERATION_DATE)
    tables = synth.seed_store_tables(spark, parents, seed, GENERATION_DATE, AUDIT_USER)
    store = Store(spark, new_run_dir(spark, "seed-store"), fresh=True)
    store.publish(0, {name: ("snapshot", df) for name, df in tables.items()})
    stored = store.tables()
    report = [checks.not_null_violations(stored), checks.domain_violations(stored).drop("bad_values"),
              checks.range_violations(stored).drop("min_bad", "max_bad"),
              checks.date_order_violations(stored).drop("distinct_ids", "rule")
              .withColumn("column_name", F.lit(None).cast("string")),
              checks.orphan_reference_violations(stored).drop("missing_ids"),
              checks.duplicate_key_violations(stored).drop("keys_repeated")
              .withColumnRenamed("key_columns", "column_name")]
    bad = report[0].select("table_name", "violations")
    for r in report[1:]:
        bad = bad.unionByName(r.select("table_name", "violations"))
    bad = bad.groupBy("table_name").agg(F.sum("violations").cast("long").alias("violations"))
    rows = None
    for name in tables:
        part = stored[name].groupBy().count().select(F.lit(name).alias("table_name"),
                                                     F.col("count").alias("rows"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.join(bad, "table_name", "left").select(
        "table_name", "rows", F.coalesce("violations", F.lit(0)).alias("violations"))


# ------------------------------------------------------------------ streaming

def audit_insert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the posts, inserting and auditing extended registrations per batch."""
    store = _new_store(spark, root)
    query = post_streams.run_post_stream(
        spark, stream_path(root, "form_posts"), store, new_run_dir(spark, "audit-stream-checkpoint"),
        post_streams.audit_batch_handler(store, AUDIT_USER, AUDIT_DATE))
    query.awaitTermination()
    return store.read("laboratory_audit")


def form_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the posts through the whole write job; return the store's tables' sizes."""
    store = _new_store(spark, root)
    query = post_streams.run_post_stream(
        spark, stream_path(root, "form_posts"), store, new_run_dir(spark, "post-stream-checkpoint"),
        post_streams.form_post_batch_handler(store, AUDIT_USER, AUDIT_DATE))
    query.awaitTermination()
    return store_summary(store)


def store_summary(store: Store) -> DataFrame:
    """table_name, rows for every table in a store's current state."""
    out = None
    for name in sorted({n for _, n, *_ in store.manifest()}):
        part = store.read(name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def open_incident_queue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream incident rows into the open-incident queue; return the queue."""
    sink = new_run_dir(spark, "incident-queue")
    query = incident_queue.run_open_incident_queue(
        spark, stream_path(root, "incident"), load_tables(spark, root), sink,
        new_run_dir(spark, "incident-queue-checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(sink)


# ------------------------------------------------------------------ summaries

def entity_compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.entity_compliance_summary(load_tables(spark, root), AS_OF)


def facilitator_workload(spark: SparkSession, root: str) -> DataFrame:
    return summaries.facilitator_workload(load_tables(spark, root))


def post_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.post_rejection_summary(load_tables(spark, root), AUDIT_USER, AUDIT_DATE)


def overdue_investigations(spark: SparkSession, root: str) -> DataFrame:
    return summaries.overdue_investigations(load_tables(spark, root), AS_OF, OVERDUE_DAYS)


def inspector_activity(spark: SparkSession, root: str) -> DataFrame:
    return summaries.inspector_activity(load_tables(spark, root))


def incident_summary_search_stemmed(spark: SparkSession, root: str) -> DataFrame:
    """The summary search with English stop words and stems ("leaks" finds "leaking")."""
    return lookups.incident_summary_search(load_tables(spark, root), STEMMED_SUMMARY_TERMS,
                                           config="english")

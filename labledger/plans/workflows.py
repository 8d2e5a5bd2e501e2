"""Queues after posted changes, and the whole post-application job.

Routes are applied together in arrival order by carrying each row's
existence time (``_since``): a post may only refer to rows that exist
before it, whichever route inserted them.  Routes that set the same column
(owner updates and approval decisions both set an experiment's status) are
merged before the last-post-wins reduction.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.plans import queues, writes
from labledger.schemas import SCHEMAS
from labledger.sources.store import Store

Tables = Mapping[str, DataFrame]


def replace(t: Tables, **frames: DataFrame) -> Tables:
    if hasattr(t, "with_tables"):
        return t.with_tables(**frames)
    merged = dict(t)
    merged.update(frames)
    return merged


def approval_queue_after_decisions(t: Tables) -> DataFrame:
    """The approval queue once administrators' posted decisions are applied."""
    decided = writes.decide_experiments(t)
    return queues.approval_queue(replace(t, experiment=decided.table))


def inspections_after_posts(t: Tables) -> DataFrame:
    """Inspections after posted reports are added and posted reviews recorded."""
    added = writes.add_inspections(t)
    reviewed = writes.review_inspections(replace(t, laboratoryinspection=added.table))
    return reviewed.table


def review_queue_after_posts(t: Tables) -> DataFrame:
    return queues.inspection_review_queue(
        replace(t, laboratoryinspection=inspections_after_posts(t)))


def incidents_after_posts(t: Tables) -> DataFrame:
    """Incidents after posted reports, assignments and closures, in arrival order."""
    added = writes.add_incidents(t)
    t2 = replace(t, incident=added.table)
    with ThreadPoolExecutor(max_workers=2) as pool:
        assign_f = pool.submit(writes.incident_assignment_changes, t2)
        close_f = pool.submit(writes.incident_closure_changes, t2)
        (assignments, _), (closures, _) = assign_f.result(), close_f.result()
    return writes.apply_incident_changes(added.table, assignments, closures)


def incident_queue_after_posts(t: Tables) -> DataFrame:
    return queues.open_incident_queue_keyed(replace(t, incident=incidents_after_posts(t)))


def labs_due_inspection_after_posts(t: Tables, as_of) -> DataFrame:
    """Laboratories still due once posted inspection reports are added."""
    added = writes.add_inspections(t)
    return queues.labs_due_inspection(replace(t, laboratoryinspection=added.table), as_of)


@dataclass
class PostBatch:
    """Everything one application of posts publishes together.

    ``tables``: each changed table in full; ``inserted``: only its rows added
    by insert routes; ``touched``: its rows whose key a valid post inserted or
    changed; ``routes``: the routes present among the posts.
    """
    tables: dict[str, DataFrame]
    inserted: dict[str, DataFrame]
    touched: dict[str, DataFrame]
    appended: dict[str, DataFrame]
    audit: DataFrame
    rejected: DataFrame
    routes: set[str]


# Key columns by which changed rows replace stored rows.
TABLE_KEYS = {
    "laboratory": ["laboratoryid"],
    "experiment": ["experimentid"],
    "laboratoryinspection": ["laboratoryid", "inspectorid", "scheduleddate"],
    "incident": ["incidentid"],
}
# Deltas a table may collect before a batch writes it whole again.
MAX_DELTAS = 16

# Per table: the routes that insert rows and the routes that change rows.
TABLE_ROUTES = {
    "laboratory": (["add_lab"], ["update_lab"]),
    "experiment": (["add_experiment"], ["update_experiment", "approve_exp"]),
    "laboratoryinspection": (["add_inspection"], ["review_inspection"]),
    "incident": (["add_incident"], ["assign_investigation", "close_investigation"]),
}


def apply_posts(t: Tables, username: str, addedtime) -> PostBatch:
    """Validate every route's posts and apply them in arrival order.

    Laboratories added by earlier posts can receive updates, inspections and
    incidents from later posts; experiments, inspections and incidents added
    by posts can be updated, reviewed, assigned or closed by later ones.

    The route chains that do not depend on each other (laboratories,
    extended registrations, experiments) are validated as concurrent Spark
    jobs; inspections and incidents follow once the laboratories are known.
    """

    def keys_of(*frames):
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.distinct()

    def lab_chain():
        new_labs = writes.add_labs(t)
        labs = writes.update_labs(replace(t, laboratory=new_labs.table))
        touched = keys_of(new_labs.accepted.select("laboratoryid"),
                          labs.accepted.select(F.col("labid").alias("laboratoryid")))
        return labs.table, touched, [new_labs.rejected, labs.rejected]

    def extended_chain():
        extended = writes.audit_inserts(t, username, addedtime)
        return extended, [extended.rejected]

    def experiment_chain():
        new_exps = writes.add_experiments(t)
        t2 = replace(t, experiment=new_exps.table)
        updates, bad_updates = writes.experiment_update_changes(t2)
        decisions, bad_decisions = writes.experiment_decision_changes(t2)
        changes = updates.unionByName(decisions)
        table = writes.apply_experiment_changes(new_exps.table, changes)
        touched = keys_of(new_exps.accepted.select("experimentid"),
                          changes.select(F.col("expid").alias("experimentid")))
        return table, touched, [new_exps.rejected, bad_updates, bad_decisions]

    def inspection_chain(t3):
        new_insp = writes.add_inspections(t3)
        reviews = writes.review_inspections(replace(t3, laboratoryinspection=new_insp.table))
        key = TABLE_KEYS["laboratoryinspection"]
        touched = keys_of(new_insp.accepted.select(*key), reviews.accepted.select(*key))
        return reviews.table, touched, [new_insp.rejected, reviews.rejected]

    def incident_chain(t3):
        new_inc = writes.add_incidents(t3)
        t4 = replace(t3, incident=new_inc.table)
        assignments, bad_assign = writes.incident_assignment_changes(t4)
        closures, bad_close = writes.incident_closure_changes(t4)
        table = writes.apply_incident_changes(new_inc.table, assignments, closures)
        touched = keys_of(new_inc.accepted.select("incidentid"),
                          assignments.select(F.col("incid").alias("incidentid")),
                          closures.select(F.col("incid").alias("incidentid")))
        return table, touched, [new_inc.rejected, bad_assign, bad_close]

    with ThreadPoolExecutor(max_workers=4) as pool:
        labs_f = pool.submit(lab_chain)
        ext_f = pool.submit(extended_chain)
        exp_f = pool.submit(experiment_chain)
        labs, lab_keys, lab_rejects = labs_f.result()
        t3 = replace(t, laboratory=labs)
        insp_f = pool.submit(inspection_chain, t3)
        inc_f = pool.submit(incident_chain, t3)
        extended, ext_rejects = ext_f.result()
        experiments, exp_keys, exp_rejects = exp_f.result()
        inspections, insp_keys, insp_rejects = insp_f.result()
        incidents, inc_keys, inc_rejects = inc_f.result()

    rejects = lab_rejects + ext_rejects + exp_rejects + insp_rejects + inc_rejects
    rejected = rejects[0]
    for r in rejects[1:]:
        rejected = rejected.unionByName(r)

    def declared(name: str, df: DataFrame) -> DataFrame:
        return df.select(*SCHEMAS[name].names)

    full = {"laboratory": labs, "experiment": experiments,
            "laboratoryinspection": inspections, "incident": incidents}
    keys = {"laboratory": lab_keys, "experiment": exp_keys,
            "laboratoryinspection": insp_keys, "incident": inc_keys}
    routes = {r.route for r in t["form_posts"].select("route").distinct().collect()}
    return PostBatch(
        tables={name: declared(name, df) for name, df in full.items()},
        inserted={name: declared(name, df.where(F.col(writes.SINCE) != F.lit(writes.STORED)))
                  for name, df in full.items()},
        touched={name: declared(name, df.join(keys[name], TABLE_KEYS[name], "left_semi"))
                 for name, df in full.items()},
        routes=routes,
        appended={
            "laboratory_with_array": declared("laboratory_with_array", extended.table.where(
                F.col(writes.SINCE) != F.lit(writes.STORED))),
        },
        audit=extended.accepted.select(*SCHEMAS["laboratory_audit"].names),
        rejected=rejected)


def table_frames(batch: PostBatch, store: Store | None = None,
                 max_deltas: int = MAX_DELTAS) -> dict[str, tuple[str, DataFrame]]:
    """What to write per changed table, by the routes the posts used.

    A table no route touched is not written; one that only received inserts
    gets its new rows appended; one that received updates gets the rows of
    the keys the posts touched as an upsert.  Once a table has collected
    ``max_deltas`` upserts (or with no store to count them) it is written
    whole, which compacts it.
    """
    frames = {}
    for name, (inserts, updates) in TABLE_ROUTES.items():
        if batch.routes & set(updates):
            if store is None or store.deltas_since_snapshot(name) >= max_deltas:
                frames[name] = ("snapshot", batch.tables[name])
            else:
                kind = "upsert:" + ",".join(TABLE_KEYS[name])
                frames[name] = (kind, batch.touched[name])
        elif batch.routes & set(inserts):
            frames[name] = ("append", batch.inserted[name])
    return frames


def publish_posts(store: Store, batch: PostBatch, batch_id: int,
                  extra: dict[str, tuple[str, DataFrame]] | None = None,
                  max_deltas: int = MAX_DELTAS, source: str | None = None) -> None:
    """Publish new tables, appended rows, audit rows and rejects together."""
    frames = table_frames(batch, store, max_deltas)
    frames.update({name: ("append", df) for name, df in batch.appended.items()})
    frames["laboratory_audit"] = ("append", batch.audit)
    frames["rejected_posts"] = ("append", batch.rejected.withColumn(
        "batch_id", F.lit(batch_id).cast("long")))
    frames.update(extra or {})
    store.publish(batch_id, frames, source)

"""A batch of posts equals its posts applied one at a time; workflow laws hold."""

import collections

import pytest
from pyspark.sql import functions as F

from labledger.plans import queues, summaries, workflows, writes
from labledger.plans.posts import ROUTE_FIELDS
from labledger.schemas import SCHEMAS
from labledger.sources.tables import load_tables
from tests.compare import norm
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, sf_dir("sf0.001"))


def bag(df, cols):
    return collections.Counter(norm(r) for r in df.select(*cols).collect())


def one_by_one(spark, t, route, table, op, limit=12):
    """Apply the route's first ``limit`` posts in post_id order, one post per batch."""
    posts = t["form_posts"].where(F.col("route") == route)
    ids = sorted({r.post_id for r in posts.select("post_id").collect()})[:limit]
    subset = posts.where(F.col("post_id").isin(ids))
    state = t.with_tables(form_posts=subset)
    current = state[table]
    for pid in ids:
        step = state.with_tables(**{table: current,
                                    "form_posts": subset.where(F.col("post_id") == pid)})
        rows = op(step).table.select(*SCHEMAS[table].names).collect()
        current = spark.createDataFrame(rows, SCHEMAS[table])
    batch = op(state).table.select(*SCHEMAS[table].names)
    return bag(current, SCHEMAS[table].names), bag(batch, SCHEMAS[table].names)


@pytest.mark.parametrize("route, table, op", [
    ("update_experiment", "experiment", writes.update_experiments),
    ("approve_exp", "experiment", writes.decide_experiments_strict),
    ("add_inspection", "laboratoryinspection", writes.add_inspections),
    ("add_incident", "incident", writes.add_incidents),
    ("update_lab", "laboratory", writes.update_labs),
])
def test_batch_equals_one_by_one(spark, t, route, table, op):
    single, batch = one_by_one(spark, t, route, table, op)
    assert single == batch


def test_strict_decisions_only_move_initiated(t):
    before = {r.experimentid: r.experimentstatus for r in t["experiment"].collect()}
    after = writes.decide_experiments_strict(t).table.collect()
    for r in after:
        if r.experimentstatus != before[r.experimentid]:
            assert before[r.experimentid] == "initiated"
            assert r.experimentstatus in ("in-progress", "cancelled")


def test_decisions_leave_the_approval_queue(t):
    changes, _ = writes.experiment_decision_changes(t)
    last = {r.expid: r.status for r in changes.groupBy("expid")
            .agg(F.max_by("status", "post_id").alias("status")).collect()}
    queued = {r.experimentid for r in workflows.approval_queue_after_decisions(t).collect()}
    assert not {e for e, s in last.items() if s != "initiated"} & queued


def test_reviews_and_closures_leave_their_queues(t):
    reviewed = writes.review_inspections(t)
    keys = {tuple(r) for r in reviewed.accepted.select(
        "laboratoryid", "inspectorid", "scheduleddate").collect()}
    queue = queues.inspection_review_queue_keyed(
        t.with_tables(laboratoryinspection=reviewed.table))
    assert not keys & {tuple(r) for r in queue.select(
        "laboratoryid", "inspectorid", "scheduleddate").collect()}
    closed = writes.close_investigations(t)
    ids = {r.incid for r in closed.accepted.collect()}
    open_ids = {r.incidentid for r in queues.open_incident_queue_keyed(
        t.with_tables(incident=closed.table)).collect()}
    assert not ids & open_ids


def test_every_post_is_accepted_or_rejected(t):
    for route, op in [("add_experiment", writes.add_experiments), ("add_lab", writes.add_labs),
                      ("add_incident", writes.add_incidents),
                      ("add_inspection", writes.add_inspections)]:
        result = op(t)
        posts = t["form_posts"].where(F.col("route") == route).select("post_id").distinct().count()
        assert result.accepted.count() + result.rejected.count() == posts, route
        assert result.rejected.where(F.col("rule").isNull()).count() == 0


def test_rejection_summary_counts_each_rejected_post_once(t):
    summary = summaries.post_rejection_summary(t, "compliance_app", "2026-07-01").collect()
    rejected = workflows.apply_posts(t, "compliance_app", "2026-07-01").rejected
    assert sum(r.posts for r in summary) == rejected.count()
    assert rejected.select("post_id").distinct().count() == rejected.count()
    assert {r.route for r in summary} <= set(ROUTE_FIELDS)

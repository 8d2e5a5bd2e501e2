"""Physical plans of the read queries stay distributed and JVM-side."""

import contextlib
import io

import pytest

from labledger import jobs
from labledger.functions.text import holds_all_lexemes
from labledger.plans import lookups
from labledger.sources.tables import load_tables
from pyspark.sql import functions as F
from tests.conftest import sf_dir

READ_QUERIES = [
    "approval_queue", "labs_recently_passed", "labs_due_inspection", "lab_inspection_status",
    "inspection_review_queue", "inspection_review_queue_keyed", "open_incident_queue",
    "open_incident_queue_keyed", "scheduled_labs_recently_passed", "scheduled_labs_due_inspection",
    "certified_lab_incidents", "experiments_by_approver", "experiment_approvers", "entity_labs",
    "entity_experiments", "actor_directory", "actor_name", "composite_administrators",
    "latest_successful_inspection", "deduplicated_inspections", "lab_schedule_months",
    "certification_index", "incident_summary_search", "retried_form_posts", "typed_form_posts",
    "not_null_violations", "domain_violations", "range_violations", "date_order_violations",
    "duplicate_key_violations", "orphan_reference_violations", "length_bound_violations",
    "entity_compliance_summary", "facilitator_workload", "sample_inspections",
    "overdue_investigations", "inspector_activity",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def top_level_groups(text):
    """Number of top-level [...] groups in a plan argument line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_plan_has_no_udf_cross_join_or_global_window(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(")", 1)[1].strip() == "Window":
            args = next(x for x in lines[i + 1:] if x.startswith("Arguments:"))
            # [window expressions], [partition keys], [order]: a window with no
            # partition keys would run in a single task.
            assert top_level_groups(args) == 3, args


def test_filters_reach_the_scan(spark):
    plan = plan_text(jobs.labs_due_inspection(spark, sf_dir("sf0.001")))
    assert "EqualTo(inspectionoutcome,successful)" in plan
    assert "GreaterThanOrEqual(scheduleddate,2025-07-02)" in plan
    plan = plan_text(jobs.open_incident_queue(spark, sf_dir("sf0.001")))
    assert "Or(IsNull(investigationstatus),EqualTo(investigationstatus,open))" in plan


def test_index_search_equals_array_search(spark):
    t = load_tables(spark, sf_dir("odd"))
    index = lookups.certification_index(t)
    for terms in (["HazardousMaterials", "Safety1"], ["safety10"], ["SHARPS", "glovebox3"], []):
        by_index = {r.laboratoryid for r in lookups.labs_with_all_lexemes(index, terms).collect()}
        by_array = {r.laboratoryid for r in t["laboratory_with_array"].where(
            holds_all_lexemes(F.col("inspectioncertifications"), terms)).collect()}
        assert by_index == by_array, terms


def test_seed_store_abides_by_every_rule(spark):
    rows = jobs.seed_store(spark, sf_dir("sf0.001")).collect()
    assert {r.table_name for r in rows} >= {"experiment", "laboratoryinspection", "incident"}
    assert all(r.violations == 0 for r in rows)
    assert all(r.rows > 0 for r in rows)

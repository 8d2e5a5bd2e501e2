"""Quality reports and the quarantine job: planted faults are found, clean data passes."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from labledger.plans import checks
from labledger.schemas import COMPLIANCE_TABLES, SCHEMAS
from labledger.sources.store import Store
from labledger.sources.tables import load_tables
from labledger.session import materialize, new_run_dir
from tests.conftest import sf_dir


def _tables(spark, **rows):
    """Small tables built here; every table not given is empty."""
    frames = {}
    for name in COMPLIANCE_TABLES:
        frames[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return frames


D = dt.date


@pytest.fixture(scope="module")
def planted(spark):
    return _tables(
        spark,
        administrator=[(1, "Ada", "Vantor", ("Ada", "Vantor"))],
        researchentity=[(1, "Lab A", None, None, "0" * 21, None, 1, D(2020, 1, 1)),
                        (2, "Lab A", None, None, None, None, 9, None)],
        laboratory=[(1, 4, 1, D(2020, 1, 1)), (2, 2, 7, D(2020, 1, 1))],
        experiment=[(1, 1, "Initiated", D(2020, 1, 2), D(2020, 1, 2)),
                    (1, 1, "design", None, None)],
        experiment_bioagent=[(1, 5, decimal.Decimal("-1"), "MG"), (1, 5, decimal.Decimal("-1"), "MG")],
        incident=[(1, 2, D(2020, 1, 5), D(2020, 1, 5), 6, "theft", "s", None, "Open", D(2020, 1, 4), None)],
    )


def _as_dict(df, key_cols, value_col):
    return {tuple(r[k] for k in key_cols): r[value_col] for r in df.collect()}


def test_not_null_counts_planted(spark, planted):
    got = _as_dict(checks.not_null_violations(planted), ["table_name", "column_name"], "violations")
    assert got[("researchentity", "approvedbydate")] == 1
    assert got[("experiment", "experimentstartdate")] == 1
    assert ("researchentity", "contactfirstname") not in got
    assert got[("incident", "incidentid")] == 0


def test_domain_range_and_order_planted(spark, planted):
    dom = {(r.table_name, r.column_name): (r.violations, list(r.bad_values))
           for r in checks.domain_violations(planted).collect()}
    assert dom[("experiment", "experimentstatus")] == (1, ["Initiated"])
    assert dom[("experiment_bioagent", "agentunitofmeasure")] == (2, ["MG"])
    assert dom[("incident", "investigationstatus")] == (1, ["Open"])
    assert dom[("bioagent", "category")] == (0, [])
    rng = {(r.table_name, r.column_name): (r.violations, r.min_bad, r.max_bad)
           for r in checks.range_violations(planted).collect()}
    assert rng[("laboratory", "safetylevel")] == (1, 4.0, 4.0)
    assert rng[("incident", "threatlevel")] == (1, 6.0, 6.0)
    assert rng[("experiment_bioagent", "agentquantity")] == (2, -1.0, -1.0)
    order = {r.rule: (r.violations, r.distinct_ids) for r in checks.date_order_violations(planted).collect()}
    assert order["experiment_closed_after_start"] == (1, 1)
    assert order["incident_occurred_before_reported"] == (1, 1)
    assert order["incident_opened_after_reported"] == (1, 1)


def test_keys_orphans_lengths_planted(spark, planted):
    dup = {(r.table_name, r.key_columns): (r.violations, r.keys_repeated)
           for r in checks.duplicate_key_violations(planted).collect()}
    assert dup[("experiment", "experimentid")] == (1, 1)
    assert dup[("researchentity", "entityname")] == (1, 1)
    assert dup[("experiment_bioagent", "experimentid,agentid")] == (1, 1)
    assert dup[("incident", "incidentid")] == (0, 0)
    orphans = {(r.table_name, r.column_name): (r.violations, r.missing_ids)
               for r in checks.orphan_reference_violations(planted).collect()}
    assert orphans[("researchentity", "approvedbyadministratorid")] == (1, 1)
    assert orphans[("laboratory", "managingentityid")] == (1, 1)
    assert orphans[("experiment_bioagent", "agentid")] == (2, 1)
    lengths = {(r.table_name, r.column_name): (r.violations, r.longest)
               for r in checks.length_bound_violations(planted).collect()}
    assert lengths[("researchentity", "contactphonenumber")] == (1, 21)
    assert lengths[("researchentity", "contactemailaddress")] == (0, None)


def test_constraint_adoption_records_only_clean_rules(spark, planted):
    clean_exp = planted["experiment"].where("experimentstartdate IS NULL")
    t = dict(planted, experiment=clean_exp)
    adoption = {r.rule: (r.violations, r.adopted) for r in checks.constraint_adoption(t).collect()}
    assert adoption["experiment_closed_after_start"] == (0, True)
    assert adoption["incident_opened_after_reported"] == (1, False)
    store = Store(spark, new_run_dir(spark, "rules-test"))
    checks.record_adopted_rules(store, checks.constraint_adoption(t), 1)
    rules = {(r.table_name, r.rule) for r in checks.adopted_rules(store).collect()}
    assert ("experiment", "experiment_closed_after_start") in rules
    assert ("incident", "incident_opened_after_reported") not in rules


def test_quarantine_keeps_every_row_and_clean_tables_pass(spark):
    t = load_tables(spark, sf_dir("odd"))
    result = checks.quarantine_tables(t)
    bad = {r.table_name: r.n for r in result.quarantined.groupBy("table_name")
           .agg(F.sum("copies").alias("n")).collect()}
    for name in COMPLIANCE_TABLES:
        assert result.clean[name].count() + bad.get(name, 0) == t[name].count(), name
    clean = dict(result.clean)
    for report in (checks.not_null_violations, checks.domain_violations, checks.range_violations,
                   checks.date_order_violations, checks.duplicate_key_violations,
                   checks.length_bound_violations, checks.orphan_reference_violations):
        assert report(clean).where("violations > 0").count() == 0, report.__name__


def test_assessing_a_table_moves_no_whole_rows(spark, monkeypatch):
    """Rows meet the few values that break a rule where they are."""
    plans = {}

    def written(df, purpose):
        plans.setdefault(purpose, []).append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(checks, "materialize", written)
    checks.quarantine_tables(load_tables(spark, sf_dir("sf0.001")))
    assert len(plans["assessed"]) == len(COMPLIANCE_TABLES)
    assert not any("Exchange hashpartitioning" in plan for plan in plans["assessed"])

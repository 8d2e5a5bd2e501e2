"""Bulk inserts and updates: rules fail a statement or split off bad rows."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from labledger.functions.columns import stamp_context
from labledger.operators import changes
from labledger.session import new_run_dir
from labledger.sources.store import Store

TODAY = dt.date(2026, 7, 1)


@pytest.fixture()
def store(spark):
    s = Store(spark, new_run_dir(spark, "changes-test"), fresh=True)
    for name in ["researchentity", "laboratory", "incident", "experiment_bioagent",
                 "experiment", "bioagent"]:
        changes.create_table(spark, s, name, 0 if not s.manifest() else len(s.manifest()))
    return s


def test_insert_values_assigns_ids_and_defaults(spark, store):
    changes.insert_values(spark, store, "researchentity",
                          ["entityname", "approvedbyadministratorid"],
                          [("Lab A", 1), ("Lab B", 1)], 10, TODAY)
    rows = sorted(store.read("researchentity").collect(), key=lambda r: r.entityid)
    assert [(r.entityid, r.entityname, r.approvedbydate) for r in rows] == [
        (1, "Lab A", TODAY), (2, "Lab B", TODAY)]
    changes.insert_values(spark, store, "laboratory", ["safetylevel", "managingentityid"],
                          [(2, 1), (0, 2)], 11, TODAY)
    labs = store.read("laboratory").collect()
    assert sorted(r.laboratoryid for r in labs) == [1, 2]
    assert all(r.managedsincedate == TODAY for r in labs)


def test_a_bad_row_fails_the_whole_statement(spark, store):
    changes.insert_values(spark, store, "researchentity", ["entityname", "approvedbyadministratorid"],
                          [("Lab A", 1)], 10, TODAY)
    with pytest.raises(changes.RuleViolation) as err:
        changes.insert_values(spark, store, "laboratory", ["safetylevel", "managingentityid"],
                              [(2, 1), (7, 1), (1, 99)], 11, TODAY)
    assert err.value.counts == {"range:safetylevel": 1, "orphan:managingentityid": 1}
    assert store.read("laboratory").count() == 0


def test_reject_mode_splits_rows(spark, store):
    links = [(1, 1, decimal.Decimal("1"), "mg"), (1, 1, decimal.Decimal("2"), "mg"),
             (2, 1, decimal.Decimal("-3"), "MG")]
    bad = changes.insert_values(spark, store, "experiment_bioagent",
                                ["experimentid", "agentid", "agentquantity", "agentunitofmeasure"],
                                links, 12, TODAY, on_violation="reject")
    rules = sorted(tuple(sorted(r._rules)) for r in bad.collect())
    orphan = ("orphan:agentid", "orphan:experimentid")  # both parent tables are empty
    assert rules == [("domain:agentunitofmeasure", *orphan, "range:agentquantity"),
                     ("duplicate_key:experimentid,agentid", *orphan),
                     ("duplicate_key:experimentid,agentid", *orphan)]
    assert store.read("experiment_bioagent").count() == 0


def test_incident_defaults_and_date_rules(spark, store):
    changes.insert_values(spark, store, "researchentity", ["entityname", "approvedbyadministratorid"],
                          [("Lab A", 1)], 10, TODAY)
    changes.insert_values(spark, store, "laboratory", ["safetylevel", "managingentityid"],
                          [(1, 1)], 11, TODAY)
    cols = ["laboratoryid", "incidentreporteddate", "incidentoccurreddate", "threatlevel",
            "incidenttype", "incidentsummary"]
    # Reported today: the open date defaults to today, so "opened after reported" fails.
    bad = changes.insert_values(spark, store, "incident", cols,
                                [(1, TODAY - dt.timedelta(days=2), TODAY - dt.timedelta(days=3), 2, "spill", "s"),
                                 (1, TODAY, TODAY - dt.timedelta(days=1), 2, "spill", "s")],
                                12, TODAY, on_violation="reject")
    assert [list(r._rules) for r in bad.collect()] == [["incident_opened_after_reported"]]
    kept = store.read("incident").collect()
    assert [(r.incidentid, r.investigationstatus, r.investigationopendate) for r in kept] == [
        (1, "open", TODAY)]


def test_update_where_reads_old_values_and_checks_rules(spark):
    labs = spark.createDataFrame([(1, 1, 1, TODAY), (2, 3, 1, TODAY), (3, 0, 2, None)],
                                 "laboratoryid long, safetylevel int, managingentityid long, "
                                 "managedsincedate date")
    out, bad = changes.update_where("laboratory", labs, F.col("managingentityid") == 1,
                                    {"safetylevel": F.col("safetylevel") + 1},
                                    on_violation="reject")
    assert sorted((r.laboratoryid, r.safetylevel) for r in out.collect()) == [(1, 2), (2, 3), (3, 0)]
    assert [r.laboratoryid for r in bad.collect()] == [2]
    with pytest.raises(changes.RuleViolation):
        changes.update_all("laboratory", labs, {"safetylevel": F.lit(9)})


def test_reset_keeps_history_and_stamp(spark, store):
    changes.insert_values(spark, store, "researchentity", ["entityname", "approvedbyadministratorid"],
                          [("Lab A", 1)], 10, TODAY)
    changes.reset_tables(spark, store, ["researchentity"], 20)
    assert store.read("researchentity").count() == 0
    stamped = stamp_context(spark.range(1), dt.datetime(2026, 7, 1, 9), "auditor").first()
    assert (stamped.stamped_on, stamped.stamped_by) == (TODAY, "auditor")


def test_a_rule_that_is_not_adopted_stays_in_force(spark, store):
    from labledger.plans import checks
    changes.insert_values(spark, store, "researchentity", ["entityname", "approvedbyadministratorid"],
                          [("Lab A", 1)], 10, TODAY)
    changes.insert_values(spark, store, "laboratory", ["safetylevel", "managingentityid"],
                          [(1, 1)], 11, TODAY)
    adoption = spark.createDataFrame(
        [("incident_occurred_before_reported", "incident", 0, True),
         ("incident_opened_after_reported", "incident", 4, False)],
        "rule string, table_name string, violations long, adopted boolean")
    checks.record_adopted_rules(store, adoption, 12)
    cols = ["laboratoryid", "incidentreporteddate", "incidentoccurreddate", "threatlevel",
            "incidenttype", "incidentsummary"]
    with pytest.raises(changes.RuleViolation) as err:
        changes.insert_values(spark, store, "incident", cols,
                              [(1, TODAY, TODAY, 2, "spill", "s")], 13, TODAY)
    assert err.value.counts == {"incident_occurred_before_reported": 1,
                                "incident_opened_after_reported": 1}


def test_updates_check_keys_and_references(spark):
    labs = spark.createDataFrame([(1, 1, 1, TODAY), (2, 3, 1, TODAY)],
                                 "laboratoryid long, safetylevel int, managingentityid long, managedsincedate date")
    parents = {"researchentity": spark.createDataFrame([(1,)], "entityid long")}
    first = F.col("laboratoryid") == 1
    with pytest.raises(changes.RuleViolation) as err:
        changes.update_where("laboratory", labs, first, {"laboratoryid": F.lit(2)})
    assert err.value.counts == {"duplicate_key:laboratoryid": 1}
    out, bad = changes.update_where("laboratory", labs, first, {"managingentityid": F.lit(9)}, "reject", parents)
    assert [list(r._rules) for r in bad.collect()] == [["orphan:managingentityid"]]
    assert sorted(r.managingentityid for r in out.collect()) == [1, 1]

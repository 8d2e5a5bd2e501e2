"""Laws of the bulk upkeep jobs: what they write, and that a second run finds nothing to do."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labledger import jobs
from labledger.plans import checks, loading, maintenance
from labledger.schemas import DOMAINS, SCHEMAS
from labledger.sources.store import Store
from labledger.sources.tables import load_tables
from tests.compare import spark_rows
from tests.conftest import sf_dir

DAY = dt.date(2020, 5, 1)


def bag(df):
    return Counter(spark_rows(df))


@pytest.fixture
def stores(monkeypatch):
    """The stores that jobs open, to look at what they published."""
    opened, real = [], jobs._new_store
    monkeypatch.setattr(jobs, "_new_store", lambda *a: opened.append(real(*a)) or opened[-1])
    return opened


def test_sync_publishes_table_audit_and_refusals_together(spark, stores):
    root = sf_dir("odd")
    result = jobs.sync_extended_registrations(spark, root)
    store = Store(spark, stores[0].root)
    changes = Counter(r.change for r in result.select("change").collect())
    assert store.read("laboratory_audit").count() == changes["inserted"] > 0 < changes["updated"]
    assert bag(store.read("laboratory_with_array")) == bag(result.drop("change"))
    audited = store.read("laboratory_audit").select("username", "addedtime").distinct().collect()
    assert [tuple(r) for r in audited] == [("compliance_app", dt.date(2026, 7, 1))]
    labs = load_tables(spark, root)["laboratory"]
    refused = store.read("refused_laboratories")
    assert refused.where("rule is null").count() == 0
    assert refused.count() + result.join(labs, "laboratoryid", "left_semi").join(
        refused, "laboratoryid", "left_anti").count() == labs.count()
    again = maintenance.sync_extended_registrations(store.tables())
    assert {r.change for r in again.table.select("change").distinct().collect()} == {"unchanged"}
    assert bag(again.table.drop("change")) == bag(result.drop("change"))


def test_sync_of_single_rows(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    months = ["May"]
    t = {"researchentity": table("researchentity", [(1, *[None] * 7), (1, *[None] * 7)]),
         "laboratory": table("laboratory", [(1, 2, 1, DAY), (2, 2, 1, DAY), (2, 2, 1, DAY), (3, 4, 1, DAY), (4, None, 1, DAY),
                                            (5, 1, 9, DAY), (6, 1, 1, None), (None, 1, 1, DAY), (7, 0, 1, DAY)]),
         "laboratory_with_array": table("laboratory_with_array", [
             (1, None, 1, DAY, months, None), (3, 1, 1, DAY, None, months), (7, 0, 1, DAY, None, None), (8, 9, 9, None, None, None)])}
    result = maintenance.sync_extended_registrations(t)
    assert {(r.laboratoryid, r.safetylevel, r.change) for r in result.table.collect()} == {
        (1, 2, "updated"), (2, 2, "inserted"), (3, 1, "unchanged"), (7, 0, "unchanged"), (8, 9, "unchanged")}
    assert result.table.where("laboratoryid = 1").first().inspectionschedule == months
    assert {(r.laboratoryid, r.rule) for r in result.refused.collect()} == {
        (3, "bad_safety_level"), (4, "bad_safety_level"), (5, "unknown_entity"),
        (6, "missing_managed_since_date"), (None, "missing_laboratory_id")}


def test_corrections_lower_the_violations_by_what_they_changed(spark, stores):
    root = sf_dir("odd")
    replaced = jobs.standardize_domain_values(spark, root)
    before, after = load_tables(spark, root), stores[0].tables()
    counted = [{(r.table_name, r.column_name): r.violations for r in checks.domain_violations(t).collect()}
               for t in (before, after)]
    changed = Counter()
    for r in replaced.collect():
        changed[r.table_name, r.column_name] += r.changed_rows
    assert sum(changed.values()) > 0
    assert {k: counted[0][k] - counted[1][k] for k in counted[0]} == {k: changed[k] for k in counted[0]}
    for name in {table for table, *_ in DOMAINS}:
        columns = [c for c in SCHEMAS[name].names if (name, c) not in {(t, c) for t, c, _ in DOMAINS}]
        assert bag(before[name].select(*columns)) == bag(after[name].select(*columns))
    assert maintenance.standardize_domain_values(after).replaced.count() == 0


@pytest.mark.parametrize("column, stored, meant", [
    ("agentunitofmeasure", " ml", "ml"), ("agentunitofmeasure", "ML", None), ("agentunitofmeasure", " mL ", "mL"),
    ("incidenttype", " THEFT ", "theft"), ("incidenttype", "\ttheft", None), ("incidenttype", "theft", None),
    ("incidenttype", "", None), ("incidenttype", None, None)])
def test_allowed_spelling(spark, column, stored, meant):
    values = next(v for _, c, v in DOMAINS if c == column)
    row = spark.createDataFrame([(stored,)], f"{column} string")
    assert row.select(maintenance.allowed_spelling(column, values)).first()[0] == meant


def test_merged_entities_leave_no_reference_behind(spark, stores):
    """Letters beyond ASCII match in either case; blank names don't match each other."""
    names = [(1, "Aal Lab"), (2, " ÖKO lab"), (3, "öko Lab "), (4, ""), (5, " "), (6, "öko lab"), (7, "aal  lab"), (9, None)]
    t = {"researchentity": spark.createDataFrame([(i, n, *[None] * 6) for i, n in names], SCHEMAS["researchentity"]),
         "laboratory": spark.createDataFrame([(i, 1, i % 8, DAY) for i in range(24)], SCHEMAS["laboratory"]),
         "laboratory_with_array": spark.createDataFrame([(1, 1, 6, DAY, None, ["a"])], SCHEMAS["laboratory_with_array"]),
         "experiment": spark.createDataFrame([(1, 3, "design", DAY, None), (2, 77, "x", None, None)], SCHEMAS["experiment"])}
    result = maintenance.merge_duplicate_entities(t)
    got = {r.entityid: tuple(r)[2:] for r in result.entities.collect()}
    assert got == {1: ([], 3, 0, 0), 2: ([3, 6], 9, 1, 1), 4: ([], 3, 0, 0), 5: ([], 3, 0, 0), 7: ([], 3, 0, 0), 9: ([], 0, 0, 0)}
    assert {r.entityid for r in result.tables["experiment"].collect()} == {2, 77}
    again = maintenance.merge_duplicate_entities(result.tables)
    assert bag(again.entities.drop("merged_entityids")) == bag(result.entities.drop("merged_entityids"))
    assert again.entities.where(F.size("merged_entityids") > 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_planned_inspections_share_the_work(spark, stores, folder):
    root = sf_dir(folder)
    planned = jobs.plan_inspections(spark, root)
    rows, t = planned.collect(), load_tables(spark, root)
    inspectors = [r.inspectorid for r in t["inspector"].collect()]
    for month in [None, *range(1, 13)]:
        dealt = Counter(r.inspectorid for r in rows if month in (None, r.scheduleddate.month))
        assert max(dealt[i] for i in inspectors) - min(dealt[i] for i in inspectors) <= 1 and set(dealt) <= set(inspectors)
    months = {}
    for r in t["laboratory_with_array"].collect():
        months[r.laboratoryid] = {m for m in r.inspectionschedule or [] if m in maintenance.MONTHS}
    for r in t["laboratory"].collect():
        mine = [x.scheduleddate for x in rows if x.laboratoryid == r.laboratoryid]
        wanted = months.get(r.laboratoryid)
        assert len(mine) == (len(wanted) if wanted else 1)
        assert not wanted or {maintenance.MONTHS[d.month - 1] for d in mine} == wanted
    after = stores[0].tables()
    assert after["laboratoryinspection"].count() == t["laboratoryinspection"].count() + len(rows)
    assert maintenance.plan_inspections(after, 2027).count() == 0
    spread = {name: t[name].repartition(7) for name in ("laboratory", "laboratory_with_array", "laboratoryinspection", "inspector")}
    assert bag(maintenance.plan_inspections(spread, 2027)) == bag(planned)


def test_constrained_load_leaves_no_violation(spark):
    t = load_tables(spark, sf_dir("odd"))
    result = loading.load_constrained(t)
    for report in (checks.not_null_violations, checks.domain_violations, checks.range_violations, checks.date_order_violations,
                   checks.duplicate_key_violations, checks.orphan_reference_violations, checks.length_bound_violations):
        assert report(result.tables).where("violations > 0").count() == 0
    refused = Counter()
    for r in result.refused.collect():
        refused[r.table_name, r.reason] += r.copies
    for r in result.summary.collect():
        assert r.source_rows == t[r.table_name].count() == r.loaded + r.broke_rule + r.lost_parent + r.repeated
        assert r.loaded == result.tables[r.table_name].count()
        assert all(r[reason] == refused[r.table_name, reason] for reason in loading.OUTCOMES[1:])


def test_constrained_load_of_single_rows(spark):
    """A refused entity takes its laboratories along; of equal names the lowest id stays, of copies one."""
    rows = {"administrator": [(1, "A", "B", None)],
            "researchentity": [(3, "Same", None, None, None, None, 1, DAY), (2, "Same", None, None, None, None, 1, DAY),
                               (4, "Lost", None, None, None, None, 9, DAY), (5, None, None, None, None, None, 9, DAY)],
            "laboratory": [(1, 1, 2, DAY), (1, 1, 2, DAY), (1, 2, 2, DAY), (2, 1, 3, DAY), (3, 1, 4, DAY), (4, 7, 4, DAY)]}
    t = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in checks.COMPLIANCE_TABLES}
    result = loading.load_constrained(t)
    got = {r.table_name: tuple(r)[1:] for r in result.summary.collect()}
    assert (got["researchentity"], got["laboratory"], got["incident"]) == ((4, 1, 1, 1, 1), (6, 1, 1, 2, 2), (0, 0, 0, 0, 0))
    assert [r.entityid for r in result.tables["researchentity"].collect()] == [2]

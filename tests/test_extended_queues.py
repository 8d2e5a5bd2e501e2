"""Queues over extended registrations, on small made-up rows."""

import datetime as dt

import pytest

from labledger.plans import queues
from labledger.schemas import SCHEMAS

DAY = dt.date(2026, 1, 5)
AS_OF = dt.datetime(2026, 7, 1, 12)


@pytest.fixture(scope="module")
def t(spark):
    def lab(i, schedule, terms):
        return (i, 1, 1, DAY, schedule, terms)

    def case(i, lab, status):
        return (i, lab, DAY, DAY, i, "spill", "", None, status, DAY, None)

    rows = {
        "researchentity": [(1, "Owner", "A", "B", "1", "a@example.org", 1, DAY)],
        "laboratory_with_array": [lab(1, ["May", "September"], ["hazardousmaterials", "safety1", "x"]), lab(2, ["september"], ["safety1"]),
                                  lab(3, ["September"], None), lab(4, ["September", None], ["hazardousmaterials", "safety1"]), lab(5, None, [])],
        "laboratoryinspection": [(1, 1, DAY, "routine", "successful", None, None), (1, 2, DAY, "ad-hoc", "successful", None, None),
                                 (2, 1, DAY, "routine", "successful", None, None), (3, 1, DAY, "routine", "failed", None, None),
                                 (4, 1, dt.date(2025, 7, 1), "routine", "successful", None, None)],
        "incident": [case(1, 1, "open"), case(2, 1, "closed"), case(3, 4, None), case(4, 2, "open"), case(5, 3, "open")],
    }
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}


def test_scheduled_laboratories(t):
    passed = queues.scheduled_labs_recently_passed(t, "September", AS_OF).collect()
    assert [(r.laboratoryid, r.entityname) for r in passed] == [(1, "Owner")]
    due = queues.scheduled_labs_due_inspection(t, "September", AS_OF).collect()
    assert {r.laboratoryid for r in due} == {3, 4} and len(due) == 2


def test_incidents_at_certified_laboratories(t):
    found = queues.certified_lab_incidents(t, ["HazardousMaterials", "Safety1"]).collect()
    assert sorted((r.laboratoryid, r.threatlevel) for r in found) == [(1, 1), (4, 3)]

"""Work queues on small tables written out by hand; all rows are made up for the test."""

import datetime as dt

import pytest

from labledger.plans import lookups, queues
from labledger.schemas import COMPLIANCE_TABLES, SCHEMAS

D = dt.date
AS_OF = dt.datetime(2026, 7, 1, 12)
LONG_AGO = D(2020, 1, 1)


@pytest.fixture(scope="module")
def t(spark):
    rows = {
        "administrator": [(1, "Ada", "Vantor", ("Ada", "Vantor")), (2, "Bo", "vantor", ("Bo", "vantor"))],
        "researchentity": [(1, "North", None, None, None, None, 1, LONG_AGO),
                           (2, "South", None, None, None, None, 2, LONG_AGO)],
        # Laboratory 6 has an owner that does not exist.
        "laboratory": [(n, 1, 1, LONG_AGO) for n in range(1, 6)] + [(6, 1, 99, LONG_AGO)],
        "experiment": [(1, 1, "initiated", D(2026, 1, 2), None), (2, 1, "initiated ", D(2026, 1, 1), None),
                       (3, 2, "initiated", None, None), (4, 1, "closed", None, None)],
        "bioagent": [(1, "Agent", None, "plant")],
        "experiment_bioagent": [(1, 1, None, "mg"), (2, 1, None, "mg"), (3, 7, None, "mg")],
        "laboratoryinspection": [
            (1, 1, D(2025, 7, 1), "routine", "successful", None, None),  # a year ago at midnight: too old at noon
            (2, 1, D(2025, 7, 2), "ad-hoc", "successful", "a", None),
            (2, 1, D(2025, 7, 2), "ad-hoc", "successful", "a", None),
            (3, 1, D(2026, 12, 1), "routine", "successful", None, 5),
            (4, 1, D(2026, 6, 1), "incident-based", "successful", None, 5),
            (4, 1, D(2026, 6, 2), "routine", None, None, None),
            (6, 1, D(2026, 6, 1), "routine", "successful", None, None)],
        "incident": [
            (1, 1, D(2026, 1, 2), D(2026, 1, 1), 1, "loss", "s", None, "open", D(2026, 1, 3), None),
            (1, 1, D(2026, 1, 2), D(2026, 1, 1), 1, "loss", "s", None, "open", D(2026, 1, 3), None),
            (2, 2, D(2026, 1, 2), D(2026, 1, 1), 1, "loss", "s", 3, None, D(2026, 1, 3), None),
            (3, 2, D(2026, 1, 2), D(2026, 1, 1), 1, "loss", "s", None, "Open", D(2026, 1, 3), None),
            (4, 6, D(2026, 1, 2), D(2026, 1, 1), 1, "loss", "s", None, "open", D(2026, 1, 3), None)],
    }
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in COMPLIANCE_TABLES}


def ids(df, column):
    return sorted(r[column] for r in df.select(column).collect())


def test_passed_and_due_laboratories(t):
    status = {r.laboratoryid: r.status for r in queues.lab_inspection_status(t, AS_OF).collect()}
    assert status == {1: "due", 2: "passed", 3: "passed", 4: "due", 5: "due"}
    assert queues.labs_recently_passed(t, AS_OF).count() == 2
    assert queues.labs_due_inspection(t, AS_OF).count() == 3
    # At midnight the inspection exactly a year old still counts.
    assert queues.labs_recently_passed(t, dt.datetime(2026, 7, 1)).count() == 3


def test_review_queue_keeps_repeats_and_drops_unknown_owners(t):
    assert ids(queues.inspection_review_queue(t), "laboratoryid") == [1, 2, 2]
    assert ids(queues.inspection_review_queue_keyed(t), "laboratoryid") == [1, 2]


def test_incident_queue_takes_open_and_unstatused(t):
    assert ids(queues.open_incident_queue(t), "laboratoryid") == [1, 1, 2]
    assert ids(queues.open_incident_queue_keyed(t), "incidentid") == [1, 2]


def test_approval_queue_needs_the_exact_status_and_a_known_agent(t):
    assert ids(queues.approval_queue(t), "experimentid") == [1]


def test_experiments_by_approver_match_the_surname_exactly(t):
    got = lookups.experiments_by_approver(t, "Vantor").collect()
    assert [r.experimentstartdate for r in got] == [D(2026, 1, 1), D(2026, 1, 2), None]

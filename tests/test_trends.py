"""Monthly trend and follow-ups on small made-up rows: leap days, borders of months, and a busy laboratory."""

import datetime as dt

from labledger.plans import trends
from labledger.schemas import SCHEMAS


def tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
            for name in {"laboratory", "laboratoryinspection", "incident", *rows}}


def inspection(lab, day, outcome="successful", kind="routine"):
    return (lab, 1, day, kind, outcome, None, None)


def incident(key, lab, reported, opened=None, closed=None):
    return (key, lab, reported, None, 3, "spill", "", None, None, opened, closed)


def test_validity_of_an_inspection_ends_a_year_later(spark):
    days = [dt.date(2019, 12, 1) + dt.timedelta(days=i) for i in range(130)]
    t = tables(spark, laboratory=[(i, 1, 1, None) for i in range(len(days))],
               laboratoryinspection=[inspection(i, d) for i, d in enumerate(days)])
    got = {r.month_end: r.passed_laboratories for r in trends.monthly_compliance_report(
        t, dt.date(2019, 1, 1), dt.date(2022, 3, 31)).collect()}
    assert len(got) == 39

    def year_before(d):
        return d.replace(year=d.year - 1, day=28 if (d.month, d.day) == (2, 29) else d.day)

    assert got == {end: sum(year_before(end) < d <= end for d in days) for end in got}


def test_busy_laboratory_repeats_and_no_rows(spark):
    day = dt.date(2020, 1, 1)
    visits = [inspection(1, day + dt.timedelta(days=i % 400)) for i in range(2000)] + [inspection(2, day, "failed")] * 2
    t = tables(spark, laboratory=[(1, 1, 1, dt.date(2020, 3, 15)), (2, 1, 1, None)], laboratoryinspection=visits * 2,
               incident=[incident(1, 1, day, day, dt.date(2020, 2, 1)), incident(2, 9, day, day)] * 3)
    got = [tuple(r)[1:] for r in trends.monthly_compliance_report(t, day, dt.date(2020, 4, 30)).collect()]
    assert got == [(1, 0, 1, 2, 2), (1, 0, 1, 0, 1), (2, 1, 1, 0, 1), (2, 1, 1, 0, 1)]
    assert {tuple(r)[1:] for r in trends.monthly_compliance_report(tables(spark), day, day).collect()} == {(0, 0, 0, 0, 0)}


def test_followups_of_a_busy_laboratory(spark):
    day = dt.date(2021, 6, 1)
    days = [day + dt.timedelta(days=3 * i) for i in range(200)]
    visits = [inspection(1, d, o, "incident-based") for d in days for o in ("successful", "failed", None, "failed")]
    visits += [inspection(1, day, kind="Incident-based"), inspection(2, day, None, "incident-based")]
    cases = [incident(i, 1, day + dt.timedelta(days=i)) for i in range(700)]
    cases += [incident(900, 2, day), incident(901, 3, day), incident(902, 1, None)]
    t = tables(spark, laboratoryinspection=visits, incident=cases * 2)
    got = {r.incidentid: (r.followup_date, r.days_to_followup, r.followup_outcomes)
           for r in trends.incident_followup_inspections(t).collect()}
    assert len(got) == len(cases)
    for i in range(700):
        date = next((d for d in days if d >= day + dt.timedelta(days=i)), None)
        assert got[i] == ((date, (date - day).days - i, ["failed", "successful"]) if date else (None, None, []))
    assert [got[i] for i in (900, 901, 902)] == [(day, 0, []), (None, None, []), (None, None, [])]


def rows_shuffled_for_window(df):
    """Rows that the plan of a collected query without adaptive execution sent to its window."""
    def below(node, name):
        if node.nodeName() == name:
            return node
        children = node.children()
        return next(filter(None, (below(children.apply(i), name) for i in range(children.size()))), None)

    window = below(df._jdf.queryExecution().executedPlan(), "Window")
    return below(window, "Exchange").metrics().apply("shuffleRecordsWritten").value()


def test_materials_are_sought_only_on_days_between_their_first_and_last_use(spark):
    """One material is used from January 10 to 12 and one since February 1; incidents happen daily, one on no known day."""
    first = dt.date(2020, 1, 1)
    days = [first + dt.timedelta(i) for i in range(41)]
    happened = [(i, 1, day, None, None, "spill", *[None] * 5) for i, day in enumerate([*days, None])]
    experiments = [(1, 5, "closed", days[9], days[11]), (2, 5, "on-hold", days[31], None), (3, None, "closed", days[0], None)]
    t = tables(spark, laboratory=[(1, 1, 5, None), (2, 1, None, None)], incident=happened + happened[:12], experiment=experiments + experiments[:1],
               experiment_bioagent=[(1, 7, None, None), (1, 7, None, "kg"), (2, 8, None, None), (3, 8, None, None)], bioagent=[(7, "A", None, "other")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = trends.incident_materials(t)
        got = sorted((r.incidentid, r.agentid, r.agentname, r.experiments) for r in found.collect())
        shuffled = rows_shuffled_for_window(found)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == [(i, 7, "A", 1) for i in (9, 10, 11)] + [(i, 8, None, 1) for i in range(31, 41)]
    assert shuffled <= len(got) + 4  # and the days on which the number of experiments changes

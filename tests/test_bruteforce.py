"""Change batches against a plain-Python model that applies posts one at a time.

All tables and posts here are small and made up for the test, with padded,
blank, malformed and repeated values.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labledger.plans import writes
from labledger.schemas import SCHEMAS

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
US = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
INT = re.compile(r"^[+-]?[0-9]+")
TYPES = ["routine", "incident-based", "ad-hoc"]
OUTCOMES = ["failed", "successful", "inconclusive"]


def trimmed(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def as_int(v):
    v = trimmed(v)
    return int(v) if v is not None and INT.fullmatch(v) else None


def as_date(v):
    v = trimmed(v)
    if v is None:
        return None
    try:
        if ISO.fullmatch(v):
            return dt.date.fromisoformat(v)
        if US.fullmatch(v):
            m, d, y = (int(x) for x in v.split("/"))
            return dt.date(y, m, d)
    except ValueError:
        return None
    return None


LABS = [(1, 1, 10, dt.date(2020, 1, 1)), (2, 2, 10, dt.date(2021, 1, 1)),
        (3, 0, 11, None)]
INSPECTORS = [(7, "Ina", "Ray"), (8, "Bo", "Lin")]
STORED_INSPECTIONS = [(1, 7, dt.date(2026, 1, 5), "routine", "failed", None, None)]

ids = st.sampled_from(["1", " 2 ", "3", "9", "x", "", None, "+1"])
levels = st.sampled_from(["0", "3", " 2", "4", "-1", "two", "", None])
dates = st.sampled_from(["2026-01-05", "1/5/2026", " 2026-02-28 ", "2026-02-30", "13/1/2026",
                         "", None, "2026-1-5"])
actors = st.sampled_from([10, 11, 12, 7, 8, None])


def form(**fields):
    return tuple(fields.get(f) for f in SCHEMAS["form_posts"]["form"].dataType.names)


def post_frame(spark, route, rows):
    data = [(pid, dt.datetime(2026, 6, 1, 12), route, "entity", actor, form(**fields))
            for pid, actor, fields in rows]
    return spark.createDataFrame(data, SCHEMAS["form_posts"])


def with_retries(rows):
    """Every third post is delivered twice, as a client retry would."""
    return rows + [r for i, r in enumerate(rows) if i % 3 == 0]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(actors, ids, levels, dates), min_size=1, max_size=8))
def test_update_labs_matches_sequential_model(spark, posts):
    rows = [(i + 1, a, {"labid": l, "safetylevel": s, "msdate": d})
            for i, (a, l, s, d) in enumerate(posts)]
    t = {"laboratory": spark.createDataFrame(LABS, SCHEMAS["laboratory"]),
         "form_posts": post_frame(spark, "update_lab", with_retries(rows))}
    got = {r.laboratoryid: (r.safetylevel, r.managedsincedate)
           for r in writes.update_labs(t).table.collect()}
    state = {lab: [lvl, owner, since] for lab, lvl, owner, since in LABS}
    for _, actor, f in rows:
        lab, lvl, day = as_int(f["labid"]), as_int(f["safetylevel"]), as_date(f["msdate"])
        if lab in state and state[lab][1] == actor and lvl is not None and 0 <= lvl <= 3 \
                and day is not None:
            state[lab][0], state[lab][2] = lvl, day
    assert got == {lab: (v[0], v[2]) for lab, v in state.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(actors, ids, dates, st.sampled_from(TYPES + ["Routine", ""]),
                          st.sampled_from(OUTCOMES + ["successful ", None])),
                min_size=1, max_size=8))
def test_add_inspections_matches_sequential_model(spark, posts):
    rows = [(i + 1, a, {"labid": l, "scheddate": d, "insptype": ty, "inspoutcome": o,
                        "inspnotes": ""})
            for i, (a, l, d, ty, o) in enumerate(posts)]
    t = {"laboratory": spark.createDataFrame(LABS, SCHEMAS["laboratory"]),
         "inspector": spark.createDataFrame(INSPECTORS, SCHEMAS["inspector"]),
         "laboratoryinspection": spark.createDataFrame(STORED_INSPECTIONS,
                                                       SCHEMAS["laboratoryinspection"]),
         "form_posts": post_frame(spark, "add_inspection", with_retries(rows))}
    result = writes.add_inspections(t)
    got = sorted((r.post_id, r.laboratoryid, r.inspectorid, r.scheduleddate)
                 for r in result.accepted.collect())
    labs = {lab for lab, *_ in LABS}
    inspectors = {i for i, *_ in INSPECTORS}
    keys = {(lab, who, day) for lab, who, day, *_ in STORED_INSPECTIONS}
    want = []
    for pid, actor, f in rows:
        lab, day = as_int(f["labid"]), as_date(f["scheddate"])
        key = (lab, actor, day)
        if lab in labs and actor in inspectors and day is not None \
                and f["insptype"] in TYPES and f["inspoutcome"] in OUTCOMES and key not in keys:
            keys.add(key)
            want.append((pid, *key))
    assert got == want
    rejected = {r.post_id for r in result.rejected.collect()}
    assert rejected == {pid for pid, *_ in rows} - {w[0] for w in want}


FACILITATORS = [(20, "Fay", "Cole")]
STORED_INCIDENTS = [(1, 1, dt.date(2026, 5, 1), dt.date(2026, 4, 28), 2, "spill", "s", None, "open",
                     dt.date(2026, 5, 3), None),
                    (2, 9, dt.date(2026, 5, 2), dt.date(2026, 5, 1), 3, "loss", "t", None, None,
                     dt.date(2026, 5, 4), None)]
INCIDENT_TYPES = ["theft", "spill", "loss", "other"]


def incident_post(draw):
    route = draw(st.sampled_from(["add_incident", "assign_investigation", "close_investigation"]))
    actor = draw(st.sampled_from([20, 21, None]))
    if route == "add_incident":
        fields = {"labid": draw(st.sampled_from(["1", "2", "9", ""])),
                  "reportdate": draw(st.sampled_from(["2026-05-20", "5/31/2026", "2026-06-01", ""])),
                  "occurdate": draw(st.sampled_from(["2026-05-19", "2026-05-20", "bad"])),
                  "threatlevel": draw(st.sampled_from(["1", " 5 ", "6", ""])),
                  "inctype": draw(st.sampled_from(["spill", "Spill", "other"])),
                  "incsummary": draw(st.sampled_from(["leak", "", None]))}
    else:
        fields = {"incid": draw(st.sampled_from(["1", "2", "3", "4", "x"])),
                  "opendate": draw(st.sampled_from(["2026-05-25", "5/1/2026", ""])),
                  "closedate": draw(st.sampled_from(["2026-05-30", "2026-02-30", ""]))}
    return route, actor, fields


@st.composite
def incident_posts(draw):
    return [incident_post(draw) for _ in range(draw(st.integers(1, 8)))]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(incident_posts())
def test_incident_chain_matches_sequential_model(spark, posts):
    from labledger.plans import workflows

    today = dt.date(2026, 6, 1)
    data = [(i + 1, dt.datetime(2026, 6, 1, 12), route, "facilitator", actor, form(**f))
            for i, (route, actor, f) in enumerate(posts)]
    data += [d for i, d in enumerate(data) if i % 2 == 0]  # retried deliveries
    t = {"laboratory": spark.createDataFrame(LABS, SCHEMAS["laboratory"]),
         "facilitator": spark.createDataFrame(FACILITATORS, SCHEMAS["facilitator"]),
         "incident": spark.createDataFrame(STORED_INCIDENTS, SCHEMAS["incident"]),
         "form_posts": spark.createDataFrame(data, SCHEMAS["form_posts"])}
    cols = SCHEMAS["incident"].names
    got = sorted(tuple(r) for r in workflows.incidents_after_posts(t).select(*cols).collect())

    state = {row[0]: list(row) for row in STORED_INCIDENTS}
    labs = {lab for lab, *_ in LABS}
    for route, actor, f in posts:
        if route == "add_incident":
            lab, rep, occ = as_int(f["labid"]), as_date(f["reportdate"]), as_date(f["occurdate"])
            lvl = as_int(f["threatlevel"])
            if lab in labs and rep and occ and lvl is not None and 1 <= lvl <= 5 \
                    and f["inctype"] in INCIDENT_TYPES and f["incsummary"] is not None \
                    and occ < rep < today:
                new_id = max(state) + 1
                state[new_id] = [new_id, lab, rep, occ, lvl, f["inctype"], f["incsummary"],
                                 None, "open", today, None]
        elif route == "assign_investigation":
            inc, opened = as_int(f["incid"]), as_date(f["opendate"])
            if actor == 20 and inc in state and opened and opened > state[inc][2]:
                state[inc][7], state[inc][9] = actor, opened
        else:
            inc, closed = as_int(f["incid"]), as_date(f["closedate"])
            if inc in state and closed:
                state[inc][8], state[inc][10] = "closed", closed
    assert got == sorted(tuple(v) for v in state.values())


ENTITIES = [(10, "Lab A", None, None, None, None, 1, dt.date(2020, 1, 1)),
            (11, "Lab B", None, None, None, None, 1, dt.date(2020, 1, 1))]
STORED_EXPERIMENTS = [(1, 10, "initiated", dt.date(2026, 1, 1), None),
                      (2, 11, "design", None, None)]
STATUSES = ["design", "initiated", "in-progress", "closed", "cancelled", "on-hold"]


@st.composite
def experiment_posts(draw):
    out = []
    for _ in range(draw(st.integers(1, 8))):
        route = draw(st.sampled_from(["add_experiment", "update_experiment", "approve_exp"]))
        actor = draw(st.sampled_from([10, 11, 99]))
        fields = {"exstatus": draw(st.sampled_from(["closed", "in-progress", "Closed", "", "design"]))}
        if route == "add_experiment":
            fields["startdate"] = draw(st.sampled_from(["2026-02-01", "", "2/1/2026"]))
            fields["enddate"] = draw(st.sampled_from(["", "2026-03-01", "2026-01-15", "bad"]))
        else:
            fields["expid"] = draw(st.sampled_from(["1", " 2", "3", "4", "z"]))
            if route == "update_experiment":
                fields["enddate"] = draw(st.sampled_from(["", "2026-03-01", "2025-12-01", None]))
        out.append((route, actor, fields))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(experiment_posts())
def test_experiment_routes_match_sequential_model(spark, posts):
    from labledger.plans import workflows

    data = [(i + 1, dt.datetime(2026, 6, 1, 12), route, "entity", actor, form(**f))
            for i, (route, actor, f) in enumerate(posts)]
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in
             ["laboratory_with_array", "laboratoryinspection", "inspector", "facilitator",
              "incident", "laboratory"]}
    t = dict(empty,
             researchentity=spark.createDataFrame(ENTITIES, SCHEMAS["researchentity"]),
             experiment=spark.createDataFrame(STORED_EXPERIMENTS, SCHEMAS["experiment"]),
             form_posts=spark.createDataFrame(data, SCHEMAS["form_posts"]))
    got = sorted(tuple(r) for r in workflows.apply_posts(t, "u", "2026-07-01")
                 .tables["experiment"].collect())

    state = {row[0]: list(row) for row in STORED_EXPERIMENTS}
    entities = {e for e, *_ in ENTITIES}
    for route, actor, f in posts:
        status = f["exstatus"]
        if route == "add_experiment":
            start, blank = as_date(f["startdate"]), trimmed(f["enddate"]) is None
            end = as_date(f["enddate"])
            if actor in entities and status in STATUSES and start and (blank or (end and end > start)):
                new_id = max(state) + 1
                state[new_id] = [new_id, actor, status, start, None if blank else end]
            continue
        exp = as_int(f["expid"])
        if exp not in state or status not in STATUSES:
            continue
        if route == "approve_exp":
            state[exp][2] = status
            continue
        blank, end, start = trimmed(f["enddate"]) is None, as_date(f["enddate"]), state[exp][3]
        if state[exp][1] == actor and (blank or (end and (start is None or end > start))):
            state[exp][2] = status
            if not blank:
                state[exp][4] = end
    assert got == sorted(tuple(v) for v in state.values())


def test_date_and_number_parsing_grid(spark):
    from labledger.functions.columns import parse_date, parse_int
    years = ["2026", "2024", "2023", "0999", "12026", "26"]
    months = ["1", "01", "2", "02", "12", "13", "0", "00", "001"]
    days = ["1", "01", "28", "29", "30", "31", "32", "0"]
    texts = []
    for y in years:
        for m in months:
            for d in days:
                texts += [f"{y}-{m}-{d}", f"{m}/{d}/{y}", f" {m}/{d}/{y} ", f"{y}/{m}/{d}"]
    texts += ["", " ", None, "2026-01-05T00:00", "+2026-01-05"]
    numbers = ["0", "-0", "+7", " 12 ", "1e3", "0x10", "2147483647", "2147483648", "-2147483648",
               "", None, "٣"]
    df = spark.createDataFrame([(v,) for v in texts], "v string")
    got = {r.v: r.d for r in df.select("v", parse_date("v").alias("d")).collect()}
    assert got == {v: as_date(v) for v in texts}
    df = spark.createDataFrame([(v,) for v in numbers], "v string")
    got = {r.v: r.i for r in df.select("v", parse_int("v").alias("i")).collect()}
    want = {}
    for v in numbers:
        n = as_int(v)
        want[v] = n if n is not None and -2 ** 31 <= n < 2 ** 31 else None
    assert got == want

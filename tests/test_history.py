"""The status history against a replay of the posts one at a time, also where one experiment has most of them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from labledger.plans import history, writes
from labledger.schemas import EXPERIMENT_STATUSES, FORM_FIELDS, SCHEMAS
from labledger.sources.tables import load_tables
from tests.conftest import sf_dir
from tests.test_bruteforce import as_date, as_int, trimmed


def replay(experiments, entities, posts):
    """Apply each post in turn, as a form handler would."""
    held = {e.experimentid: [e.entityid, e.experimentstartdate, [(e.experimentstatus, None)]] for e in experiments}
    top = max(held, default=0)
    for p in sorted({p.post_id: p for p in posts}.values(), key=lambda p: p.post_id):
        f = p.form
        end, blank, status = as_date(f.enddate), trimmed(f.enddate) is None, f.exstatus
        if p.route == "add_experiment":
            start = as_date(f.startdate)
            if p.actor_id in entities and status in EXPERIMENT_STATUSES and start and (blank or end and end > start):
                top += 1
                held[top] = [p.actor_id, start, [(status, p)]]
        elif p.route in ("update_experiment", "approve_exp"):
            e = held.get(as_int(f.expid))
            if e is None or status not in EXPERIMENT_STATUSES:
                continue
            if p.route == "update_experiment" and not (
                    e[0] == p.actor_id and e[0] is not None and (blank or end and (e[1] is None or end > e[1]))):
                continue
            if e[2][-1][0] != status:
                e[2].append((status, p))
    return {(k, i, s, *((p.post_id, p.posted_at, p.actor_role, p.actor_id) if p else [None] * 4))
            for k, (_, _, steps) in held.items() for i, (s, p) in enumerate(steps, 1)}


def same(t):
    got = [tuple(r) for r in history.experiment_status_history(t).collect()]
    assert len(got) == len(set(got))
    expected = replay(t["experiment"].collect(), {r.entityid for r in t["researchentity"].collect()}, t["form_posts"].collect())
    assert set(got) == expected


def test_sample_tables(spark):
    same(load_tables(spark, sf_dir("sf0.01")))


def test_one_experiment_with_most_posts(spark):
    """Made-up posts, of which nine in ten concern one experiment."""
    draw = random.Random(4)
    statuses = [*EXPERIMENT_STATUSES[:3], "Closed", None]
    posts = []
    for i in range(3000):
        form = dict.fromkeys(FORM_FIELDS)
        form.update(expid=draw.choice(["1"] * 18 + ["2", " 5 "]), exstatus=draw.choice(statuses), startdate="2026-01-05",
                    enddate=draw.choice([None, "", "2027-01-01", "2019-01-01"]))
        route = "add_experiment" if i in (40, 41) else draw.choice(["update_experiment", "approve_exp"])
        posts.append((i, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), route, "entity", draw.choice([10, 10, 11, None]),
                      tuple(form.values())))
    posts += posts[::7]
    t = {"form_posts": spark.createDataFrame(posts, SCHEMAS["form_posts"]).repartition(6),
         "experiment": spark.createDataFrame([(1, 10, "design", dt.date(2020, 1, 1), None), (2, 11, "On-Hold", None, None),
                                              (3, 10, "closed", None, None)], SCHEMAS["experiment"]),
         "researchentity": spark.createDataFrame([(10, *[None] * 7)], SCHEMAS["researchentity"])}
    same(t)


def test_a_key_is_numbered_across_ranges(spark):
    """With one key alone, its rows lie in all ranges, and runs of a value cross their borders."""
    draw = random.Random(1)
    values = [draw.choice("aab") for _ in range(500)]
    values[100:300] = ["a"] * 200
    rows = [(7, None if i == 0 else i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, at long, v string").repartition(5)
    got = sorted((r.at or 0, r.v, r.step) for r in history.number_changes(df, "k", "at", "v", parts=16).collect())
    starts = [i for i, v in enumerate(values) if i == 0 or values[i - 1] != v]
    assert got == [(i, values[i], n) for n, i in enumerate(starts, 1)]

"""Laws of the generators and the sampler: exact sizes, valid values, reproducibility."""

import collections
import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from labledger import jobs
from labledger.operators.changes import row_checks
from labledger.operators.sampling import sample_rows
from labledger.plans import synth
from labledger.schemas import INCIDENT_TYPES, INSPECTION_OUTCOMES, INSPECTION_TYPES, UNITS_OF_MEASURE
from labledger.sources.tables import load_tables
from tests.conftest import sf_dir

AS_OF = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, sf_dir("sf0.001"))


def reshuffled(t, parts):
    """The same tables spread over a different number of partitions."""
    names = ["researchentity", "experiment", "bioagent", "laboratory", "inspector",
             "facilitator", "laboratoryinspection", "experiment_bioagent"]
    return {n: t[n].repartition(parts) for n in names}


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_generate_experiments_laws(spark, t):
    rows = synth.generate_experiments(spark, t, 11, AS_OF).collect()
    ids = sorted(r.experimentid for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    pairs = [(r.entityid, r.experimentstatus) for r in rows]
    assert len(pairs) == len(set(pairs))
    entities = {r.entityid for r in t["researchentity"].collect()}
    assert {e for e, _ in pairs} <= entities
    for r in rows:
        if r.experimentstatus in ("closed", "in-progress"):
            assert r.experimentcloseddate > r.experimentstartdate
        else:
            assert r.experimentcloseddate is None
        if r.experimentstatus == "design":
            assert AS_OF - dt.timedelta(days=200) <= r.experimentstartdate <= AS_OF
        if r.experimentstatus == "initiated":
            assert AS_OF <= r.experimentstartdate <= AS_OF + dt.timedelta(days=100)
    again = synth.generate_experiments(spark, reshuffled(t, 5), 11, AS_OF)
    assert bag(again) == collections.Counter(tuple(r) for r in rows)


def test_generate_links_laws(spark, t):
    df = synth.generate_links(spark, t, 12)
    rows = df.collect()
    x = t["experiment"].select("experimentid").distinct().count()
    a = t["bioagent"].select("agentid").distinct().count()
    assert len(rows) == min(3 * x, x * a)
    keys = [(r.experimentid, r.agentid) for r in rows]
    assert len(set(keys)) == len(keys)
    for r in rows:
        assert 0 <= r.agentquantity <= 100 and r.agentquantity == int(r.agentquantity)
        assert r.agentunitofmeasure in UNITS_OF_MEASURE
    assert bag(synth.generate_links(spark, reshuffled(t, 3), 12)) == bag(df)


def test_generate_links_covers_small_products(spark):
    exps = spark.createDataFrame([(1,), (2,)], "experimentid long")
    agents = spark.createDataFrame([(5,), (6,), (7,)], "agentid long")
    rows = synth.generate_links(spark, {"experiment": exps, "bioagent": agents}, 1, n=100).collect()
    assert sorted((r.experimentid, r.agentid) for r in rows) == [
        (e, a) for e in (1, 2) for a in (5, 6, 7)]


def test_generate_labs_laws(spark, t):
    rows = synth.generate_labs(t, 13, AS_OF).collect()
    entities = sorted(r.entityid for r in t["researchentity"].select("entityid").distinct().collect())
    assert sorted(r.managingentityid for r in rows) == entities
    assert sorted(r.laboratoryid for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        assert 0 <= r.safetylevel <= 2
        assert r.managedsincedate in {AS_OF, AS_OF.replace(year=2025), AS_OF.replace(year=2024)}
        assert r.inspectionschedule == ["January", "March", "June", "September"]
        assert r.inspectioncertifications == ["hazardousmaterials", "safety1", "safety2"]
    plain = synth.generate_labs(t, 13, AS_OF, extended=False).collect()
    assert all(r.inspectionschedule is None and r.inspectioncertifications is None for r in plain)


def test_generate_inspections_laws(spark, t):
    df = synth.generate_inspections(spark, t, 14, AS_OF)
    rows = df.collect()
    labs = t["laboratory"].select("laboratoryid").distinct().count()
    inspectors = t["inspector"].select("inspectorid").distinct().count()
    assert len(rows) == min(20 * labs, labs * inspectors)
    assert len({(r.laboratoryid, r.inspectorid) for r in rows}) == len(rows)
    facs = {r.facilitatorid for r in t["facilitator"].collect()}
    for r in rows:
        assert AS_OF - dt.timedelta(days=600) <= r.scheduleddate <= AS_OF
        assert r.inspectiontype in INSPECTION_TYPES and r.inspectionoutcome in INSPECTION_OUTCOMES
        assert r.inspectionnotes is None and r.reviewedbyfacilitatorid in facs
    assert bag(synth.generate_inspections(spark, reshuffled(t, 7), 14, AS_OF)) == bag(df)


def test_derive_incidents_laws(spark, t):
    df = synth.derive_incidents(t, 15)
    rows = df.collect()
    based = t["laboratoryinspection"].where(F.col("inspectiontype") == "incident-based")
    assert collections.Counter(r.laboratoryid for r in rows) == collections.Counter(
        r.laboratoryid for r in based.collect())
    assert sorted(r.incidentid for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        assert r.incidentoccurreddate < r.incidentreporteddate < r.investigationopendate
        assert 1 <= r.threatlevel <= 5 and r.incidenttype in INCIDENT_TYPES
        assert (r.investigationcloseddate is not None) == (r.investigationstatus == "closed")
        if r.investigationcloseddate is not None:
            assert 1 <= (r.investigationcloseddate - r.investigationopendate).days <= 31
    assert bag(synth.derive_incidents(reshuffled(t, 4), 15)) == bag(df)


def test_randomize_columns_laws(spark, t):
    df = synth.randomize_columns(t, 16)
    rows = df.collect()
    assert collections.Counter((r.experimentid, r.agentid) for r in rows) == collections.Counter(
        (r.experimentid, r.agentid) for r in t["experiment_bioagent"].collect())
    assert all(0 <= r.agentquantity <= 100 and r.agentunitofmeasure in UNITS_OF_MEASURE
               for r in rows)
    assert bag(synth.randomize_columns(reshuffled(t, 6), 16)) == bag(df)


def test_randomize_columns_draws_each_copy(spark):
    links = spark.createDataFrame([(1, 1, None, "g")] * 40, "experimentid long, agentid long, "
                                  "agentquantity decimal(20,5), agentunitofmeasure string")
    rows = synth.randomize_columns({"experiment_bioagent": links}, 3).collect()
    assert len(rows) == 40
    assert len({(r.agentquantity, r.agentunitofmeasure) for r in rows}) > 10


def test_sample_laws(spark, t):
    insp = t["laboratoryinspection"]
    whole = bag(insp)
    sample = sample_rows(insp, 300, 7)
    got = bag(sample)
    assert sum(got.values()) == min(300, insp.count())
    assert all(whole[k] >= v for k, v in got.items())
    assert bag(sample_rows(insp.repartition(5), 300, 7)) == got
    assert bag(sample_rows(insp, 10 ** 6, 7)) == whole
    assert sample_rows(insp, 0, 7).count() == 0


def test_sample_is_uniform_over_copies(spark):
    # 30 copies of one row and 10 distinct rows: each stored row is a candidate.
    rows = [("hot",)] * 30 + [(f"r{i}",) for i in range(10)]
    df = spark.createDataFrame(rows, "v string")
    hot = [sum(1 for r in sample_rows(df, 8, seed).collect() if r.v == "hot") for seed in range(60)]
    mean = sum(hot) / len(hot)
    assert 5.2 < mean < 6.8  # expected 8 * 30 / 40 = 6
    assert max(hot) <= 8 and all(len(sample_rows(df, 8, s).collect()) == 8 for s in range(3))


def test_generated_parents_have_unique_names_and_keep_all_lengths(spark):
    counts = {"administrator": 60, "inspector": 50, "facilitator": 40, "researchentity": 8000, "bioagent": 9000}
    tables = synth.generate_parents(spark, counts, 3, AS_OF)
    spread = synth.generate_parents(spark, counts, 3, AS_OF)
    other = synth.generate_parents(spark, counts, 4, AS_OF)
    for name, count in counts.items():
        rows = bag(tables[name])
        assert len(rows) == count and rows == bag(spread[name].repartition(7)) and rows != bag(other[name])
        broken = tables[name].where(reduce(lambda a, b: a | b, [F.coalesce(bad, F.lit(False)) for _, bad in row_checks(name)]))
        assert broken.count() == 0
    entities = tables["researchentity"]
    assert entities.select(F.lower(F.trim("entityname"))).distinct().count() == counts["researchentity"]
    assert tables["bioagent"].select("agentname").distinct().count() == counts["bioagent"]
    assert {r[0] for r in entities.select("approvedbyadministratorid").distinct().collect()} == set(range(1, 61))
    assert entities.where(F.greatest(*[F.col(c).isNull().cast("int") for c in entities.columns]) == 1).count() == 0


@pytest.mark.parametrize("count", [1, 70 ** 3, 70 ** 3 + 1])
def test_unique_words_never_repeat(spark, count):
    rows = spark.range(max(1, count - 100_000), count + 1)
    assert rows.select(synth.unique_word(F.col("id"), count, 5)).distinct().count() == rows.count()


def test_seed_store_of_ten_times_the_entities_breaks_no_rule(spark):
    counts = {"administrator": 5, "inspector": 30, "facilitator": 4, "researchentity": 300, "bioagent": 40}
    report = {r.table_name: r for r in jobs.publish_seed_store(spark, counts, 1).collect()}
    assert {name: report[name].rows for name in counts} == counts
    assert report["laboratory"].rows == report["laboratory_audit"].rows == 300
    assert report["incident"].rows > 0 and all(r.violations == 0 for r in report.values())

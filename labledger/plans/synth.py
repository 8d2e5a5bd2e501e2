"""Seeded generation of related, rule-abiding compliance tables of any size.

The small fixed seed script of a compliance database is re-aimed here as
Spark jobs: experiments for random entities in four statuses, sampled
experiment-material pairs, one laboratory per entity, sampled inspections
and incidents derived from incident-based inspections.  Every random value
is a keyed hash of the seed and the row (``functions.random``), so output
depends only on the seed and the input, never on partitioning.  ``R(n)`` is
``round(u * n)`` for a uniform ``u`` in [0, 1).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.random import pick, rounded, uniform
from labledger.functions.text import lexemes
from labledger.operators.identity import assign_identity, dense_index
from labledger.operators.sampling import count_copies, expand_copies, sample_distinct_pairs
from labledger.schemas import (
    BIOAGENT_CATEGORIES, INCIDENT_TYPES, INSPECTION_OUTCOMES, INSPECTION_TYPES, SCHEMAS, UNITS_OF_MEASURE,
)

Tables = Mapping[str, DataFrame]

# Statuses the generator creates experiments in, with their date rules.
GENERATED_STATUSES = ["closed", "design", "in-progress", "initiated"]
# Months of planned inspections given to generated extended laboratories.
GENERATED_SCHEDULE = ["January", "March", "June", "September"]
INVESTIGATION_OUTCOMES = ["open", "closed"]


# Invented names are made of these syllables: every consonant before every vowel.
SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
# Syllables of a person's name.
SHORT, LONG = 2, 4
# Days before the generation date on which entities were approved.
APPROVAL_DAYS = 3650
# Columns of the people of each role: id, first name, last name.
STAFF = {role: SCHEMAS[role].names[:3] for role in ["administrator", "inspector", "facilitator"]}


def _date(d) -> Column:
    return F.lit(d).cast("date")


def _spelled(number: Column, syllables: int) -> Column:
    """A number as a capitalised word; different numbers below 70 to the power of ``syllables`` differ."""
    base = len(SYLLABLES)
    return F.initcap(F.concat(*[pick(SYLLABLES, (F.floor(number / F.lit(base ** k)) % base + 0.5) / base)
                                for k in range(syllables)]))


def unique_word(number: Column, count: int, seed: int) -> Column:
    """An invented word for each number from 1 to ``count``, never the same twice.

    Numbers are scrambled by steps of a size that shares no factor with the
    number of words, which maps them one to one, so nothing has to be compared.
    """
    syllables = 3
    while len(SYLLABLES) ** syllables < count:
        syllables += 1
    words = len(SYLLABLES) ** syllables
    step = int(words * 0.618) + seed % 1000
    while math.gcd(step, words) != 1:
        step += 1
    scrambled = (number.cast("decimal(38,0)") * F.lit(step) + F.lit(seed)) % F.lit(words)
    return _spelled(scrambled.cast("long"), syllables)


def _person(seed: int, *key: Column) -> tuple[Column, Column]:
    """An invented first and last name; names may repeat."""
    return tuple(_spelled(F.floor(uniform(seed, part, *key) * float(len(SYLLABLES) ** n)), n)
                 for part, n in (("first name", SHORT), ("last name", LONG)))


def _numbered(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    return spark.range(1, count + 1).withColumnRenamed("id", id_col)


def generate_entities(spark: SparkSession, t: Tables, seed: int, as_of, n: int) -> DataFrame:
    """``n`` research entities with unique names and invented contacts, each
    approved by one of the given administrators."""
    rows, key = _numbered(spark, n, "entityid"), F.col("entityid")
    first, last = _person(seed, F.lit("contact"), key)
    digits = F.lpad(F.floor(uniform(seed, "phone", key) * 1e7).cast("string"), 7, "0")
    rows = rows.select(
        "entityid", F.concat(unique_word(key, n, seed), F.lit(" Institute")).alias("entityname"),
        first.alias("contactfirstname"), last.alias("contactlastname"),
        F.concat(F.lit("+1 555 "), digits).alias("contactphonenumber"),
        F.concat(F.lower(last), F.lit("@example.org")).alias("contactemailaddress"),
        F.date_sub(_date(as_of), F.floor(uniform(seed, "approved", key) * APPROVAL_DAYS).cast("int")).alias("approvedbydate"))
    admins = dense_index(t["administrator"], "administratorid")
    return _pick_id(rows, uniform(seed, "approver", key), admins, "administratorid", "approvedbyadministratorid",
                    admins.count()).select(*SCHEMAS["researchentity"].names)


def generate_materials(spark: SparkSession, seed: int, n: int) -> DataFrame:
    """``n`` catalog entries of regulated materials with unique names, half of them with a strain."""
    key = F.col("agentid")
    strain = uniform(seed, "strain", key)
    return _numbered(spark, n, "agentid").select(
        "agentid", F.concat(unique_word(key, n, seed), F.lit(" agent")).alias("agentname"),
        F.when(strain < 0.5, F.concat(F.lit("strain "), F.floor(strain * 2e6).cast("string"))).alias("strainname"),
        pick(BIOAGENT_CATEGORIES, uniform(seed, "category", key)).alias("category"))


def generate_staff(spark: SparkSession, counts: Mapping[str, int], seed: int) -> DataFrame:
    """``role, id, firstname, lastname``: as many people of each role as ``counts`` says."""
    parts = []
    for role, count in counts.items():
        first, last = _person(seed, F.lit(role), F.col("id"))
        parts.append(_numbered(spark, count, "id").select(
            F.lit(role).alias("role"), "id", first.alias("firstname"), last.alias("lastname")))
    return reduce(DataFrame.unionByName, parts)


def generate_parents(spark: SparkSession, counts: Mapping[str, int], seed: int, as_of) -> dict[str, DataFrame]:
    """People, entities and materials, as many rows of each table as ``counts`` says."""
    staff = generate_staff(spark, {role: counts[role] for role in STAFF}, seed)
    out = {role: staff.where(F.col("role") == role).select(
        *[F.col(c).alias(name) for c, name in zip(["id", "firstname", "lastname"], names)])
        for role, names in STAFF.items()}
    out["administrator"] = out["administrator"].withColumn("adminname", F.struct(
        F.col("adminfirstname").alias("firstname"), F.col("adminlastname").alias("lastname")))
    out["researchentity"] = generate_entities(spark, out, seed + 1, as_of, counts["researchentity"])
    out["bioagent"] = generate_materials(spark, seed + 2, counts["bioagent"])
    return out


def _experiment_dates(seed: int, as_of) -> Column:
    """(start, closed) of a row's status, with the closing date after the start.

    A closing date that isn't is drawn again while the start stays.  Drawing
    again until a value fits is the same as drawing once among those that fit,
    so the uniform is scaled to them.  No closing date can follow a closed
    experiment's start on ``as_of``; that start isn't drawn.
    """
    status, base = F.col("experimentstatus"), _date(as_of)
    key = [status, F.col("entityid")]
    u, v = uniform(seed, "start", *key), uniform(seed, "closed", *key)
    r = rounded(u, 100)
    years = F.greatest(F.lit(1), rounded(u * 0.995 + 0.005, 100)).cast("int")
    start = (F.when(status == "closed", F.add_months(base, -12 * years))
              .when(status == "design", F.date_sub(base, 2 * r))
              .when(status == "in-progress", F.date_add(base, 30 * r))
              .otherwise(F.date_add(base, r)))
    most = F.floor((F.datediff(base, start) - 1) / 10)
    back = F.least(most, rounded(v * F.least(F.lit(1.0), (most + 0.5) / 100), 100)).cast("int")
    least = F.floor(F.months_between(start, base) / 12) + 1
    share = (least - 0.5) / 100
    ahead = F.greatest(least, rounded(share + v * (1 - share), 100)).cast("int")
    closed = (F.when(status == "closed", F.date_sub(base, 10 * back))
               .when(status == "in-progress", F.add_months(base, 12 * ahead)))
    return F.struct(start.alias("start"), closed.alias("closed"))


def generate_experiments(spark: SparkSession, t: Tables, seed: int, as_of) -> DataFrame:
    """Experiments for random research entities in four statuses.

    Per status, 1.5 times E entity ids are drawn with replacement from the E
    distinct ids and de-duplicated; each kept (entity, status) gets one
    experiment.  Closing dates come after their start; ids are 1..rows.
    """
    ents = dense_index(t["researchentity"], "entityid", "_e")
    e = ents.count()
    draws = int(math.ceil(1.5 * e))
    if e == 0:
        return spark.createDataFrame([], "experimentid long, entityid long, experimentstatus string, "
                                         "experimentstartdate date, experimentcloseddate date")
    statuses = F.array(*[F.lit(s) for s in GENERATED_STATUSES])
    drawn = spark.range(len(GENERATED_STATUSES) * draws).select(
        F.get(statuses, F.expr(f"cast(id div {draws} as int)")).alias("experimentstatus"),
        F.col("id"))
    drawn = drawn.select(
        "experimentstatus",
        F.floor(uniform(seed, "entity", F.col("id")) * F.lit(float(e))).cast("long").alias("_e"))
    kept = drawn.join(ents, "_e").select("entityid", "experimentstatus").distinct()
    dated = kept.withColumn("_dates", _experiment_dates(seed, as_of))
    rows = dated.select("entityid", "experimentstatus",
                        F.col("_dates.start").alias("experimentstartdate"),
                        F.col("_dates.closed").alias("experimentcloseddate"))
    return assign_identity(rows, "experimentid", ["experimentstatus", "entityid"]).select(
        "experimentid", "entityid", "experimentstatus", "experimentstartdate",
        "experimentcloseddate")


def _quantity(u: Column) -> Column:
    return rounded(u, 100).cast("decimal(20,5)")


def generate_links(spark: SparkSession, t: Tables, seed: int, n: int | None = None) -> DataFrame:
    """Distinct experiment-material pairs with a random quantity and unit.

    ``n`` defaults to three per distinct experiment.
    """
    exps = t["experiment"].select("experimentid")
    if n is None:
        n = 3 * exps.where(F.col("experimentid").isNotNull()).distinct().count()
    pairs = sample_distinct_pairs(spark, exps, "experimentid",
                                  t["bioagent"].select("agentid"), "agentid", n, seed, "link")
    key = [F.col("experimentid"), F.col("agentid")]
    return pairs.select(
        "experimentid", "agentid",
        _quantity(uniform(seed, "quantity", *key)).alias("agentquantity"),
        pick(UNITS_OF_MEASURE, uniform(seed, "unit", *key)).alias("agentunitofmeasure"))


def generate_labs(t: Tables, seed: int, as_of, extended: bool = True,
                  certifications: str = "Safety1 Safety2 HazardousMaterials") -> DataFrame:
    """One laboratory per distinct research entity, level 0-2.

    With ``extended`` the laboratory also gets the planned inspection months
    and the lexemes of ``certifications``; without it both are null.
    """
    ents = t["researchentity"].select(F.col("entityid").alias("managingentityid")).where(
        F.col("managingentityid").isNotNull()).distinct()
    key = F.col("managingentityid")
    schedule = (F.array(*[F.lit(m) for m in GENERATED_SCHEDULE]) if extended
                else F.lit(None).cast("array<string>"))
    certs = lexemes(F.lit(certifications)) if extended else F.lit(None).cast("array<string>")
    rows = ents.select(
        F.floor(uniform(seed, "level", key) * F.lit(3.0)).cast("int").alias("safetylevel"),
        "managingentityid",
        F.add_months(_date(as_of), -12 * rounded(uniform(seed, "since", key), 2)).alias(
            "managedsincedate"),
        schedule.alias("inspectionschedule"), certs.alias("inspectioncertifications"))
    return assign_identity(rows, "laboratoryid", ["managingentityid"]).select(
        "laboratoryid", "safetylevel", "managingentityid", "managedsincedate",
        "inspectionschedule", "inspectioncertifications")


def _pick_id(df: DataFrame, u: Column, ids: DataFrame, id_col: str, out_col: str,
             count: int) -> DataFrame:
    """Attach an id chosen uniformly by ``u`` from ``ids`` (indexed 0..count-1)."""
    if count == 0:
        return df.withColumn(out_col, F.lit(None).cast("long"))
    chosen = df.withColumn("_pick", F.floor(u * F.lit(float(count))).cast("long"))
    index = ids.select(F.col("idx").alias("_pick"), F.col(id_col).alias(out_col))
    return chosen.join(index, "_pick", "left").drop("_pick")


def generate_inspections(spark: SparkSession, t: Tables, seed: int, as_of,
                         n: int | None = None) -> DataFrame:
    """Inspections for random distinct laboratory-inspector pairs.

    ``n`` defaults to twenty per distinct laboratory.  Dates go back up to
    600 days from ``as_of``; every generated inspection has a reviewer.
    """
    labs = t["laboratory"].select("laboratoryid")
    if n is None:
        n = 20 * labs.where(F.col("laboratoryid").isNotNull()).distinct().count()
    pairs = sample_distinct_pairs(spark, labs, "laboratoryid",
                                  t["inspector"].select("inspectorid"), "inspectorid",
                                  n, seed, "inspection")
    key = [F.col("laboratoryid"), F.col("inspectorid")]
    rows = pairs.select(
        "laboratoryid", "inspectorid",
        F.date_sub(_date(as_of), rounded(uniform(seed, "date", *key), 600)).alias("scheduleddate"),
        pick(INSPECTION_TYPES, uniform(seed, "type", *key)).alias("inspectiontype"),
        pick(INSPECTION_OUTCOMES, uniform(seed, "outcome", *key)).alias("inspectionoutcome"),
        F.lit(None).cast("string").alias("inspectionnotes"),
        uniform(seed, "reviewer", *key).alias("_u"))
    facs = dense_index(t["facilitator"], "facilitatorid")
    rows = _pick_id(rows, F.col("_u"), facs, "facilitatorid", "reviewedbyfacilitatorid",
                    facs.count())
    return rows.select("laboratoryid", "inspectorid", "scheduleddate", "inspectiontype",
                       "inspectionoutcome", "inspectionnotes", "reviewedbyfacilitatorid")


def derive_incidents(t: Tables, seed: int) -> DataFrame:
    """One incident per incident-based inspection row, dates in rule order.

    reported = scheduled - R(10) days; occurred = reported - (R(3)+1);
    opened = reported + (R(3)+1); closed = opened + (R(30)+1) when closed.
    Ids 1..rows follow the inspection rows' content, so equal inspection
    rows may swap ids without changing the output.
    """
    insp = t["laboratoryinspection"].where(F.col("inspectiontype") == "incident-based")
    content = F.xxhash64(*[F.col(c) for c in insp.columns])
    base = insp.select("laboratoryid", "inspectorid", "scheduleddate", content.alias("_h"))
    numbered = assign_identity(base, "incidentid",
                               ["laboratoryid", "inspectorid", "scheduleddate", "_h"])
    key = F.col("incidentid")
    reported = F.date_sub(F.col("scheduleddate"), rounded(uniform(seed, "reported", key), 10))
    rows = numbered.select(
        "incidentid", "laboratoryid", reported.alias("incidentreporteddate"),
        (rounded(uniform(seed, "occurred", key), 3) + 1).alias("_before"),
        (rounded(uniform(seed, "opened", key), 3) + 1).alias("_after"),
        (rounded(uniform(seed, "closed", key), 30) + 1).alias("_open_days"),
        (F.floor(uniform(seed, "threat", key) * F.lit(5.0)) + 1).cast("int").alias("threatlevel"),
        pick(INCIDENT_TYPES, uniform(seed, "type", key)).alias("incidenttype"),
        F.lit("laboratory incident").alias("incidentsummary"),
        pick(INVESTIGATION_OUTCOMES, uniform(seed, "status", key)).alias("investigationstatus"),
        uniform(seed, "investigator", key).alias("_u"))
    facs = dense_index(t["facilitator"], "facilitatorid")
    rows = _pick_id(rows, F.col("_u"), facs, "facilitatorid", "investigatedbyfacilitatorid",
                    facs.count())
    opened = F.date_add("incidentreporteddate", F.col("_after"))
    return rows.select(
        "incidentid", "laboratoryid", "incidentreporteddate",
        F.date_sub("incidentreporteddate", F.col("_before")).alias("incidentoccurreddate"),
        "threatlevel", "incidenttype", "incidentsummary", "investigatedbyfacilitatorid",
        "investigationstatus", opened.alias("investigationopendate"),
        F.when(F.col("investigationstatus") == "closed",
               F.date_add(opened, F.col("_open_days"))).alias("investigationcloseddate"))


def randomize_columns(t: Tables, seed: int) -> DataFrame:
    """Refill every link row's quantity and unit with seeded random values.

    Each stored copy of a repeated row is its own draw: copies are counted,
    re-expanded with a copy number and keyed by content and that number.
    """
    links = t["experiment_bioagent"]
    cols = links.columns
    copies = expand_copies(count_copies(links), "_copy")
    key = [F.col(c) for c in cols] + [F.col("_copy")]
    return copies.select(
        "experimentid", "agentid",
        _quantity(uniform(seed, "quantity", *key)).alias("agentquantity"),
        pick(UNITS_OF_MEASURE, uniform(seed, "unit", *key)).alias("agentunitofmeasure"))


def seed_store_tables(spark: SparkSession, t: Tables, seed: int, as_of, username: str) -> dict[str, DataFrame]:
    """A complete related set: the given people, entities and materials, plus
    generated experiments, links, laboratories, inspections and incidents.

    Generated tables refer only to generated or given rows, so every foreign
    key holds, and every value lies in its allowed list or range.  Each
    extended registration gets an audit row with ``username`` and ``as_of``.
    """
    labs = generate_labs(t, seed + 3, as_of, extended=True)
    base = {name: t[name] for name in
            ["administrator", "facilitator", "inspector", "bioagent", "researchentity"]}
    experiments = generate_experiments(spark, t, seed + 1, as_of)
    t2 = dict(base, experiment=experiments,
              laboratory=labs.select("laboratoryid", "safetylevel", "managingentityid",
                                     "managedsincedate"))
    links = generate_links(spark, t2, seed + 2)
    inspections = generate_inspections(spark, t2, seed + 4, as_of)
    incidents = derive_incidents(dict(t2, laboratoryinspection=inspections), seed + 5)
    return dict(base, experiment=experiments, experiment_bioagent=links,
                laboratory=t2["laboratory"], laboratory_with_array=labs,
                laboratory_audit=labs.withColumns({"username": F.lit(username), "addedtime": _date(as_of)}),
                laboratoryinspection=inspections, incident=incidents)


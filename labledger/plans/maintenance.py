"""Bulk upkeep of the stored tables: syncing, correcting spellings, merging duplicates, planning a year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.columns import first_failure
from labledger.operators.identity import assign_identity, dense_index
from labledger.schemas import DOMAINS, SCHEMAS
from labledger.session import materialize

Tables = Mapping[str, DataFrame]

#: What an extended registration takes over from its laboratory.
SHARED_COLUMNS = ["safetylevel", "managingentityid", "managedsincedate"]

#: Columns in which case tells values apart, such as ml and mL.
CASE_MATTERS = {"agentunitofmeasure"}


@dataclass
class Registrations:
    """``table`` is the whole new table with what became of each row in ``change``;
    ``refused`` has the laboratories that broke a rule, and its name in ``rule``."""
    table: DataFrame
    refused: DataFrame


def sync_extended_registrations(t: Tables) -> Registrations:
    """Merge the laboratories into the extended registrations.

    Sound laboratories without a registration get one (``inserted``), and
    registrations take over their laboratory's values where one differs
    (``updated``).  All others stay as stored (``unchanged``), with their
    schedules and certifications in any case, so a second run changes nothing.
    Laboratories that repeat an id count once, with their highest values.
    """
    entities = t["researchentity"].select(
        F.col("entityid").alias("managingentityid"), F.lit(True).alias("_known")).distinct()
    checked = t["laboratory"].join(entities, "managingentityid", "left").withColumn("rule", first_failure([
        ("missing_laboratory_id", F.col("laboratoryid").isNotNull()),
        ("bad_safety_level", F.col("safetylevel").between(0, 3)),
        ("unknown_entity", F.col("_known")),
        ("missing_managed_since_date", F.col("managedsincedate").isNotNull()),
    ]))
    refused = checked.where("rule is not null").select(*SCHEMAS["laboratory"].names, "rule")
    sound = checked.where("rule is null").groupBy("laboratoryid").agg(F.max(F.struct(*SHARED_COLUMNS)).alias("_lab"))
    stored = t["laboratory_with_array"].withColumn("_stored", F.lit(True))
    merged = stored.join(sound, "laboratoryid", "full_outer")
    same = [F.col(c).eqNullSafe(F.col("_lab")[c]) for c in SHARED_COLUMNS]
    change = (F.when(F.col("_stored").isNull(), "inserted")
              .when(F.col("_lab").isNull() | reduce(Column.__and__, same), "unchanged").otherwise("updated"))
    table = merged.select(
        "laboratoryid",
        *[F.when(F.col("_lab").isNull(), F.col(c)).otherwise(F.col("_lab")[c]).alias(c) for c in SHARED_COLUMNS],
        "inspectionschedule", "inspectioncertifications", change.alias("change"))
    return Registrations(materialize(table, "registrations"), refused)


def allowed_spelling(column: str, values: list[str]) -> Column:
    """The allowed value that a misspelt one stands for; null if it is allowed, null or matches none.

    Spaces at both ends don't count, nor does case where it tells nothing apart.
    """
    def plain(c: Column) -> Column:
        return F.trim(c) if column in CASE_MATTERS else F.lower(F.trim(c))

    stored = F.col(column)
    meant = F.coalesce(*[F.when(plain(stored) == plain(F.lit(v)), v) for v in values])
    return F.when(~stored.isin(*values), meant)


@dataclass
class Corrections:
    """``tables`` are the corrected tables; ``replaced`` counts the rows per distinct replaced value."""
    tables: dict[str, DataFrame]
    replaced: DataFrame


def standardize_domain_values(t: Tables) -> Corrections:
    """Rewrite misspelt values of all columns that have a list of allowed ones.

    What a value is replaced by depends on it alone, so each table is rewritten
    in one pass without a shuffle.  Rows, and all other values, stay as stored.
    """
    columns: dict[str, dict[str, list[str]]] = {}
    for table, column, values in DOMAINS:
        columns.setdefault(table, {})[column] = values
    tables, counts = {}, []
    for table, held in columns.items():
        spelling = {c: allowed_spelling(c, values) for c, values in held.items()}
        tables[table] = t[table].withColumns({c: F.coalesce(new, F.col(c)) for c, new in spelling.items()})
        found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value"))
                          for c, new in spelling.items()])
        counts.append(t[table].select(F.explode(found).alias("_")).select("_.*").where("new_value is not null")
                      .groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("changed_rows"))
                      .select(F.lit(table).alias("table_name"), "column_name", "old_value", "new_value", "changed_rows"))
    return Corrections(tables, reduce(DataFrame.unionByName, counts))


@dataclass
class Merged:
    """``tables`` are the updated tables; ``entities`` has one row per staying entity with what names it now."""
    tables: dict[str, DataFrame]
    entities: DataFrame


#: Columns that name a research entity, and what their rows are counted as.
OWNED = {"laboratory": ("managingentityid", "laboratories"),
         "laboratory_with_array": ("managingentityid", "registrations"),
         "experiment": ("entityid", "experiments")}


def merge_duplicate_entities(t: Tables) -> Merged:
    """Merge entities of the same name, apart from case and outer spaces, into the one with the lowest id.

    Blank and missing names match nothing.  Rows that name a merged entity
    name the staying one afterwards; all else stays as stored.
    """
    entities = t["researchentity"]
    name = F.lower(F.trim("entityname"))
    groups = (entities.where(name != "").groupBy(name.alias("name"))
              .agg(F.min("entityid").alias("stays"), F.array_sort(F.collect_set("entityid")).alias("ids"))
              .where(F.size("ids") > 1).select("stays", F.array_remove("ids", F.col("stays")).alias("merged")))
    groups = materialize(groups, "merged-entities")
    moved = groups.select("stays", F.explode("merged").alias("gone"))
    tables = {"researchentity": entities.join(moved, entities["entityid"] == moved["gone"], "left_anti")}
    out = tables["researchentity"].join(groups, F.col("entityid") == F.col("stays"), "left").select(
        "entityid", "entityname", F.coalesce("merged", F.array().cast("array<bigint>")).alias("merged_entityids"))
    for table, (column, count) in OWNED.items():
        rows = t[table]
        tables[table] = rows.join(moved, rows[column] == moved["gone"], "left").select(
            *[F.coalesce("stays", column).alias(c) if c == column else F.col(c) for c in rows.columns])
        named = tables[table].groupBy(F.col(column).alias("entityid")).agg(F.count(F.lit(1)).alias(count))
        out = out.join(named, "entityid", "left")
    return Merged(tables, out.fillna(0, [count for _, count in OWNED.values()]))


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December"]


def plan_inspections(t: Tables, year: int) -> DataFrame:
    """Routine inspections of all laboratories that have none in ``year``, in their scheduled months.

    A laboratory without a scheduled month gets one inspection in a month that
    its id decides.  All planned inspections are numbered by month and dealt to
    the inspectors in turn, so neither in a month nor in the year has one
    inspector two more than another.  Without inspectors nothing is planned.
    """
    visited = t["laboratoryinspection"].where(F.col("scheduleddate").between(
        dt.date(year, 1, 1), dt.date(year, 12, 31))).select("laboratoryid").distinct()
    labs = t["laboratory"].select("laboratoryid").distinct().join(visited, "laboratoryid", "left_anti")
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.col("name")).cast("int")
    named = (t["laboratory_with_array"].select("laboratoryid", F.explode("inspectionschedule").alias("name"))
             .where(F.col("name").isin(*MONTHS)).select("laboratoryid", number.alias("month")).distinct())
    key = F.xxhash64("laboratoryid")
    planned = labs.join(named, "laboratoryid", "left").withColumn(
        "month", F.coalesce("month", F.pmod(key, F.lit(12)).cast("int") + 1))
    inspectors = dense_index(t["inspector"], "inspectorid", "turn")
    dealt = assign_identity(planned, "turn", ["month", "laboratoryid"], start=0).withColumn(
        "turn", F.pmod("turn", F.lit(max(inspectors.count(), 1)).cast("long")))
    return dealt.join(inspectors, "turn").select(
        "laboratoryid", "inspectorid",
        F.make_date(F.lit(year), "month", F.pmod(F.shiftrightunsigned(key, 8), F.lit(28)).cast("int") + 1).alias("scheduleddate"),
        F.lit("routine").alias("inspectiontype"), F.lit(None).cast("string").alias("inspectionoutcome"),
        F.lit(None).cast("string").alias("inspectionnotes"), F.lit(None).cast("long").alias("reviewedbyfacilitatorid"))

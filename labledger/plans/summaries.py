"""Dashboard summaries built from the queues: per entity, per facilitator, per rule.

Each count is aggregated per key first (map-side combined) and only the
small per-key results are joined, so no fact table is joined row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.columns import full_name
from labledger.plans import queues, workflows

Tables = Mapping[str, DataFrame]


def entity_compliance_summary(t: Tables, as_of) -> DataFrame:
    """Per research entity: laboratories, those due for inspection, open
    incidents at its laboratories and experiments awaiting approval."""
    labs = t["laboratory"].select("laboratoryid", "managingentityid")
    lab_counts = labs.groupBy("managingentityid").agg(F.count(F.lit(1)).alias("laboratories"))
    due = (labs.join(queues.recently_passed_ids(t, as_of), "laboratoryid", "left_anti")
           .groupBy("managingentityid").agg(F.count(F.lit(1)).alias("labs_due_inspection")))
    # Rows sharing an incident id are copies, so after this distinct each
    # incident appears once and a plain count needs no second shuffle.
    open_ids = (t["incident"].where(queues.is_open()).select("incidentid", "laboratoryid")
                .distinct())
    incidents = (open_ids.join(labs, "laboratoryid", "inner").groupBy("managingentityid")
                 .agg(F.count(F.lit(1)).alias("open_incidents")))
    awaiting = (t["experiment"].where(F.col("experimentstatus") == "initiated")
                .groupBy(F.col("entityid").alias("managingentityid"))
                .agg(F.count(F.lit(1)).alias("experiments_awaiting_approval")))
    out = t["researchentity"].select(F.col("entityid").alias("managingentityid"), "entityname")
    for part in (lab_counts, due, incidents, awaiting):
        out = out.join(part, "managingentityid", "left")
    return out.select(
        F.col("managingentityid").alias("entityid"), "entityname",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ["laboratories", "labs_due_inspection", "open_incidents",
           "experiments_awaiting_approval"]])


def facilitator_workload(t: Tables) -> DataFrame:
    """Per facilitator: open incidents assigned to them and inspections they reviewed."""
    open_assigned = (t["incident"].where(queues.is_open()
                                         & F.col("investigatedbyfacilitatorid").isNotNull())
                     .groupBy(F.col("investigatedbyfacilitatorid").alias("facilitatorid"))
                     .agg(F.count_distinct("incidentid").alias("open_incidents")))
    reviewed = (t["laboratoryinspection"].where(F.col("reviewedbyfacilitatorid").isNotNull())
                .distinct()
                .groupBy(F.col("reviewedbyfacilitatorid").alias("facilitatorid"))
                .agg(F.count(F.lit(1)).alias("inspections_reviewed"),
                     F.max("scheduleddate").alias("latest_reviewed_date")))
    people = t["facilitator"].select(
        "facilitatorid", full_name("facilitatorfirstname", "facilitatorlastname").alias("name"))
    return (people.join(open_assigned, "facilitatorid", "left")
            .join(reviewed, "facilitatorid", "left")
            .select("facilitatorid", "name",
                    F.coalesce("open_incidents", F.lit(0)).cast("long").alias("open_incidents"),
                    F.coalesce("inspections_reviewed", F.lit(0)).cast("long")
                    .alias("inspections_reviewed"),
                    "latest_reviewed_date"))


def post_rejection_summary(t: Tables, username: str, addedtime) -> DataFrame:
    """Rejected posts of the whole write job per route and failed rule."""
    rejected = workflows.apply_posts(t, username, addedtime).rejected
    return rejected.groupBy("route", "rule").agg(F.count(F.lit(1)).alias("posts"))


def overdue_investigations(t: Tables, as_of, days: int = 30) -> DataFrame:
    """Open or unstatused incidents whose investigation opened more than
    ``days`` days before ``as_of``, once per incident, oldest first.

    The date test is a literal bound, so it reaches the Parquet scan.
    """
    today = queues.as_timestamp(as_of).date()
    cutoff = today - dt.timedelta(days=days)
    late = (t["incident"].where(queues.is_open()
                                & (F.col("investigationopendate") < F.lit(cutoff)))
            .dropDuplicates(["incidentid"]))
    owners = queues.labs_with_owner(
        t["laboratory"].select("laboratoryid", "managingentityid"), t).select(
        "laboratoryid", "entityname")
    return (late.join(owners, "laboratoryid", "inner")
            .select("incidentid", "laboratoryid", "entityname", "investigationopendate",
                    "threatlevel", "investigatedbyfacilitatorid",
                    F.datediff(F.lit(today), F.col("investigationopendate")).alias("days_open"))
            .orderBy(F.col("investigationopendate").asc(), F.col("incidentid").asc()))


def inspector_activity(t: Tables) -> DataFrame:
    """Per inspector: inspections, completed ones, passing ones and the latest date."""
    insp = t["laboratoryinspection"].distinct()
    per = insp.groupBy("inspectorid").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("inspectionoutcome").isNotNull()).alias("completed"),
        F.count_if(queues.is_passing(insp)).alias("passing"),
        F.max("scheduleddate").alias("latest_scheduled"))
    people = t["inspector"].select(
        "inspectorid", full_name("inspectorfirstname", "inspectorlastname").alias("name"))
    return (people.join(per, "inspectorid", "left")
            .select("inspectorid", "name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["inspections", "completed", "passing"]],
                    "latest_scheduled"))

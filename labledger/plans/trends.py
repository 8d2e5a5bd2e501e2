"""Reports over time and across tables: the monthly trend, follow-ups of incidents, and materials held."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.plans.queues import is_passing

Tables = Mapping[str, DataFrame]

COUNTS = ["laboratories", "passed_laboratories", "incidents_reported", "investigations_open"]


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def last_valid_month(date: Column) -> Column:
    """The last month at whose end an inspection of ``date`` is less than a year old.

    That is the eleventh month after its own, except that a year before the
    end of a February can lie before the leap day.
    """
    later = F.add_months(F.last_day(F.add_months(date, 12)), -12)
    return month_number(date) + F.when(later < date, 12).otherwise(11)


def _changes(rows: DataFrame, name: str, first: Column, last: Column | None = None) -> DataFrame:
    """``month, name, change``: a row counts from month ``first`` to ``last``, or on."""
    ends = [F.struct(first.alias("month"), F.lit(1).alias("change"))]
    if last is not None:
        ends.append(F.struct((last + 1).alias("month"), F.lit(-1).alias("change")))
    spans = rows if last is None else rows.where(last.isNull() | (last >= first))
    return (spans.select(F.explode(F.array(*ends)).alias("_")).select("_.*").where("month is not null")
            .groupBy("month").agg(F.sum("change").alias("change")).withColumn("name", F.lit(name)))


def monthly_compliance_report(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Laboratories with and without a valid passing inspection, and incidents, at the end of each month.

    What holds for a span of months is counted by the changes at its ends, and
    a running sum over the months gives the totals.  A laboratory's passing
    inspections are first reduced to one row per month and spans that overlap
    are cut, so however often it is inspected, few rows are left to compare.
    Repeated rows change nothing.
    """
    begin = month_number(F.lit(first))
    labs = t["laboratory"].select("laboratoryid", "managedsincedate").distinct().select(
        "laboratoryid", F.coalesce(month_number(F.col("managedsincedate")), F.lit(0)).alias("since"))
    passing = (t["laboratoryinspection"]
               .where(is_passing(t["laboratoryinspection"]))
               .select("laboratoryid", month_number(F.col("scheduleddate")).alias("from"),
                       last_valid_month(F.col("scheduleddate")).alias("to")).distinct())
    before = Window.partitionBy("laboratoryid").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    covered = passing.withColumn("from", F.greatest("from", F.max("to").over(before) + 1)).where(F.col("from") <= F.col("to"))
    covered = covered.join(labs, "laboratoryid").withColumn("from", F.greatest("from", "since"))
    incidents = t["incident"].select("incidentid", "incidentreporteddate", "investigationopendate",
                                     "investigationcloseddate").distinct()
    reported, opened, closed = (month_number(F.col(c)) for c in incidents.columns[1:])
    changes = [
        _changes(labs, "laboratories", F.col("since")),
        _changes(covered, "passed_laboratories", F.col("from"), F.col("to")),
        _changes(incidents, "incidents_reported", reported, reported),
        _changes(incidents.where("investigationopendate is not null"), "investigations_open", opened, closed - 1)]
    months = t["laboratory"].sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))).alias("month_start"))
    counted = (reduce(DataFrame.unionByName, changes)
               # Everything before the report begins counts in its first month.
               .withColumn("month", F.greatest("month", begin)).groupBy("month").pivot("name", COUNTS).agg(F.sum("change")))
    # One row per month of the report.
    so_far = Window.orderBy("month")
    totals = months.withColumn("month", month_number(F.col("month_start"))).join(counted, "month", "left").select(
        F.last_day("month_start").alias("month_end"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in COUNTS])
    return totals.select("month_end", "laboratories", "passed_laboratories",
                         (F.col("laboratories") - F.col("passed_laboratories")).alias("due_laboratories"),
                         "incidents_reported", "investigations_open")


def incident_followup_inspections(t: Tables) -> DataFrame:
    """Each incident's first incident-based inspection of its laboratory from the report on.

    Only the distinct days of inspections and of reports are put in order, so a
    laboratory has no more rows there than days, however busy it is.
    """
    inspected = (t["laboratoryinspection"].where(F.col("inspectiontype") == "incident-based")
                 .groupBy("laboratoryid", F.col("scheduleddate").alias("day"))
                 .agg(F.array_sort(F.collect_set("inspectionoutcome")).alias("outcomes"))
                 .where("day is not null"))
    incidents = t["incident"].select("incidentid", "laboratoryid", "incidentreporteddate", "threatlevel").distinct()
    reported = incidents.select("laboratoryid", F.col("incidentreporteddate").alias("day")).distinct()
    days = (inspected.withColumn("followup", F.struct(F.col("day").alias("date"), "outcomes")).drop("outcomes")
            .unionByName(reported, allowMissingColumns=True))
    # Days compare as a range, so an inspection on the day of the report counts.
    onward = Window.partitionBy("laboratoryid").orderBy(F.unix_date("day")).rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    found = (days.withColumn("next", F.first("followup", ignorenulls=True).over(onward))
             .where("followup is null and day is not null").select("laboratoryid", "day", "next"))
    joined = incidents.join(found, (incidents["laboratoryid"] == found["laboratoryid"])
                            & (F.col("incidentreporteddate") == F.col("day")), "left").drop(found["laboratoryid"])
    return joined.select(
        "incidentid", "laboratoryid", "incidentreporteddate", "threatlevel", F.col("next.date").alias("followup_date"),
        F.datediff("next.date", "incidentreporteddate").alias("days_to_followup"),
        F.coalesce("next.outcomes", F.array().cast("array<string>")).alias("followup_outcomes"))


def entity_material_holdings(t: Tables) -> DataFrame:
    """Declared quantities per entity, material and unit, over its experiments in progress.

    Declarations are first added up per experiment, so counting experiments
    afterwards is counting rows.  Repeated rows count once, differing ones each.
    """
    declared = (t["experiment_bioagent"].where("agentquantity >= 0").distinct()
                .groupBy("experimentid", "agentid", "agentunitofmeasure").agg(F.sum("agentquantity").alias("quantity")))
    running = t["experiment"].where(F.col("experimentstatus") == "in-progress").select("experimentid", "entityid").distinct()
    held = declared.join(running, "experimentid").groupBy("entityid", "agentid", "agentunitofmeasure").agg(
        F.sum("quantity").cast("decimal(30,5)").alias("total_quantity"), F.count(F.lit(1)).alias("experiments"))
    return (held.join(t["researchentity"].select("entityid", "entityname"), "entityid", "left")
            .join(t["bioagent"].select("agentid", "agentname", "category"), "agentid", "left")
            .select("entityid", "entityname", "agentid", "agentname", "category", "agentunitofmeasure",
                    "total_quantity", "experiments"))


def last_valid_day(date: Column) -> Column:
    """The last day on which an inspection of ``date`` is less than a year old; a leap day counts to 28 February."""
    later = F.add_months(date, 12)
    return F.when(F.add_months(later, -12) < date, later).otherwise(F.date_sub(later, 1))


def inspection_lapses(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Each longest run of days from ``first`` to ``last`` on which a laboratory had no valid passing inspection.

    A lapse ends before a passing inspection or with the period, and begins
    where all earlier inspections have expired.  Only the distinct days of a
    laboratory's inspections are put in order.  Incidents are counted per day
    before they meet the lapses, of which there is at most one a year.
    """
    labs = t["laboratory"].select("laboratoryid", F.greatest(
        F.lit(first), F.coalesce("managedsincedate", F.lit(first))).alias("begin")).distinct()
    passing = (t["laboratoryinspection"].where(is_passing(t["laboratoryinspection"]))
               .where(F.col("scheduleddate") <= F.lit(last)).select("laboratoryid", F.col("scheduleddate").alias("day"))
               .distinct().join(labs, "laboratoryid"))
    ends = labs.withColumn("day", F.date_add(F.lit(last), 1))
    before = Window.partitionBy("laboratoryid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    expired = F.date_add(F.max(last_valid_day(F.col("day"))).over(before), 1)
    lapses = passing.unionByName(ends).select(
        "laboratoryid", F.greatest("begin", expired).alias("lapse_start"), F.date_sub("day", 1).alias("lapse_end")) \
        .where(F.col("lapse_start") <= F.col("lapse_end"))
    reported = (t["incident"].select("incidentid", "laboratoryid", F.col("incidentreporteddate").alias("day")).distinct()
                .groupBy("laboratoryid", "day").agg(F.count(F.lit(1)).alias("incidents")))
    return (lapses.join(reported, "laboratoryid", "left")
            .groupBy("laboratoryid", "lapse_start", "lapse_end")
            .agg(F.sum(F.when(F.col("day").between(F.col("lapse_start"), F.col("lapse_end")), F.col("incidents"))
                       .otherwise(0)).alias("incidents"))
            .select("laboratoryid", "lapse_start", "lapse_end",
                    (F.datediff("lapse_end", "lapse_start") + 1).alias("days"), "incidents"))


def incident_materials(t: Tables) -> DataFrame:
    """The materials that the owner of each incident's laboratory was working with on the day.

    How many experiments of an owner use a material changes only where one
    starts or has ended.  These changes and the days of incidents are put in
    order per owner and material, and a running sum tells the number on each
    day, so incidents never meet single experiments.  Days before a material's
    first use or after its last are left out before that.
    """
    started = t["experiment"].where(
        F.col("experimentstatus").isin("in-progress", "on-hold", "closed") & F.col("experimentstartdate").isNotNull()
        & (F.col("experimentcloseddate").isNull() | (F.col("experimentcloseddate") >= F.col("experimentstartdate"))))
    used = t["experiment_bioagent"].select("experimentid", "agentid").distinct().join(
        started.select("experimentid", "entityid", "experimentstartdate", "experimentcloseddate").distinct(), "experimentid")
    turns = F.explode(F.array(
        F.struct(F.col("experimentstartdate").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("experimentcloseddate", 1).alias("day"), F.lit(-1).alias("change"))))
    changes = (used.select("entityid", "agentid", turns.alias("_")).select("entityid", "agentid", "_.*")
               .where("day is not null").groupBy("entityid", "agentid", "day").agg(F.sum("change").alias("change")))
    owners = t["laboratory"].select("laboratoryid", F.col("managingentityid").alias("entityid")).distinct()
    incidents = t["incident"].select(
        "incidentid", "laboratoryid", "incidenttype",
        F.coalesce("incidentoccurreddate", "incidentreporteddate").alias("day")).where("day is not null").distinct().join(
            owners, "laboratoryid")
    spans = changes.groupBy("entityid", "agentid").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("change").alias("unended"))
    asked = (incidents.select("entityid", "day").distinct().join(spans, "entityid")
             .where("day >= first and (day < last or unended > 0)").select("entityid", "day", "agentid"))
    so_far = Window.partitionBy("entityid", "agentid").orderBy(F.unix_date("day")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (changes.withColumn("asked", F.lit(False))
               .unionByName(asked.withColumns({"change": F.lit(0).cast("long"), "asked": F.lit(True)}))
               .withColumn("experiments", F.sum("change").over(so_far)).where("asked and experiments > 0")
               .select("entityid", "day", "agentid", "experiments"))
    return (incidents.join(running, ["entityid", "day"])
            .join(t["bioagent"].select("agentid", "agentname", "category"), "agentid", "left")
            .select("incidentid", "laboratoryid", "incidenttype", "agentid", "agentname", "category", "experiments"))

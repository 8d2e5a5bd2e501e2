"""Work queues: what administrators, inspectors and facilitators act on next.

Every function takes a mapping of table name to DataFrame (``Tables``), so the
same queue can be read over stored tables or over the state after a change
batch.  Plans are declarative; joins are left to Catalyst and adaptive
execution, which broadcast a side only when its measured size is under the
configured threshold and split skewed partitions otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.text import holds_all_lexemes

Tables = Mapping[str, DataFrame]

PASSING_TYPES = ["routine", "ad-hoc"]

OWNER_CONTACT_COLUMNS = [
    "laboratoryid", "safetylevel", "entityname", "contactfirstname",
    "contactlastname", "contactphonenumber", "contactemailaddress",
]

INCIDENT_QUEUE_COLUMNS = [
    "laboratoryid", "entityname", "incidentreporteddate", "incidentoccurreddate",
    "threatlevel", "incidenttype", "incidentsummary", "investigationopendate",
    "investigationcloseddate", "investigatedbyfacilitatorid",
]


def as_timestamp(as_of: dt.datetime | dt.date | str) -> dt.datetime:
    """A UTC point in time from a datetime, a date (midnight) or ISO text."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def minus_years(ts: dt.datetime, years: int) -> dt.datetime:
    """Calendar subtraction of years; Feb 29 falls back to Feb 28."""
    year = ts.year - years
    day = ts.day
    if ts.month == 2 and day == 29:
        leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
        day = 29 if leap else 28
    return ts.replace(year=year, day=day)


def pass_cutoff(as_of) -> dt.date:
    """First date whose midnight is at or after ``as_of`` minus one year.

    A date compared with a timestamp is taken as midnight, so with a time of
    day other than midnight the day a year back no longer counts.
    """
    limit = minus_years(as_timestamp(as_of), 1)
    first = limit.date()
    return first if limit.time() == dt.time(0) else first + dt.timedelta(days=1)


def is_passing(insp: DataFrame) -> Column:
    """A successful routine or ad-hoc inspection (exact spelling)."""
    return ((F.col("inspectionoutcome") == "successful")
            & F.col("inspectiontype").isin(*PASSING_TYPES))


def recently_passed_ids(t: Tables, as_of) -> DataFrame:
    """Distinct laboratoryids with a passing inspection on or after the cutoff.

    "Latest passing date is recent" equals "some passing date is recent", so
    the date test is a row filter that reaches the Parquet scan, and the ids
    are de-duplicated map-side before any shuffle, however busy a laboratory.
    """
    insp = t["laboratoryinspection"]
    return (insp.where(is_passing(insp) & (F.col("scheduleddate") >= F.lit(pass_cutoff(as_of))))
                .select("laboratoryid").distinct())


def owners(t: Tables) -> DataFrame:
    return t["researchentity"].select(
        F.col("entityid").alias("managingentityid"), "entityname", "contactfirstname",
        "contactlastname", "contactphonenumber", "contactemailaddress")


def labs_with_owner(labs: DataFrame, t: Tables) -> DataFrame:
    """Laboratory rows whose owner exists, with the owner's name and contacts."""
    return labs.join(owners(t), "managingentityid", "inner")


def approval_queue(t: Tables) -> DataFrame:
    """Materials declared for every experiment in status ``initiated``.

    One row per link row of an initiated experiment whose agent exists,
    ordered by experiment, agent name and strain (ascending, nulls last).
    """
    initiated = (t["experiment"].where(F.col("experimentstatus") == "initiated")
                 .select("experimentid"))
    agents = t["bioagent"].select("agentid", "agentname", "strainname", "category")
    rows = (t["experiment_bioagent"]
            .join(initiated, "experimentid", "left_semi")
            .join(agents, "agentid", "inner"))
    return (rows.select("experimentid", "agentname", "strainname", "category",
                        "agentquantity", "agentunitofmeasure")
                .orderBy(F.col("experimentid").asc_nulls_last(),
                         F.col("agentname").asc_nulls_last(),
                         F.col("strainname").asc_nulls_last()))


def labs_recently_passed(t: Tables, as_of) -> DataFrame:
    """Laboratories whose latest passing inspection is within a year of ``as_of``.

    Inspections of unknown laboratories are ignored, laboratories of unknown
    owners left out.  This is the list the inspectors' page shows under
    "needing inspection", although it holds the laboratories that passed.
    """
    labs = t["laboratory"].join(recently_passed_ids(t, as_of), "laboratoryid", "left_semi")
    return labs_with_owner(labs, t).select(*OWNER_CONTACT_COLUMNS)


def labs_due_inspection(t: Tables, as_of) -> DataFrame:
    """Laboratories with no passing inspection within a year, never-inspected ones included."""
    labs = t["laboratory"].join(recently_passed_ids(t, as_of), "laboratoryid", "left_anti")
    return labs_with_owner(labs, t).select(*OWNER_CONTACT_COLUMNS)


def latest_passing_dates(insp: DataFrame) -> DataFrame:
    """Latest passing inspection date per laboratory (partial, skew-proof max)."""
    return (insp.where(is_passing(insp)).groupBy("laboratoryid")
                .agg(F.max("scheduleddate").alias("last_passed")))


def lab_inspection_status(t: Tables, as_of) -> DataFrame:
    """Every laboratory with a known owner, marked ``passed`` or ``due``.

    One aggregation gives the latest passing date, and one left join attaches
    it, so both lists come out of a single pass over the inspections.
    """
    last = latest_passing_dates(t["laboratoryinspection"])
    labs = labs_with_owner(t["laboratory"].select("laboratoryid", "managingentityid"), t)
    cutoff = F.lit(pass_cutoff(as_of))
    return (labs.join(last, "laboratoryid", "left")
                .select("laboratoryid", "managingentityid", "entityname", "last_passed",
                        F.when(F.col("last_passed") >= cutoff, F.lit("passed"))
                         .otherwise(F.lit("due")).alias("status")))


def _lab_owner_names(t: Tables) -> DataFrame:
    labs = t["laboratory"].select("laboratoryid", "safetylevel", "managingentityid")
    return labs_with_owner(labs, t).select("laboratoryid", "safetylevel", "entityname")


def _awaiting_review(t: Tables) -> DataFrame:
    insp = t["laboratoryinspection"]
    return insp.where(F.col("inspectionoutcome").isNotNull()
                      & F.col("reviewedbyfacilitatorid").isNull())


def inspection_review_queue(t: Tables) -> DataFrame:
    """Completed inspections (any outcome text) that nobody has reviewed yet."""
    return (_awaiting_review(t).join(_lab_owner_names(t), "laboratoryid", "inner")
            .select("laboratoryid", "safetylevel", "entityname", "scheduleddate",
                    "inspectiontype", "inspectionoutcome", "inspectionnotes"))


def inspection_review_queue_keyed(t: Tables) -> DataFrame:
    """The review queue with each inspection's key, exact repeats counted once.

    Repeats are removed before the join, with a map-side partial aggregate.
    """
    cols = ["laboratoryid", "inspectorid", "scheduleddate", "inspectiontype",
            "inspectionoutcome", "inspectionnotes"]
    pending = _awaiting_review(t).select(*cols).distinct()
    return (pending.join(_lab_owner_names(t), "laboratoryid", "inner")
            .select(*cols, "safetylevel", "entityname"))


def is_open(status: str = "investigationstatus") -> Column:
    """Investigation open or without a status.

    Written as "null or equal" rather than coalesce so the test reaches the
    Parquet scan.
    """
    return F.col(status).isNull() | (F.col(status) == "open")


def _lab_owner_name_only(t: Tables, labs: DataFrame | None = None) -> DataFrame:
    labs = (labs if labs is not None else t["laboratory"]).select(
        "laboratoryid", "managingentityid")
    return labs_with_owner(labs, t).select("laboratoryid", "entityname")


def open_incident_queue(t: Tables) -> DataFrame:
    """Incidents open or unstatused, assigned or not, with the laboratory owner."""
    return (t["incident"].where(is_open())
            .join(_lab_owner_name_only(t), "laboratoryid", "inner")
            .select(*INCIDENT_QUEUE_COLUMNS))


def open_incident_queue_keyed(t: Tables) -> DataFrame:
    """The open-incident queue once per incident id, to feed assignments.

    Rows sharing an incident id are copies, so repeats are dropped by id
    (a map-side partial aggregate) before the join.
    """
    incidents = t["incident"].where(is_open()).dropDuplicates(["incidentid"])
    return (incidents.join(_lab_owner_name_only(t), "laboratoryid", "inner")
            .select("incidentid", *INCIDENT_QUEUE_COLUMNS))


def scheduled_labs(t: Tables, month: str) -> DataFrame:
    """Extended registrations whose schedule holds ``month`` exactly."""
    lwa = t["laboratory_with_array"]
    return lwa.where(F.coalesce(F.array_contains("inspectionschedule", F.lit(month)),
                                F.lit(False)))


def scheduled_labs_recently_passed(t: Tables, month: str, as_of) -> DataFrame:
    """Scheduled extended registrations that passed within a year of ``as_of``."""
    labs = scheduled_labs(t, month).join(recently_passed_ids(t, as_of), "laboratoryid",
                                         "left_semi")
    return labs_with_owner(labs, t).select(*OWNER_CONTACT_COLUMNS)


def scheduled_labs_due_inspection(t: Tables, month: str, as_of) -> DataFrame:
    """Scheduled extended registrations with no passing inspection within a year."""
    labs = scheduled_labs(t, month).join(recently_passed_ids(t, as_of), "laboratoryid",
                                         "left_anti")
    return labs_with_owner(labs, t).select(*OWNER_CONTACT_COLUMNS)


def certified_labs(t: Tables, terms: list[str]) -> DataFrame:
    lwa = t["laboratory_with_array"]
    return lwa.where(holds_all_lexemes(F.col("inspectioncertifications"), terms))


def certified_lab_incidents(t: Tables, terms: list[str]) -> DataFrame:
    """Open or unstatused incidents at extended laboratories certified for all terms."""
    labs = _lab_owner_name_only(t, certified_labs(t, terms))
    return (t["incident"].where(is_open()).join(labs, "laboratoryid", "inner")
            .select(*INCIDENT_QUEUE_COLUMNS))

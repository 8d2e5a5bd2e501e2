"""Lookups, listings and derived indexes over the compliance tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.columns import full_name, struct_build
from labledger.functions.text import contains_all_words, english_lexemes, stem_terms
from labledger.plans.queues import latest_passing_dates

Tables = Mapping[str, DataFrame]


def experiments_by_approver(t: Tables, last_name: str) -> DataFrame:
    """Experiments of entities approved by administrators with this surname.

    The surname is matched exactly on the composite name's ``lastname``;
    rows are ordered by start date, nulls last, then by experiment id.  The filtered administrators
    are joined to entities first, so the experiment join meets a small side.
    """
    approvers = (t["administrator"]
                 .where(F.col("adminname.lastname") == F.lit(last_name))
                 .select(F.col("administratorid").alias("approvedbyadministratorid"),
                         "adminname"))
    entities = (t["researchentity"].select("entityid", "entityname",
                                           "approvedbyadministratorid")
                .join(approvers, "approvedbyadministratorid", "inner"))
    return (t["experiment"].join(entities, "entityid", "inner")
            .orderBy(F.col("experimentstartdate").asc_nulls_last(), "experimentid")
            .select("entityname", "adminname", "experimentstatus",
                    "experimentstartdate", "experimentcloseddate"))


def experiment_approvers(t: Tables) -> DataFrame:
    """Every experiment with its entity and the administrator who approved it."""
    admins = t["administrator"].select(
        F.col("administratorid").alias("approvedbyadministratorid"), "adminname")
    entities = (t["researchentity"]
                .select("entityid", "entityname", "approvedbyadministratorid")
                .join(admins, "approvedbyadministratorid", "inner"))
    return (t["experiment"].join(entities, "entityid", "inner")
            .select("experimentid", "experimentstatus", "experimentstartdate",
                    "experimentcloseddate", "entityname",
                    F.col("approvedbyadministratorid").alias("administratorid"),
                    "adminname"))


def entity_labs(t: Tables, entity_id: int) -> DataFrame:
    """The laboratories one entity manages (the filter reaches the scan)."""
    return t["laboratory"].where(F.col("managingentityid") == F.lit(entity_id))


def entity_experiments(t: Tables, entity_id: int) -> DataFrame:
    """The experiments of one entity (the filter reaches the scan)."""
    return t["experiment"].where(F.col("entityid") == F.lit(entity_id))


# Role name, table, id column and display-name parts of each kind of actor.
ACTOR_ROLES = [
    ("entity", "researchentity", "entityid", ("entityname",)),
    ("administrator", "administrator", "administratorid",
     ("adminfirstname", "adminlastname")),
    ("inspector", "inspector", "inspectorid",
     ("inspectorfirstname", "inspectorlastname")),
    ("facilitator", "facilitator", "facilitatorid",
     ("facilitatorfirstname", "facilitatorlastname")),
]


def actor_directory(t: Tables) -> DataFrame:
    """Id and display name of every entity, administrator, inspector and facilitator."""
    parts = []
    for role, table, id_col, name_cols in ACTOR_ROLES:
        name = F.col(name_cols[0]) if len(name_cols) == 1 else full_name(*name_cols)
        parts.append(t[table].select(F.lit(role).alias("role"),
                                     F.col(id_col).alias("actor_id"),
                                     name.alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def actor_name(t: Tables) -> DataFrame:
    """Display name of each signed-in (role, id) seen in the form posts.

    The posts are reduced to distinct pairs map-side before the join.
    """
    seen = (t["form_posts"].where(F.col("actor_id").isNotNull())
            .select("actor_role", "actor_id").distinct())
    directory = actor_directory(t).withColumnRenamed("role", "actor_role")
    return seen.join(directory, ["actor_role", "actor_id"], "inner").select(
        "actor_role", "actor_id", "name")


def composite_administrators(t: Tables) -> DataFrame:
    """Administrators with flat first and last names built into one struct."""
    return t["administrator"].select(
        "administratorid",
        struct_build(firstname="adminfirstname", lastname="adminlastname").alias("adminname"))


def latest_successful_inspection(t: Tables) -> DataFrame:
    """Latest successful routine or ad-hoc inspection date per laboratory."""
    return latest_passing_dates(t["laboratoryinspection"])


def deduplicated_inspections(t: Tables) -> DataFrame:
    """Inspection rows with exact repeats removed (null equal to null)."""
    return t["laboratoryinspection"].distinct()


def lab_schedule_months(t: Tables) -> DataFrame:
    """One row per extended laboratory and distinct planned month, as stored."""
    months = F.array_distinct(F.filter("inspectionschedule", lambda x: x.isNotNull()))
    return t["laboratory_with_array"].select(
        "laboratoryid", F.explode(months).alias("month"))


def certification_index(t: Tables) -> DataFrame:
    """Inverted index from lower-cased certification lexeme to laboratories.

    An all-terms search becomes a join and a count per laboratory instead of
    an array scan of every registration.
    """
    lex = F.array_distinct(F.filter(F.transform("inspectioncertifications",
                                                lambda x: F.lower(x)),
                                    lambda x: x.isNotNull()))
    return t["laboratory_with_array"].select(
        F.explode(lex).alias("lexeme"), "laboratoryid")


def labs_with_all_lexemes(index: DataFrame, terms: list[str]) -> DataFrame:
    """Laboratory ids holding every lower-cased term, found through the index.

    Only the index rows of the wanted lexemes are read and counted per
    laboratory, so the search costs the size of its answer, not of the
    registrations.  An empty term list matches nothing.
    """
    wanted = sorted({t.lower() for t in terms})
    hits = index.where(F.col("lexeme").isin(*wanted)) if wanted else index.limit(0)
    return (hits.groupBy("laboratoryid").agg(F.count_distinct("lexeme").alias("_n"))
            .where(F.col("_n") == len(wanted)).select("laboratoryid"))


def incident_summary_search(t: Tables, terms: list[str], config: str = "simple") -> DataFrame:
    """Incidents whose summary holds every search word as a whole word.

    ``config="simple"`` compares lower-cased words exactly; ``"english"``
    also drops stop words and compares Porter stems, so "leaks" finds
    "leaking".
    """
    if config == "english":
        wanted = stem_terms(terms)
        incidents = t["incident"].dropDuplicates(["incidentid"])
        with_lex = english_lexemes(incidents, "incidentsummary", ["incidentid"])
        hits = with_lex.where(F.lit(bool(wanted)) & F.forall(
            F.array(*[F.lit(w) for w in wanted] or [F.lit("")]),
            lambda w: F.array_contains("lexemes", w)))
        return hits.select("incidentid", "laboratoryid", "incidentreporteddate",
                           "incidenttype", "investigationstatus")
    if config != "simple":
        raise ValueError("config must be 'simple' or 'english'")
    hits = t["incident"].where(contains_all_words(F.col("incidentsummary"), terms))
    return (hits.dropDuplicates(["incidentid"])
            .select("incidentid", "laboratoryid", "incidentreporteddate",
                    "incidenttype", "investigationstatus"))


def retried_form_posts(t: Tables) -> DataFrame:
    """Posts delivered more than once, with the number of deliveries."""
    return (t["form_posts"].groupBy("post_id")
            .agg(F.any_value("route").alias("route"),
                 F.any_value("posted_at").alias("posted_at"),
                 F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") > 1))

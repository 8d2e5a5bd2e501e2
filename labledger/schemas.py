"""Declared schemas and integrity rules of the compliance tables.

Spark's Parquet tables enforce no keys, checks or lengths, so the rules are
kept here as data and checked by ``operators.quality`` and the change jobs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DataType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

_L, _I, _S, _D = LongType(), IntegerType(), StringType(), DateType()

# Composite person name used by administrators.
FULLNAME = StructType([StructField("firstname", _S), StructField("lastname", _S)])

FORM_FIELDS = [
    "expid", "exstatus", "startdate", "enddate", "labid", "safetylevel",
    "msdate", "inspectorid", "scheddate", "insptype", "inspoutcome",
    "inspnotes", "reportdate", "occurdate", "threatlevel", "inctype",
    "incsummary", "incid", "opendate", "closedate", "schedule",
    "certifications",
]

_COLUMNS: dict[str, list[tuple[str, DataType]]] = {
    "administrator": [
        ("administratorid", _L), ("adminfirstname", _S), ("adminlastname", _S),
        ("adminname", FULLNAME)],
    "facilitator": [
        ("facilitatorid", _L), ("facilitatorfirstname", _S),
        ("facilitatorlastname", _S)],
    "inspector": [
        ("inspectorid", _L), ("inspectorfirstname", _S), ("inspectorlastname", _S)],
    "bioagent": [
        ("agentid", _L), ("agentname", _S), ("strainname", _S), ("category", _S)],
    "researchentity": [
        ("entityid", _L), ("entityname", _S), ("contactfirstname", _S),
        ("contactlastname", _S), ("contactphonenumber", _S),
        ("contactemailaddress", _S), ("approvedbyadministratorid", _L),
        ("approvedbydate", _D)],
    "laboratory": [
        ("laboratoryid", _L), ("safetylevel", _I), ("managingentityid", _L),
        ("managedsincedate", _D)],
    "laboratory_with_array": [
        ("laboratoryid", _L), ("safetylevel", _I), ("managingentityid", _L),
        ("managedsincedate", _D), ("inspectionschedule", ArrayType(_S)),
        ("inspectioncertifications", ArrayType(_S))],
    "experiment": [
        ("experimentid", _L), ("entityid", _L), ("experimentstatus", _S),
        ("experimentstartdate", _D), ("experimentcloseddate", _D)],
    "experiment_bioagent": [
        ("experimentid", _L), ("agentid", _L), ("agentquantity", DecimalType(20, 5)),
        ("agentunitofmeasure", _S)],
    "laboratoryinspection": [
        ("laboratoryid", _L), ("inspectorid", _L), ("scheduleddate", _D),
        ("inspectiontype", _S), ("inspectionoutcome", _S), ("inspectionnotes", _S),
        ("reviewedbyfacilitatorid", _L)],
    "incident": [
        ("incidentid", _L), ("laboratoryid", _L), ("incidentreporteddate", _D),
        ("incidentoccurreddate", _D), ("threatlevel", _I), ("incidenttype", _S),
        ("incidentsummary", _S), ("investigatedbyfacilitatorid", _L),
        ("investigationstatus", _S), ("investigationopendate", _D),
        ("investigationcloseddate", _D)],
    "laboratory_audit": [
        ("laboratoryid", _L), ("safetylevel", _I), ("managingentityid", _L),
        ("managedsincedate", _D), ("inspectionschedule", ArrayType(_S)),
        ("inspectioncertifications", ArrayType(_S)), ("username", _S),
        ("addedtime", _D)],
    "form_posts": [
        ("post_id", _L), ("posted_at", TimestampType()), ("route", _S),
        ("actor_role", _S), ("actor_id", _L),
        ("form", StructType([StructField(f, _S) for f in FORM_FIELDS]))],
}

SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(c, t, True) for c, t in cols])
    for name, cols in _COLUMNS.items()
}

# The eleven stored compliance tables that the quality reports cover.
COMPLIANCE_TABLES = [
    "administrator", "facilitator", "inspector", "bioagent", "researchentity",
    "laboratory", "laboratory_with_array", "experiment", "experiment_bioagent",
    "laboratoryinspection", "incident",
]

# Columns allowed to be null; every other column of a compliance table is required.
OPTIONAL_COLUMNS = {
    "administrator": {"adminname"},
    "bioagent": {"strainname"},
    "researchentity": {"contactfirstname", "contactlastname",
                       "contactphonenumber", "contactemailaddress"},
    "experiment": {"experimentcloseddate"},
    "laboratoryinspection": {"inspectionoutcome", "inspectionnotes",
                             "reviewedbyfacilitatorid"},
    "incident": {"investigatedbyfacilitatorid", "investigationcloseddate"},
    "laboratory_with_array": {"inspectionschedule", "inspectioncertifications"},
}


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, set())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


# Allowed value lists, compared exactly (case and spaces matter).
BIOAGENT_CATEGORIES = ["plant", "haemorrhagic", "tick-borne", "other"]
EXPERIMENT_STATUSES = ["design", "initiated", "in-progress", "closed", "cancelled", "on-hold"]
UNITS_OF_MEASURE = ["oz", "l", "ml", "mL", "L", "kg", "mg", "Mg"]
INSPECTION_TYPES = ["routine", "incident-based", "ad-hoc"]
INSPECTION_OUTCOMES = ["failed", "successful", "inconclusive"]
INCIDENT_TYPES = ["theft", "spill", "loss", "other"]
INVESTIGATION_STATUSES = ["open", "closed"]

# (table, column, allowed values)
DOMAINS = [
    ("bioagent", "category", BIOAGENT_CATEGORIES),
    ("experiment", "experimentstatus", EXPERIMENT_STATUSES),
    ("experiment_bioagent", "agentunitofmeasure", UNITS_OF_MEASURE),
    ("laboratoryinspection", "inspectiontype", INSPECTION_TYPES),
    ("laboratoryinspection", "inspectionoutcome", INSPECTION_OUTCOMES),
    ("incident", "incidenttype", INCIDENT_TYPES),
    ("incident", "investigationstatus", INVESTIGATION_STATUSES),
]

# (table, column, lowest allowed, highest allowed or None)
RANGES = [
    ("laboratory", "safetylevel", 0, 3),
    ("laboratory_with_array", "safetylevel", 0, 3),
    ("incident", "threatlevel", 1, 5),
    ("experiment_bioagent", "agentquantity", 0, None),
]

# (rule, table, id column, earlier date, later date): earlier < later, strictly.
DATE_ORDERS = [
    ("experiment_closed_after_start", "experiment", "experimentid",
     "experimentstartdate", "experimentcloseddate"),
    ("incident_occurred_before_reported", "incident", "incidentid",
     "incidentoccurreddate", "incidentreporteddate"),
    ("incident_opened_after_reported", "incident", "incidentid",
     "incidentreporteddate", "investigationopendate"),
]

# Declared varchar lengths, in characters.
LENGTHS = {
    "administrator": {"adminfirstname": 40, "adminlastname": 40},
    "inspector": {"inspectorfirstname": 40, "inspectorlastname": 40},
    "facilitator": {"facilitatorfirstname": 40, "facilitatorlastname": 40},
    "bioagent": {"agentname": 50, "strainname": 100, "category": 20},
    "researchentity": {"entityname": 50, "contactfirstname": 40, "contactlastname": 40,
                       "contactphonenumber": 20, "contactemailaddress": 30},
    "experiment": {"experimentstatus": 20},
    "experiment_bioagent": {"agentunitofmeasure": 5},
    "laboratoryinspection": {"inspectiontype": 30, "inspectionoutcome": 20},
    "incident": {"incidenttype": 5, "investigationstatus": 10},
}

# Primary keys and unique columns: (table, key columns).
KEYS = [
    ("administrator", ["administratorid"]),
    ("facilitator", ["facilitatorid"]),
    ("inspector", ["inspectorid"]),
    ("bioagent", ["agentid"]),
    ("researchentity", ["entityid"]),
    ("laboratory", ["laboratoryid"]),
    ("laboratory_with_array", ["laboratoryid"]),
    ("experiment", ["experimentid"]),
    ("incident", ["incidentid"]),
    ("experiment_bioagent", ["experimentid", "agentid"]),
    ("laboratoryinspection", ["laboratoryid", "inspectorid", "scheduleddate"]),
    ("bioagent", ["agentname"]),
    ("researchentity", ["entityname"]),
]

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("researchentity", "approvedbyadministratorid", "administrator", "administratorid"),
    ("experiment", "entityid", "researchentity", "entityid"),
    ("laboratory", "managingentityid", "researchentity", "entityid"),
    ("laboratory_with_array", "managingentityid", "researchentity", "entityid"),
    ("experiment_bioagent", "experimentid", "experiment", "experimentid"),
    ("experiment_bioagent", "agentid", "bioagent", "agentid"),
    ("laboratoryinspection", "laboratoryid", "laboratory", "laboratoryid"),
    ("incident", "laboratoryid", "laboratory", "laboratoryid"),
    ("laboratoryinspection", "inspectorid", "inspector", "inspectorid"),
    ("laboratoryinspection", "reviewedbyfacilitatorid", "facilitator", "facilitatorid"),
    ("incident", "investigatedbyfacilitatorid", "facilitator", "facilitatorid"),
]

# Values an insert takes when a column is omitted ("today" is the insert date).
DEFAULTS = {
    "researchentity": {"approvedbydate": "today"},
    "experiment": {"experimentstartdate": "today"},
    "laboratory": {"managedsincedate": "today"},
    "laboratory_with_array": {"managedsincedate": "today"},
    "incident": {"incidentreporteddate": "today", "incidentoccurreddate": "today",
                 "investigationstatus": "open", "investigationopendate": "today"},
}

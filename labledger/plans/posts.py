"""Web-form posts: de-duplicated once per post and parsed into typed values.

Posts may be delivered more than once (retries repeat the whole row under the
same post_id), so each post is kept once before anything else looks at it.
Ids, levels and dates are trimmed and parsed; text fields stay as posted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.columns import is_blank, parse_date, parse_int, parse_long, unparsable

Tables = Mapping[str, DataFrame]

ID_FIELDS = ["expid", "labid", "inspectorid", "incid"]
LEVEL_FIELDS = ["safetylevel", "threatlevel"]
DATE_FIELDS = ["startdate", "enddate", "msdate", "scheddate", "reportdate", "occurdate",
               "opendate", "closedate"]
TEXT_FIELDS = ["exstatus", "insptype", "inspoutcome", "inspnotes", "inctype", "incsummary"]
HEADER = ["post_id", "posted_at", "route", "actor_role", "actor_id"]

# Form fields each route sends; the others are null.
ROUTE_FIELDS = {
    "add_experiment": ["exstatus", "startdate", "enddate"],
    "update_experiment": ["expid", "exstatus", "enddate"],
    "approve_exp": ["expid", "exstatus"],
    "add_lab": ["safetylevel", "msdate"],
    "update_lab": ["labid", "safetylevel", "msdate"],
    "add_inspection": ["labid", "scheddate", "insptype", "inspoutcome", "inspnotes"],
    "add_incident": ["labid", "reportdate", "occurdate", "threatlevel", "inctype", "incsummary"],
    "review_inspection": ["labid", "inspectorid", "scheddate"],
    "assign_investigation": ["incid", "opendate"],
    "close_investigation": ["incid", "closedate"],
    "add_lab_extended": ["safetylevel", "msdate", "schedule", "certifications"],
}


def _parse(field: str):
    raw = F.col("form")[field]
    if field in ID_FIELDS:
        return parse_long(raw)
    if field in LEVEL_FIELDS:
        return parse_int(raw)
    if field in DATE_FIELDS:
        return parse_date(raw)
    return raw


def _parsed_fields(fields: list[str] | None = None) -> dict:
    wanted = fields or (ID_FIELDS + LEVEL_FIELDS + DATE_FIELDS)
    return {f: _parse(f) for f in wanted if f in ID_FIELDS + LEVEL_FIELDS + DATE_FIELDS}


def once_per_post(posts: DataFrame) -> DataFrame:
    """One row per post_id.

    Retried copies of a post are identical rows, so a plain ``distinct``
    keeps one per post_id; unlike keeping the first row per id it needs no
    aggregation buffer, so it runs as a map-side-combined hash aggregate.
    """
    return posts.distinct()


def typed_form_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id with typed fields and the names of unreadable ones."""
    once = once_per_post(posts)
    parsed = _parsed_fields()
    bad = F.array_compact(F.array(*[
        F.when(unparsable(F.col("form")[f], parsed[f]), F.lit(f)) for f in sorted(parsed)]))
    return once.select(
        *HEADER,
        *[parsed[f].alias(f) for f in ID_FIELDS + LEVEL_FIELDS + DATE_FIELDS],
        *[F.col("form")[f].alias(f) for f in TEXT_FIELDS],
        bad.alias("bad_fields"))


def route_posts(t: Tables, route: str) -> DataFrame:
    """Typed posts of one route: only the fields that route sends are parsed.

    The route filter and the choice of fields come before de-duplication, so
    both reach the scan.
    """
    fields = ROUTE_FIELDS[route]
    posts = t["form_posts"].where(F.col("route") == F.lit(route))
    # Copies of a post are equal, so they are equal in these fields too.
    once = once_per_post(posts.select(*HEADER, F.struct(*[F.col("form")[f].alias(f) for f in fields]).alias("form")))
    extra = [is_blank(F.col("form")["enddate"]).alias("enddate_blank")] if "enddate" in fields else []
    return once.select(*HEADER, *[_parse(f).alias(f) for f in fields], *extra)

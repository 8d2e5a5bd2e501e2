"""Generic rule-checked inserts and updates for any compliance table.

The post-driven jobs in ``plans.writes`` reject bad posts one by one.  The
operators here are for bulk statements (loading rows, recomputing columns):
like a multi-row SQL statement they fail as a whole by default
(``on_violation="fail"``), or split off the bad rows with the rules they
break (``"reject"``).  Checked rules: required columns, value lists, ranges,
lengths, date orders, primary keys against the stored rows and within the
batch, and references to parent tables when those are given.  All date orders
bind every insert and update: checking stored rows against one of them
(``plans.checks``) never takes it away.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.operators.identity import assign_identity
from labledger.operators.quality import order_broken, row_failures, text_length
from labledger.schemas import (
    DATE_ORDERS, DEFAULTS, DOMAINS, FOREIGN_KEYS, KEYS, LENGTHS, RANGES, SCHEMAS,
    required_columns,
)
from labledger.sources.store import Store

RULES = "_rules"

# Tables whose first column is an identity assigned on insert.
IDENTITY_COLUMNS = {
    "administrator": "administratorid", "inspector": "inspectorid",
    "facilitator": "facilitatorid", "bioagent": "agentid", "researchentity": "entityid",
    "experiment": "experimentid", "laboratory": "laboratoryid", "incident": "incidentid",
    "laboratory_with_array": "laboratoryid",
}


class RuleViolation(ValueError):
    """A bulk statement broke table rules; ``counts`` maps rule to rows."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table, self.counts = table, counts
        super().__init__(f"{table}: rows break rules {counts}")


def row_checks(table: str) -> list[tuple[str, Column]]:
    """(rule, broken) for every rule decidable from the row alone."""
    cols = set(SCHEMAS[table].names)
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]
    for t, c, values in DOMAINS:
        if t == table:
            checks.append((f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for t, c, lo, hi in RANGES:
        if t == table:
            v = F.col(c)
            checks.append((f"range:{c}", v.isNotNull() & (v < lo if hi is None else ~v.between(lo, hi))))
    for c, n in LENGTHS.get(table, {}).items():
        checks.append((f"length:{c}", text_length(c) > F.lit(n)))
    for rule, t, _, earlier, later in DATE_ORDERS:
        if t == table and {earlier, later} <= cols:
            checks.append((rule, order_broken(earlier, later)))
    return checks


def check_rows(table: str, rows: DataFrame, stored: DataFrame | None = None,
               parents: Mapping[str, DataFrame] | None = None,
               changed: set[str] | None = None) -> DataFrame:
    """``rows`` with an array column ``_rules`` naming every rule each row breaks.

    Keys and references are checked only if they hold a column of ``changed``,
    where that is given.
    """
    flags = []
    checked = rows
    for t, keys in KEYS:
        if t != table or (changed is not None and not changed & set(keys)):
            continue
        flag = "_key_" + "_".join(keys)
        complete = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
        repeated = (rows.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1").select(*keys))
        if stored is not None:
            taken = stored.select(*keys).join(rows.select(*keys).distinct(), keys, "left_semi")
            repeated = repeated.unionByName(taken)
        checked = checked.join(repeated.distinct().withColumn(flag, F.lit(True)), keys, "left")
        flags.append((f"duplicate_key:{','.join(keys)}", F.col(flag)))
    for child, col, parent, key in FOREIGN_KEYS:
        if child != table or not parents or parent not in parents \
                or (changed is not None and col not in changed):
            continue
        flag = f"_orphan_{col}"
        values = rows.where(F.col(col).isNotNull()).select(col).distinct()
        missing = values.join(parents[parent].select(F.col(key).alias(col)), col, "left_anti")
        checked = checked.join(missing.withColumn(flag, F.lit(True)), col, "left")
        flags.append((f"orphan:{col}", F.col(flag)))
    out = checked.withColumn(RULES, row_failures(row_checks(table) + flags))
    return out.select(*rows.columns, RULES)


def _settle(table: str, checked: DataFrame, on_violation: str) -> tuple[DataFrame, DataFrame]:
    if on_violation not in ("fail", "reject"):
        raise ValueError("on_violation must be 'fail' or 'reject'")
    bad = checked.where(F.size(RULES) > 0)
    good = checked.where(F.size(RULES) == 0).drop(RULES)
    if on_violation == "fail":
        counts = {r.rule: r.n for r in bad.select(F.explode(RULES).alias("rule"))
                  .groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
        if counts:
            raise RuleViolation(table, counts)
    return good, bad


def apply_defaults(rows: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    """Fill columns the rows omit with their defaults; an explicit null stays null."""
    fills = {}
    for col, value in DEFAULTS.get(table, {}).items():
        if col not in rows.columns:
            fills[col] = F.lit(as_of if value == "today" else value)
    for field in SCHEMAS[table].fields:
        if field.name not in rows.columns and field.name not in fills:
            fills[field.name] = F.lit(None)
    out = rows.withColumns(fills) if fills else rows
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def insert_select(store: Store, table: str, query: DataFrame, columns: list[str],
                  batch_id: int, as_of: dt.date, on_violation: str = "fail",
                  order_by: list[str] | None = None) -> DataFrame:
    """Append a query's rows; its columns match ``columns`` by position.

    Omitted columns take their defaults; an omitted identity column gets
    new ids after the stored maximum, in ``order_by`` order.  Returns the
    rejected rows (empty when all were appended).
    """
    named = query.toDF(*columns)
    id_col = IDENTITY_COLUMNS.get(table)
    stored = store.read(table) if store.paths(table) else None
    if id_col and id_col not in columns:
        start = 1
        if stored is not None:
            top = stored.agg(F.max(id_col)).first()[0]
            start = (int(top) if top is not None else 0) + 1
        named = assign_identity(named, id_col, order_by or columns, start=start)
    rows = apply_defaults(named, table, as_of)
    parents = {p: store.read(p) for _, _, p, _ in FOREIGN_KEYS if store.paths(p)}
    checked = check_rows(table, rows, stored, parents)
    good, bad = _settle(table, checked, on_violation)
    store.publish(batch_id, {table: ("append", good), f"rejected_{table}": ("append", bad)})
    return bad


def insert_values(spark: SparkSession, store: Store, table: str, columns: list[str],
                  rows: list[tuple], batch_id: int, as_of: dt.date,
                  on_violation: str = "fail") -> DataFrame:
    """Append literal rows (given in the order of ``columns``)."""
    fields = {f.name: f for f in SCHEMAS[table].fields}
    schema = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in columns)
    return insert_select(store, table, spark.createDataFrame(rows, schema), columns,
                         batch_id, as_of, on_violation)


def update_where(table: str, df: DataFrame, predicate: Column | None,
                 assignments: Mapping[str, Column], on_violation: str = "fail",
                 parents: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Recompute columns on rows where ``predicate`` is true (all rows if None).

    All assignments read the old values, as in one SQL ``UPDATE``.  Updated
    rows must keep every rule, unique keys included, and references to the
    given ``parents``.  Returns the new table and the updated rows that break a
    rule (with ``"reject"`` those rows keep their old values).
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    marked = df.withColumn("_hit", hit)
    updated = marked.where("_hit").select(
        *[assignments[c].cast(df.schema[c].dataType).alias(c) if c in assignments else F.col(c) for c in df.columns],
        *[F.col(c).alias(f"_old_{c}") for c in assignments])
    others = marked.where("not _hit").select(*df.columns)
    checked = check_rows(table, updated, others, parents, changed=set(assignments))
    if on_violation == "fail":
        _settle(table, checked.select(*df.columns, RULES), "fail")
    keep_old = F.size(RULES) > 0
    settled = checked.select(*[F.when(keep_old, F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c)
                               if c in assignments else F.col(c) for c in df.columns])
    return others.unionByName(settled), checked.where(keep_old).select(*df.columns, RULES)


def update_all(table: str, df: DataFrame, assignments: Mapping[str, Column], on_violation: str = "fail",
               parents: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Recompute columns for every row."""
    return update_where(table, df, None, assignments, on_violation, parents)


def create_table(spark: SparkSession, store: Store, table: str, batch_id: int,
                 if_not_exists: bool = True) -> None:
    """Publish an empty table with its declared schema."""
    if store.paths(table):
        if if_not_exists:
            return
        raise ValueError(f"{table} already exists in {store.root}")
    store.publish(batch_id, {table: ("snapshot", spark.createDataFrame([], SCHEMAS[table]))})


def reset_tables(spark: SparkSession, store: Store, tables: list[str], batch_id: int) -> None:
    """Empty tables before a reload by publishing empty snapshots.

    Older versions stay on disk and readable by batch; nothing is deleted.
    """
    store.publish(batch_id, {t: ("snapshot", spark.createDataFrame([], SCHEMAS[t]))
                             for t in tables})

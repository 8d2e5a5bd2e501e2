"""Data-quality reports over the stored compliance tables, and the quarantine job.

Every report has one row per rule even when nothing breaks it, so a clean
run and a dirty run have the same shape.  Rules come from
``labledger.schemas``.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.operators import quality
from labledger.operators.changes import row_checks
from labledger.schemas import (
    COMPLIANCE_TABLES, DATE_ORDERS, DOMAINS, FOREIGN_KEYS, KEYS, LENGTHS, RANGES, SCHEMAS,
    required_columns,
)
from labledger.session import materialize
from labledger.sources.store import Store

Tables = Mapping[str, DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_table(rows: list[tuple]) -> dict[str, list[tuple]]:
    grouped: dict[str, list[tuple]] = {}
    for row in rows:
        grouped.setdefault(row[0], []).append(row[1:])
    return grouped


def not_null_violations(t: Tables) -> DataFrame:
    """Rows missing a required value, for every required column."""
    return _union([quality.null_counts(t[name], name, required_columns(name))
                   for name in COMPLIANCE_TABLES])


def domain_violations(t: Tables) -> DataFrame:
    """Values outside the seven allowed value lists, with the offending values."""
    return _union([quality.domain_counts(t[name], name, {c: v for c, v in cols})
                   for name, cols in _by_table(DOMAINS).items()])


def range_violations(t: Tables) -> DataFrame:
    """Safety level 0-3, threat level 1-5, quantity at least 0."""
    return _union([quality.range_counts(t[name], name, {c: (lo, hi) for c, lo, hi in cols})
                   for name, cols in _by_table(RANGES).items()])


def date_order_violations(t: Tables) -> DataFrame:
    """Rows breaking the strict date orderings, and their distinct ids."""
    by_table: dict[str, list[tuple]] = {}
    for rule, table, id_col, earlier, later in DATE_ORDERS:
        by_table.setdefault(table, []).append((rule, id_col, earlier, later))
    return _union([quality.order_counts(t[name], name, rules) for name, rules in by_table.items()])


def duplicate_key_violations(t: Tables) -> DataFrame:
    """Rows repeating a primary key or unique name, and how many keys repeat."""
    return _union([quality.duplicate_key_counts(t[name], name, keys) for name, keys in KEYS])


def orphan_reference_violations(t: Tables) -> DataFrame:
    """References to rows that do not exist, for the eleven foreign keys."""
    return _union([quality.orphan_counts(t[child], child, col, t[parent], key)
                   for child, col, parent, key in FOREIGN_KEYS])


def length_bound_violations(t: Tables) -> DataFrame:
    """Text values longer than their declared column length."""
    return _union([quality.length_counts(t[name], name, limits)
                   for name, limits in LENGTHS.items()])


def constraint_adoption(t: Tables) -> DataFrame:
    """Each date-order rule with its violations; adopted when none break it."""
    return (date_order_violations(t)
            .select("rule", "table_name", "violations",
                    (F.col("violations") == 0).alias("adopted")))


def record_adopted_rules(store: Store, adoption: DataFrame, batch_id: int) -> None:
    """Publish the adopted rules with their tables, for later writes to enforce.

    A rule that is not adopted leaves the table's recorded rules unchanged.
    """
    adopted = adoption.where("adopted").select("table_name", "rule").withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    store.publish(batch_id, {"table_rules": ("append", adopted)})


def adopted_rules(store: Store) -> DataFrame:
    """table_name, rule of every rule adopted so far (empty if none)."""
    if not store.paths("table_rules"):
        return store.spark.createDataFrame([], "table_name string, rule string")
    return store.read("table_rules").select("table_name", "rule").distinct()


# ------------------------------------------------------------------ quarantine

def parents_first() -> list[str]:
    """The tables in an order in which every table follows those it refers to."""
    order: list[str] = []
    while len(order) < len(COMPLIANCE_TABLES):
        order += [name for name in COMPLIANCE_TABLES if name not in order and all(
            parent in order or parent == name for child, _, parent, _ in FOREIGN_KEYS if child == name)]
    return order


@dataclass
class Quarantine:
    clean: dict[str, DataFrame]
    quarantined: DataFrame


def quarantine_tables(t: Tables) -> Quarantine:
    """Split every table into clean rows and quarantined rows naming their rules.

    Exact copies are collapsed first (a partial aggregate that counts them).
    A bad row is quarantined with all its copies; a clean row keeps one copy
    and its extra copies are quarantined as ``duplicate_row``, so clean plus
    quarantined copies always add up to the stored rows.  Distinct rows sharing
    a key are all quarantined, since none can be preferred.  Parents are
    split before their children, and a reference must lead to a clean parent,
    so the clean tables hold no orphans.  Distinct rows are written once, and
    so are the few missing values and shared keys found in them.  Their sizes
    are then known, so small ones are sent to the rows, not rows to them.  Each
    table is assessed once and written, then split.
    """
    clean: dict[str, DataFrame] = {}
    bad_parts = []
    for name in parents_first():
        cols = SCHEMAS[name].names
        rows = materialize(t[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), "distinct-rows")
        broken = []
        for child, col, parent, key in FOREIGN_KEYS:
            if child != name:
                continue
            values = rows.where(F.col(col).isNotNull()).select(col).distinct()
            missing = values.join(clean[parent].select(F.col(key).alias(col)), col, "left_anti")
            broken.append((f"orphan:{col}", [col], missing))
        for table, keys in KEYS:
            if table != name or keys == cols:
                continue
            shared = (rows.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
                      .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select(*keys))
            broken.append((f"duplicate_key:{','.join(keys)}", keys, shared))
        with ThreadPoolExecutor(max_workers=len(broken) or 1) as pool:
            found = list(pool.map(lambda rule: materialize(rule[2], "broken-values"), broken))
        flags = []
        for i, ((rule, on, _), values) in enumerate(zip(broken, found)):
            rows = rows.join(values.withColumn(f"_broken_{i}", F.lit(True)), on, "left")
            flags.append((rule, F.col(f"_broken_{i}")))
        failures = quality.row_failures(row_checks(name) + flags)
        assessed = materialize(rows.select(*cols, "_copies", failures.alias("_rules")), "assessed")
        clean[name] = assessed.where(F.size("_rules") == 0).select(*cols)
        row_json = F.to_json(F.struct(*cols))
        bad = assessed.where(F.size("_rules") > 0).select(
            F.lit(name).alias("table_name"), F.col("_rules").alias("rules"),
            F.col("_copies").cast("long").alias("copies"), row_json.alias("row"))
        extra = assessed.where((F.size("_rules") == 0) & (F.col("_copies") > 1)).select(
            F.lit(name).alias("table_name"), F.array(F.lit("duplicate_row")).alias("rules"),
            (F.col("_copies") - 1).cast("long").alias("copies"), row_json.alias("row"))
        bad_parts += [bad, extra]
    return Quarantine(clean, _union(bad_parts))


def publish_quarantine(store: Store, result: Quarantine, batch_id: int) -> None:
    frames = {f"clean_{name}": ("snapshot", df) for name, df in result.clean.items()}
    frames["quarantine"] = ("append", result.quarantined)
    store.publish(batch_id, frames)


def quarantine_summary(store: Store) -> DataFrame:
    """table_name, rule, rows: quarantined rows per rule, and clean rows per table."""
    bad = (store.read("quarantine")
           .select("table_name", F.explode("rules").alias("rule"), "copies")
           .groupBy("table_name", "rule").agg(F.sum("copies").cast("long").alias("rows")))
    clean = _union([store.read(f"clean_{name}").groupBy().count().select(
        F.lit(name).alias("table_name"), F.lit("clean").alias("rule"),
        F.col("count").alias("rows")) for name in COMPLIANCE_TABLES])
    return bad.unionByName(clean)

"""Loading raw copies into a store as a database with constraints would take them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.operators.changes import row_checks
from labledger.plans.checks import parents_first
from labledger.schemas import FOREIGN_KEYS, KEYS, SCHEMAS
from labledger.session import materialize

Tables = Mapping[str, DataFrame]

OUTCOMES = ["loaded", "broke_rule", "lost_parent", "repeated"]


@dataclass
class Loaded:
    """``tables`` are the loaded rows, ``refused`` the others as text with the reason and the failed
    rules, and ``summary`` has the number of rows of each table by outcome."""
    tables: dict[str, DataFrame]
    refused: DataFrame
    summary: DataFrame


def _keep_one(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The lowest row of each key, as a column ``row``; an aggregate that is combined before the shuffle."""
    rest = [c for c in columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_rest")).select(
        F.struct(*[F.col("_rest")[c].alias(c) if c in rest else F.col(c) for c in columns]).alias("row"))


def load_constrained(t: Tables) -> Loaded:
    """Load every table after those it refers to, and refuse what a constrained database would.

    A row is refused if it breaks a rule by itself (``broke_rule``), else if
    it refers to a row that wasn't loaded (``lost_parent``), else if a loaded row
    has its key or unique name (``repeated``).  Of rows with one key the lowest
    is loaded, of equal names that with the lowest id.  Copies of a row are
    counted, not kept apart, so a row that repeats very often is one row here.
    """
    loaded, refused, summary = {}, [], []
    for name in parents_first():
        columns = SCHEMAS[name].names
        rows = t[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        broken = F.array_compact(F.array(*[F.when(bad, rule) for rule, bad in row_checks(name)]))
        lost = []
        for child, column, parent, key in FOREIGN_KEYS:
            if child == name:
                held = loaded[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_has_{column}", F.lit(True))
                rows = rows.join(held, column, "left")
                lost.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), f"orphan:{column}"))
        orphan = F.array_compact(F.array(*lost)) if lost else F.array().cast("array<string>")
        checked = materialize(rows.select(F.struct(*columns).alias("row"), "copies", broken.alias("broken"),
                                          orphan.alias("orphan")), "checked-rows")
        chosen = checked.where((F.size("broken") == 0) & (F.size("orphan") == 0)).select("row.*")
        for table, keys in KEYS:
            if table == name:
                chosen = _keep_one(chosen, keys, columns).select("row.*")
        loaded[name] = materialize(chosen, "loaded-rows")
        # What is loaded has a key without nulls that no other loaded row has.
        key = next(keys for table, keys in KEYS if table == name)
        match = loaded[name].select(F.struct(*columns).alias("chosen"), *[F.col(c).alias(f"_{c}") for c in key])
        same = reduce(lambda a, b: a & b, [F.col("row")[c] == F.col(f"_{c}") for c in key])
        found = checked.join(match, same & F.col("row").eqNullSafe(F.col("chosen")), "left")
        taken = F.when((F.size("broken") == 0) & (F.size("orphan") == 0) & F.col("chosen").isNotNull(), 1).otherwise(0)
        reason = F.when(F.size("broken") > 0, "broke_rule").when(F.size("orphan") > 0, "lost_parent").otherwise("repeated")
        rest = found.withColumns({"copies": F.col("copies") - taken, "reason": reason}).where("copies > 0").select(
            F.lit(name).alias("table_name"), "reason", F.concat("broken", "orphan").alias("rules"), "copies",
            F.to_json("row").alias("row"))
        refused.append(materialize(rest, "refused-rows"))
        counts = refused[-1].select("reason", "copies").unionByName(
            loaded[name].select(F.lit("loaded").alias("reason"), F.lit(1).cast("long").alias("copies")))
        summary.append(counts.groupBy().agg(*[
            F.coalesce(F.sum(F.when(F.col("reason") == o, F.col("copies"))), F.lit(0)).alias(o) for o in OUTCOMES])
            .select(F.lit(name).alias("table_name"), reduce(lambda a, b: a + b, map(F.col, OUTCOMES)).alias("source_rows"),
                    *OUTCOMES))
    return Loaded(loaded, reduce(DataFrame.unionByName, refused), reduce(DataFrame.unionByName, summary))

"""Data-quality operators: integrity rules checked as DataFrame aggregates.

Spark's Parquet tables enforce no keys, checks, lengths or references, so
each rule is a predicate or a join here.  The counting operators scan a table
once for all of its columns (one aggregate, then an unpivot), and every
grouping combines map-side before its shuffle, so a hot key costs no more
than a cold one.  ``row_failures`` gives the per-row form used to quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(table: str, agg_row: DataFrame, names: list[str], fields: dict[str, str],
           name_col: str = "column_name") -> DataFrame:
    """Turn one aggregate row with per-name fields into one row per name."""
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias(name_col),
                        *[F.col(f"{n}__{k}").alias(k) for k in fields]) for n in names]
    return agg_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """table_name, column_name, violations: rows whose value is null."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__violations") for c in columns])
    return _stack(table, agg, columns, {"violations": "long"})


def domain_counts(df: DataFrame, table: str, lists: dict[str, list[str]]) -> DataFrame:
    """Values outside an allowed list: count, and the distinct offending values.

    A null passes.  Bad values are counted per value before they meet in one
    row, so that row gathers only distinct values.
    """
    parts = []
    for c, values in lists.items():
        per_value = df.where(F.col(c).isNotNull() & ~F.col(c).isin(*values)).groupBy(c).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"),
                                   F.array_sort(F.collect_list(c)).alias("bad_values"))
                     .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             "violations", "bad_values"))
    return reduce(DataFrame.unionByName, parts)


def range_counts(df: DataFrame, table: str, ranges: dict[str, tuple]) -> DataFrame:
    """Values outside [lo, hi] (hi may be None): count, smallest and largest as double."""
    aggs = []
    for c, (lo, hi) in ranges.items():
        v = F.col(c)
        bad = v < F.lit(lo) if hi is None else ~v.between(lo, hi)
        bad = v.isNotNull() & bad
        aggs += [F.count_if(bad).alias(f"{c}__violations"),
                 F.min(F.when(bad, v.cast("double"))).alias(f"{c}__min_bad"),
                 F.max(F.when(bad, v.cast("double"))).alias(f"{c}__max_bad")]
    return _stack(table, df.agg(*aggs), list(ranges),
                  {"violations": "long", "min_bad": "double", "max_bad": "double"})


def order_broken(earlier: str, later: str) -> Column:
    """A strict date order ``earlier < later`` broken; a null side passes."""
    return F.col(earlier).isNotNull() & F.col(later).isNotNull() & (F.col(earlier) >= F.col(later))


def order_counts(df: DataFrame, table: str, rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """rule, table_name, violations and distinct ids of the rows breaking each rule.

    ``rules`` holds (rule name, id column, earlier date, later date).
    """
    parts = []
    for rule, id_col, earlier, later in rules:
        bad = df.where(order_broken(earlier, later))
        parts.append(bad.agg(F.count(F.lit(1)).alias("violations"),
                             F.count_distinct(id_col).alias("distinct_ids"))
                     .select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                             "violations", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_counts(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key, and keys held by more than one row.

    Rows with a null key part are left out.  The per-key count is a partial
    aggregate, so one key holding a third of the rows still spreads out.
    """
    complete = df.where(F.lit(True) if not keys else
                        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    per_key = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"),
        F.count_if(F.col("n") > 1).alias("keys_repeated"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "violations", "keys_repeated")


def orphan_counts(child: DataFrame, table: str, column: str, parent: DataFrame,
                  parent_key: str) -> DataFrame:
    """References with no parent: rows and distinct missing values.

    References are counted per value before the join, so the anti join sees
    one row per distinct value, never the raw (possibly skewed) child rows.
    """
    refs = (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = refs.join(parents, column, "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
        F.count(F.lit(1)).alias("missing_ids"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "violations", "missing_ids")


def text_length(c: str) -> Column:
    """Length in characters after removing trailing spaces only."""
    return F.char_length(F.rtrim(F.col(c)))


def length_counts(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than the declared length, and the longest length seen."""
    aggs = []
    for c, n in limits.items():
        aggs += [F.lit(n).alias(f"{c}__max_length"),
                 F.count_if(text_length(c) > F.lit(n)).alias(f"{c}__violations"),
                 F.max(text_length(c)).alias(f"{c}__longest")]
    return _stack(table, df.agg(*aggs), list(limits),
                  {"max_length": "int", "violations": "long", "longest": "int"})


def row_failures(checks: list[tuple[str, Column]]) -> Column:
    """Names of the row-level rules a row breaks, as a (possibly empty) array."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                     for name, bad in checks]))

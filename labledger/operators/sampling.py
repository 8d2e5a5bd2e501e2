"""Reproducible sampling and copy expansion, independent of partitioning.

Random values are keyed hashes of row content (``functions.random``), so the
same seed and input give the same rows on any cluster layout.  Identical rows
are indistinguishable, so they are first counted (a partial aggregate that
copes with a group of copies holding a third of the table) and then handled
as a group:

* ``sample_rows`` draws the smallest keys of each group directly as uniform
  order statistics, never generating more than ``n`` keys per group;
* ``expand_copies`` re-creates one row per copy with its copy number,
  splitting very large groups into chunks spread over many tasks.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labledger.functions.random import uniform, uniform_open
from labledger.operators.identity import assign_identity, dense_index

COPIES = "_copies"


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of stored copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A uniform sample of ``min(n, rows)`` rows without replacement.

    Every stored row is a candidate; a repeated row can be drawn up to as
    often as it occurs.  Each row gets an independent uniform key and the
    ``n`` smallest keys win.  For a group of ``m`` equal rows the sorted keys
    are generated directly: with independent uniforms V_i,
    1 - u_(k) = prod_{i<=k} V_i ** (1 / (m - i + 1)),
    so only the ``min(m, n)`` smallest are ever produced.

    Rows are drawn by 96 bits of hashes of their content, and only the drawn
    ones are fetched whole, in a second pass.
    """
    cols, key = df.columns, ["_h", "_h2"]
    if n <= 0:
        return df.limit(0)
    hashed = df.select("*", F.xxhash64(*cols).alias("_h"), F.hash(*cols).alias("_h2"))
    groups = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias(COPIES))
    k = F.explode(F.sequence(F.lit(1).cast("long"),
                             F.least(F.col(COPIES), F.lit(n).cast("long")))).alias("_k")
    cand = groups.select(*key, COPIES, k)
    term = F.log(uniform_open(seed, "sample", F.col("_h"), F.col("_k"))) / (
        F.col(COPIES) - F.col("_k") + 1).cast("double")
    # The window is keyed like the aggregate above, so it adds no shuffle, and
    # a group holds at most n candidates.
    upto = (Window.partitionBy(*key).orderBy("_k")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = cand.withColumn("_u", F.lit(1.0) - F.exp(F.sum(term).over(upto)))
    drawn = (keyed.orderBy("_u", "_h", "_h2", "_k").limit(n)
             .groupBy(*key).agg(F.count(F.lit(1)).alias("_drawn")))
    return (hashed.join(drawn, key).groupBy(*cols).agg(F.max("_drawn").alias("_drawn"))
            .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_drawn")))).select(*cols))


def expand_copies(grouped: DataFrame, index_col: str, chunk: int = 1 << 16) -> DataFrame:
    """One row per copy of each counted row, numbered 1..copies.

    Rows with more than ``chunk`` copies are first split into chunk rows and
    spread over tasks, so a hot group is expanded in parallel.
    """
    light = grouped.where(F.col(COPIES) <= chunk).withColumn(
        index_col, F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES).cast("long"))))
    heavy = (grouped.where(F.col(COPIES) > chunk)
             .withColumn("_chunk", F.explode(F.sequence(
                 F.lit(0).cast("long"), ((F.col(COPIES) - 1) / F.lit(chunk)).cast("long"))))
             .repartition("_chunk")
             .withColumn(index_col, F.explode(F.sequence(
                 F.col("_chunk") * chunk + 1,
                 F.least(F.col(COPIES).cast("long"), (F.col("_chunk") + 1) * chunk))))
             .drop("_chunk"))
    return light.unionByName(heavy).drop(COPIES)


def sample_distinct_pairs(spark: SparkSession, left: DataFrame, left_col: str,
                          right: DataFrame, right_col: str, n: int, seed: int,
                          salt: str) -> DataFrame:
    """``min(n, L*R)`` distinct (left, right) id pairs, uniform without replacement.

    Pairs are numbered 0..L*R-1 and drawn with replacement from
    ``spark.range``; the first ``n`` distinct pair numbers in draw order
    form the sample, exactly as drawing again on a repeat would.  If the
    draws hold too few distinct pairs, more are drawn.  Nothing is cross
    joined or sorted over the whole product: the pair numbers map back to
    ids by two equi-joins on dense indexes.
    """
    def indexed(df, col, name):
        idx = dense_index(df, col, name)
        return idx, idx.count()

    with ThreadPoolExecutor(max_workers=2) as pool:
        lf = pool.submit(indexed, left, left_col, "_li")
        rf = pool.submit(indexed, right, right_col, "_ri")
        (lidx, nl), (ridx, nr) = lf.result(), rf.result()
    total = nl * nr
    want = min(n, total)
    if want <= 0:
        return spark.createDataFrame([], f"{left_col} long, {right_col} long")
    if want == total:
        pairs = spark.range(total).select(F.col("id").alias("_p"))
    else:
        frac = want / total
        draws = int(math.ceil(-total * math.log1p(-frac) * 1.02)) + 64
        while True:
            drawn = spark.range(draws).select(
                F.least(F.floor(uniform(seed, salt, F.col("id")) * F.lit(float(total))).cast("long"),
                        F.lit(total - 1)).alias("_p"),
                F.col("id").alias("_draw"))
            first = drawn.groupBy("_p").agg(F.min("_draw").alias("_first"))
            if first.count() >= want:
                break
            draws *= 2
        ranked = assign_identity(first, "_rank", ["_first"], start=1)
        pairs = ranked.where(F.col("_rank") <= want).select("_p")
    pairs = pairs.select(F.expr(f"_p div {nr}").alias("_li"),
                         F.expr(f"_p % {nr}").alias("_ri"))
    return (pairs.join(lidx, "_li").join(ridx, "_ri").select(left_col, right_col))

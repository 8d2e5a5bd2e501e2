"""Distributed identity assignment: consecutive ids in a given order.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` is neither dense nor small.  Instead rows are
range-partitioned on the order, numbered within each partition, written once
(so the numbering cannot change on recomputation), and shifted by the row
counts of the partitions before them.  The offset table has one row per
partition, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.session import materialize

_PART, _POS, _TIE, _OFFSET = "_id_part", "_id_pos", "_id_tie", "_id_offset"


def assign_identity(df: DataFrame, id_col: str, order: list[str | Column],
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` by ``order``.

    Rows tied on ``order`` are numbered in an arbitrary order; a random
    tie-breaker spreads a group of tied rows (however large) over several
    range partitions instead of one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.withColumn(_TIE, F.rand(17))
                         .repartitionByRange(n, *keys, F.col(_TIE))
                         .sortWithinPartitions(*keys, F.col(_TIE))
                         .withColumn(_PART, F.spark_partition_id())
                         .withColumn(_POS, F.monotonically_increasing_id()), "identity")
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
               .select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET)))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PART, "inner")
            .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + local).cast("long"))
            .drop(_PART, _POS, _TIE, _OFFSET))


def dense_index(df: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Distinct values of ``col`` numbered 0.. in ascending order."""
    return assign_identity(df.select(col).where(F.col(col).isNotNull()).distinct(),
                           index_col, [col], start=0)

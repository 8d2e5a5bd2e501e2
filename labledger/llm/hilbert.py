"""Shards in Hilbert-curve order, so that files can be skipped on any of several columns.

Each column is quantised into ranges of about equally many rows.  The curve
visits all cells of that grid without leaps, so a run of rows along it spans a
narrow range of every column at once, and the least and greatest values that
Parquet keeps for each file and row group rule most of them out for a filter
on any of the columns.  Shards are such runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.session import materialize


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell, given by ``bits``-bit coordinates.

    The coordinates' bits are visited from the highest.  A coordinate with the
    bit set mirrors the lower bits of the first; else the two swap them.  A
    Gray code of the result, read bit by bit across coordinates, is the place.
    """
    n = len(cells)

    def turn(x: Column, step: Column) -> Column:
        bit = F.call_function("shiftright", F.lit(1 << bits - 1), F.floor(step / n).cast("int"))
        i, low = (step % n).cast("int"), bit - 1
        first, own = F.get(x, F.lit(0)), F.get(x, i)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        mirrored = own.bitwiseAND(bit) != 0
        return F.transform(x, lambda v, k: F.when(mirrored, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((k == 0) | (k == i), v.bitwiseXOR(swapped)).otherwise(v))

    turned = F.array(*[c.cast("int") for c in cells])
    if bits > 1:
        turned = F.aggregate(F.sequence(F.lit(0), F.lit(n * (bits - 1) - 1)), turned, turn)

    def read(x: Column) -> Column:
        gray, total = [F.get(x, F.lit(0))], F.lit(0)
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(F.get(x, F.lit(i))))
        for b in range(bits - 1, 0, -1):
            total = F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, total.bitwiseXOR(F.lit((1 << b) - 1))).otherwise(total)
        flipped = [g.bitwiseXOR(total) for g in gray]
        place = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in flipped:
                place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(g, b).bitwiseAND(F.lit(1)).cast("long"))
        return place

    return F.element_at(F.transform(F.array(turned), read), 1)


def _number(df: DataFrame, name: str) -> Column:
    """The column as a number in its own order; text by its first seven bytes."""
    if df.schema[name].dataType.simpleString() == "string":
        head = F.rpad(F.substring(F.hex(F.encode(F.col(name), "utf-8")), 1, 14), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def hilbert_shards(df: DataFrame, columns: list[str], shards: int, bits: int = 4,
                   ties: list[str | Column] | None = None) -> DataFrame:
    """Every row of ``df`` with ``shard`` and ``slot``, its place in the shard from 0.

    Rows are ordered along the curve through ``columns`` (two or more, text or
    numbers; nulls count as least), then by ``ties``, and cut into ``shards``
    runs whose row counts differ by one at most.  Rows equal in all of these
    follow each other in any order.  The rows are written once, in curve order,
    and the result reads those files; an empty input gives no rows.  Input
    columns named ``shard`` or ``slot`` are replaced.

    Sorting is by ranges over all tasks, and no task numbers more than its own
    range.
    """
    numbers = [F.coalesce(_number(df, c), F.lit(float("-inf"))) for c in columns]
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(x, parts, 1000).alias(f"c{i}") for i, x in enumerate(numbers)]).first()
    cells = []
    for i, x in enumerate(numbers):
        bounds = F.array(*[F.lit(v) for v in sorted(set(cuts[i] or [0.0]))])
        cells.append(F.aggregate(bounds, F.lit(0), lambda n, v: n + F.when(x > v, 1).otherwise(0)))
    placed = df.drop("shard", "slot").withColumn("_curve", curve_index(cells, bits))
    order = [F.col("_curve"), *[F.col(t) if isinstance(t, str) else t for t in ties or []]]
    files = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_row", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_row", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of the sort.
    starts = files.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("_total"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (files.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("_place", place)
            .withColumn("shard", F.expr(f"(_place * {shards}L) div _total").cast("int"))
            .withColumn("slot", F.expr(f"_place - (shard * _total + {shards - 1}L) div {shards}L"))
            .drop("_curve", "_row", "_part", "_start", "_total", "_place"))

"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random lines.  A table of the search sorts the
vectors along one line, and a window around each vector holds those that come
close on it.  Far pairs share a window now and then, near pairs share most of
them, so pairs are compared in full only when they share enough.

A window over all vectors would grow with the table.  So each table first cuts
the vectors into cells by which of a set of lines they extend furthest along,
with more such cuts for more vectors, and opens windows within cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.links import components
from labledger.session import materialize

#: Windows that a pair must share to be compared.
NEEDED = 2
#: Half a window's width, in typical distances of two vectors at the threshold.
WINDOW = 2.5


def _lines(size: int, seed: int, count: int) -> np.ndarray:
    return np.random.default_rng([size, seed]).standard_normal((size, count))


def _project(units: np.ndarray, table: int, cuts: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and place on the table's line of each unit vector."""
    size = units.shape[1]
    lines = max(size, 8)
    along = units @ _lines(size, table, cuts * lines + 1)
    cell = np.full(len(units), table, np.int64)
    for cut in range(cuts):
        own = along[:, cut * lines:(cut + 1) * lines]
        far = np.abs(own).argmax(axis=1)
        cell = cell * (2 * lines) + 2 * far + (own[np.arange(len(own)), far] > 0)
    return cell, along[:, -1]


@lru_cache
def tables_needed(size: int, cosine: float, cuts: int, recall: float) -> int:
    """Tables in which pairs exactly at the threshold share NEEDED windows with probability ``recall``.

    The chance of sharing one is measured on random pairs at that cosine.
    """
    random = np.random.default_rng(7)
    a = random.standard_normal((2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = random.standard_normal((2000, size))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    b = cosine * a + np.sqrt(1 - cosine ** 2) * b
    width, shared = window_width(cosine), 0.0
    for table in range(8):
        (cell_a, at_a), (cell_b, at_b) = _project(a, table, cuts), _project(b, table, cuts)
        shared += ((cell_a == cell_b) & (np.abs(at_a - at_b) <= width)).mean() / 8
    tables = NEEDED
    while True:
        miss = (1 - shared) ** tables + tables * shared * (1 - shared) ** (tables - 1)
        if miss <= 1 - recall or tables >= 1000:
            return tables
        tables += 1


def window_width(cosine: float) -> float:
    return WINDOW * float(np.sqrt(2 - 2 * cosine))


def _matrix(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column as matrices, one per vector length, with the rows' places."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _hash(batches: Iterator[pa.RecordBatch], cosine: float, cuts: int, recall: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _matrix(batch.column("vector")):
            largest = np.abs(vectors).max(axis=1, keepdims=True)
            units = vectors / largest
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            size = vectors.shape[1]
            ids = batch.column("node").take(pa.array(rows))
            for table in range(tables_needed(size, cosine, cuts, recall)):
                cell, at = _project(units, table, cuts)
                yield pa.record_batch([ids, pa.array(np.full(len(rows), size)), pa.array(np.full(len(rows), table)),
                                       pa.array(cell), pa.array(at)],
                                      names=["node", "size", "table", "cell", "at"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for (rows, a), (_, b) in zip(_matrix(batch.column("u")), _matrix(batch.column("v"))):
            a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
            keep[rows] = (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)) >= cosine
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component, kept`` for every row of ``vectors``.

    Rows link when their cosine, in double precision, is at least ``cosine``.
    ``recall`` is the least share found of pairs right at the threshold; closer
    pairs are missed less.  ``n_links`` counts the other rows linked directly,
    ``component`` is the smallest id that links reach, and ``kept`` marks the
    row with that id.  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, and so do vectors of different
    lengths.  Equal vectors are compared once and counted with their number,
    so copies cost nothing.  Other columns are ignored.
    """
    value = F.col("vector")
    fit = (value.isNotNull() & (F.size(value) > 0)
           & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
           & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.select("id", F.when(fit, value).alias("vector"))
    distinct = materialize(rows.where("vector is not null and id is not null").groupBy("vector")
                           .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    shape = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    count, size = shape[0], shape[1] or 1
    # So many cuts that a cell holds a few vectors, however many there are.
    cuts = max(1, round(float(np.log(max(count, 2)) / np.log(2 * max(size, 8)))))

    placed = distinct.select("node", "vector").mapInArrow(
        partial(_hash, cosine=cosine, cuts=cuts, recall=recall),
        "node long, size long, table long, cell long, at double")
    placed = materialize(placed, "projections")
    key = ["size", "table", "cell"]
    others = placed.select(*key, F.col("node").alias("b"), F.col("at").alias("at_b"))
    pairs = (placed.withColumnRenamed("node", "a").join(others, key)
             .where((F.col("a") < F.col("b")) & (F.abs(F.col("at") - F.col("at_b")) <= window_width(cosine)))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= NEEDED))
    sides = pairs.select("a", "b").join(distinct.select(F.col("node").alias("a"), F.col("vector").alias("u")), "a") \
        .join(distinct.select(F.col("node").alias("b"), F.col("vector").alias("v")), "b")
    links = materialize(sides.mapInArrow(partial(_compare, cosine=cosine), "a long, b long"), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = distinct.select(F.col("node").alias("b"), "copies")
    near = both.join(sizes, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("near"))
    groups = (distinct.join(near, "node", "left")
              .join(components(links).withColumnRenamed("id", "node"), "node", "left")
              .select("vector", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    return rows.join(groups, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component")))

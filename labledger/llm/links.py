"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.session import materialize


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """One star step: hang neighbours on the smallest id around each node.

    The large step moves a node's larger neighbours to that id, the small step
    moves the node itself and its smaller neighbours.  Both keep components as
    they are.  The smallest id is a map-side combined aggregate, and a node
    with very many neighbours is an ordinary skewed join key.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    if small:
        sides = edges.select(high.alias("node"), low.alias("other"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = sides.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    joined = sides.join(smallest, "node")
    moved = joined if small else joined.where(F.col("other") > F.col("node"))
    out = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if small:
        out = out.unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each larger end ``a`` has one edge only, so that ``b`` is the smallest id it reaches."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("larger"), F.lit(0).alias("smaller")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("larger"), F.lit(1).alias("smaller")))
    ends = ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.max("smaller").alias("smaller"))
    return ends.where("larger > 0 and larger + smaller > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id that links reach.  Alternating star steps
    turn each component into a star around that id, in a number of rounds that
    grows with the logarithm of the longest chain; links that are such stars
    already take none.  Each round is written to the shared folder.  Self-links
    and nulls are ignored; no links give no rows.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        edges = materialize(_star(_star(edges, small=False), small=True), "links")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))

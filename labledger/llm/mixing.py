"""Mixing the sources of a corpus to target weights by repeating documents.

Each source's share of the words is set by its weight, within a limit on how
often its documents may repeat.  A document is then emitted as often as the
whole part of its source's repetition rate says, plus once more with the
fraction as probability, decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, limit: float) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source``, ``source_size``).

    Targets are in proportion to ``weight`` and add up to all words, but none
    exceeds ``limit`` times its source's size: what would is reshared among
    the others, until none is above.  That fixes one level of words per
    weight, found by filling up the sources in the order in which they reach
    their limits.
    """
    filled = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * F.lit(limit))
    filled = filled.withColumn("full_at", F.col("most") / F.col("weight"))
    # One row per source: these windows see no documents.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    filled = filled.withColumn("level", level)
    # The first source that its level doesn't fill sets the level for all that follow.
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return filled.withColumn("final", final).select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, limit: float = 3.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    ``weight`` is an expression over ``source`` and ``rank`` (from 0, by code
    point, null last); without one, sources weigh 1, 2, 3 in turn.  A null
    source is a source of its own.  Sizes count words; a source without words
    has target 0, and its documents are kept once if the corpus has no words
    at all.  The same rows, weights and seed give the same copies however rows
    are partitioned; rows with equal ids are decided alike.  A column of the
    input with one of the new names is replaced.

    Sizes are summed map-side, so a source may hold any share of the rows.
    """
    sized = docs.withColumn("mix_size", word_count(F.col(text_col)))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("mix_size").alias("source_size"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = source_targets(ranked, F.col("rank") % 3 + 1 if weight is None else weight, limit)
    targets = targets.select(F.col("source").alias("_mix_source"), F.col("source_size").alias("mix_source_size"),
                             F.col("target").alias("mix_target"))
    rate = F.coalesce(F.try_divide("mix_target", "mix_source_size"), F.lit(1.0))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return (sized.drop("mix_source_size", "mix_target", "mix_copies")
            .join(targets, F.col(source_col).eqNullSafe(F.col("_mix_source")))
            .withColumn("mix_copies", copies.cast("int")).drop("_mix_source"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every row as often as ``mix_copies`` says, without the added columns."""
    return (mixed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("mix_copies"))))
            .where(F.col("_copy") < F.col("mix_copies"))
            .drop("_copy", "mix_size", "mix_source_size", "mix_target", "mix_copies"))

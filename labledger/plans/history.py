"""Each experiment's statuses in time, rebuilt from the posts that set them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.plans import writes
from labledger.plans.posts import once_per_post
from labledger.session import materialize

Tables = Mapping[str, DataFrame]

STATUS_ROUTES = ["add_experiment", "update_experiment", "approve_exp"]


def number_changes(events: DataFrame, key: str, order: str, value: str, parts: int | None = None) -> DataFrame:
    """The rows of ``events`` at which ``value`` changes, numbered from 1 within each ``key`` by ``order``.

    A null ``order`` comes first.  Rows are put in order over the whole table
    and cut into ranges, so a key with very many rows lies in several.  Each
    range numbers its own changes, and the last value and the number of changes
    of the ranges before it, one row per key and range, carry over.
    """
    n = parts or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(events.repartitionByRange(n, F.col(key), F.col(order).asc_nulls_first())
                         .withColumn("_part", F.spark_partition_id()), "ordered-events")
    position = F.coalesce(F.col(order), F.lit(-(1 << 63)))
    here = Window.partitionBy(key, "_part").orderBy(position)
    marked = ranged.withColumn("_row", F.row_number().over(here)).withColumn(
        "_changed", (F.col("_row") > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(here)))
    ends = marked.groupBy(key, "_part").agg(
        F.min_by(F.struct(value), position).alias("_first"), F.max_by(F.struct(value), position).alias("_last"),
        F.sum(F.col("_changed").cast("long")).alias("_inner"))
    between = Window.partitionBy(key).orderBy("_part")
    ends = ends.withColumn("_before", F.lag("_last").over(between)).withColumn(
        "_opens", F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_first")))
    total = F.sum(F.col("_inner") + F.col("_opens").cast("long"))
    ends = ends.select(key, "_part", "_opens", F.coalesce(
        total.over(between.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    joined = marked.join(ends, [key, "_part"]).withColumn(
        "_changed", F.when(F.col("_row") == 1, F.col("_opens")).otherwise(F.col("_changed")))
    step = F.col("_offset") + F.sum(F.col("_changed").cast("long")).over(here)
    return joined.withColumn("step", step.cast("int")).where("_changed").select(*events.columns, "step")


def experiment_status_history(t: Tables) -> DataFrame:
    """One row per experiment and change of status, with the post that made it.

    Valid posts count in ``post_id`` order, after the stored status, which no
    post is named for.  A post that repeats the status held gives no row.
    """
    added = writes.add_experiments(t)
    after = {**{name: t[name] for name in ("form_posts", "researchentity")}, "experiment": added.table}
    updates, _ = writes.experiment_update_changes(after)
    decisions, _ = writes.experiment_decision_changes(after)
    posted = added.accepted.select("experimentid", "post_id", "experimentstatus")
    for changes in (updates, decisions):
        posted = posted.union(changes.select("expid", "post_id", "status"))
    stored = t["experiment"].select("experimentid", F.lit(None).cast("long").alias("post_id"), "experimentstatus")
    senders = once_per_post(t["form_posts"].where(F.col("route").isin(*STATUS_ROUTES)).select(
        "post_id", "posted_at", "actor_role", "actor_id"))
    steps = number_changes(stored.distinct().union(posted), "experimentid", "post_id", "experimentstatus")
    return steps.join(senders, "post_id", "left").select(
        "experimentid", "step", "experimentstatus", "post_id", "posted_at", "actor_role", "actor_id")

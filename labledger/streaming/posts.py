"""Form posts applied continuously as they arrive.

Posts are read with Structured Streaming and each micro-batch is handled in
``foreachBatch``: the batch's posts not seen before are validated and
applied against the store's current tables, and the new tables, audit rows,
rejects and the ids of the posts handled are published in one manifest
entry that names the stream and micro-batch.  A restarted query resumes from
its checkpoint; a micro-batch replayed after a failure finds itself published
and adds nothing, whatever other batches the store has taken since.  A post
delivered again in a later batch, or to a new stream, is dropped because its
id is already recorded.

Ids of inserted rows continue from the current maximum in arrival order;
they equal a whole-table run when posts arrive in post_id order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labledger.plans import workflows, writes
from labledger.schemas import SCHEMAS
from labledger.session import materialize
from labledger.sources.store import Store

PROCESSED = "processed_posts"


def post_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Form posts arriving as Parquet files in ``source_dir``."""
    reader = (spark.readStream.schema(SCHEMAS["form_posts"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def unseen_posts(store: Store, batch: DataFrame) -> DataFrame:
    """The batch's posts whose ids were not handled by an earlier batch.

    A post keeps its time when it is delivered again, so only the record of the
    batch's own span of time is read, cut down to the batch's ids.
    """
    time = F.col("posted_at")
    first, last, rows = batch.agg(F.min(time), F.max(time), F.count(F.lit(1))).first()
    if not store.paths(PROCESSED) or not rows:
        return batch
    ids = batch.select("post_id").distinct()
    seen = store.read(PROCESSED).where(time.between(first, last) | time.isNull()).select("post_id").join(ids, "post_id", "left_semi").distinct()
    return batch.join(seen, "post_id", "left_anti")


def _handled_ids(posts: DataFrame, batch_id: int) -> DataFrame:
    return (posts.select("post_id", "posted_at").distinct()
            .withColumn("batch_id", F.lit(batch_id).cast("long")))


def audit_batch_handler(store: Store, username: str, addedtime) -> Callable[..., None]:
    """foreachBatch function: insert and audit extended laboratory registrations."""

    def handle(batch: DataFrame, micro_batch_id: int, stream: str = "posts") -> None:
        source = f"{stream}#{micro_batch_id}"
        if store.is_handled(source):
            return
        batch_id = store.next_batch_id()
        posts = unseen_posts(store, batch.where(F.col("route") == "add_lab_extended"))
        posts = materialize(posts, "stream-posts")
        t = store.tables().with_tables(form_posts=posts)
        result = writes.audit_inserts(t, username, addedtime)
        store.publish(batch_id, {
            "laboratory_with_array": ("append", result.accepted.select(
                *SCHEMAS["laboratory_with_array"].names)),
            "laboratory_audit": ("append", result.accepted.select(
                *SCHEMAS["laboratory_audit"].names)),
            "rejected_posts": ("append", result.rejected.withColumn(
                "batch_id", F.lit(batch_id).cast("long"))),
            PROCESSED: ("append", _handled_ids(posts, batch_id)),
        }, source)

    return handle


def form_post_batch_handler(store: Store, username: str,
                            addedtime) -> Callable[..., None]:
    """foreachBatch function: the whole write job over one batch of posts."""

    def handle(batch: DataFrame, micro_batch_id: int, stream: str = "posts") -> None:
        source = f"{stream}#{micro_batch_id}"
        if store.is_handled(source):
            return
        batch_id = store.next_batch_id()
        posts = materialize(unseen_posts(store, batch), "stream-posts")
        t = store.tables().with_tables(form_posts=posts)
        applied = workflows.apply_posts(t, username, addedtime)
        workflows.publish_posts(store, applied, batch_id,
                                extra={PROCESSED: ("append", _handled_ids(posts, batch_id))},
                                source=source)

    return handle


def run_post_stream(spark: SparkSession, source_dir: str, store: Store, checkpoint: str,
                    handler: Callable[..., None], file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once caught up."""
    writer = (post_stream(spark, source_dir, file_glob, max_files_per_trigger)
              .writeStream.foreachBatch(lambda batch, number: handler(batch, number, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

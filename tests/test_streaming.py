"""Streaming jobs equal their batch forms, survive restarts and ignore replays."""

import collections
import os
import tempfile
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from labledger.plans import queues, workflows, writes
from labledger.schemas import SCHEMAS
from labledger.session import new_run_dir
from labledger.sources.store import open_store
from labledger.sources.tables import load_tables
from labledger.streaming import incident_queue, posts as post_streams
from tests.compare import norm
from tests.conftest import sf_dir

ROOT = sf_dir("sf0.01")
USER, DAY = "compliance_app", "2026-07-01"
STORE_TABLES = ["administrator", "facilitator", "inspector", "bioagent", "researchentity",
                "laboratory", "laboratory_with_array", "experiment", "experiment_bioagent",
                "laboratoryinspection", "incident", "form_posts"]


def bag(df, cols):
    return collections.Counter(norm(r) for r in df.select(*cols).collect())


def split_files(table, key, parts, folder, redeliver=50):
    """Write ``table`` as ``parts`` files in ascending ``key`` order.

    The last file also repeats the first ``redeliver`` rows of the first
    file, as a client retry would.
    """
    data = pq.read_table(os.path.join(ROOT, f"{table}.parquet"))
    data = data.sort_by(key)
    bounds = [round(i * data.num_rows / parts) for i in range(parts + 1)]
    chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        if i == parts - 1:
            chunk = pc.take(chunks[0], list(range(min(redeliver, chunks[0].num_rows))))
            chunk = pa.concat_tables([chunks[-1], chunk])
        path = os.path.join(folder, f"{table}-{i}.parquet")
        paths.append((path, chunk))
    return paths


def write_files(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="stream-input-")


def test_audit_stream_equals_batch_and_resumes(spark, folder):
    files = split_files("form_posts", "post_id", 3, folder)
    store = open_store(spark, new_run_dir(spark, "audit-store"), ROOT, STORE_TABLES)
    checkpoint = new_run_dir(spark, "audit-cp")
    handler = post_streams.audit_batch_handler(store, USER, DAY)
    write_files(files[:2])
    post_streams.run_post_stream(spark, folder, store, checkpoint, handler,
                                 max_files_per_trigger=1).awaitTermination()
    write_files(files[2:])
    post_streams.run_post_stream(spark, folder, store, checkpoint, handler,
                                 max_files_per_trigger=1).awaitTermination()
    cols = SCHEMAS["laboratory_audit"].names
    expected = writes.audit_inserts(load_tables(spark, ROOT), USER, DAY).accepted
    assert bag(store.read("laboratory_audit"), cols) == bag(expected, cols)
    assert store.read("laboratory_with_array").count() == (
        load_tables(spark, ROOT)["laboratory_with_array"].count() + expected.count())
    before = store.read("laboratory_audit").count()
    handler(spark.read.parquet(files[0][0]), 0)
    assert store.read("laboratory_audit").count() == before


def test_incident_queue_stream_equals_batch_and_resumes(spark, folder):
    files = split_files("incident", "incidentid", 3, folder)
    t = load_tables(spark, ROOT)
    sink, checkpoint = new_run_dir(spark, "queue-sink"), new_run_dir(spark, "queue-cp")
    write_files(files[:1])
    incident_queue.run_open_incident_queue(spark, folder, t, sink, checkpoint,
                                           max_files_per_trigger=1).awaitTermination()
    write_files(files[1:])
    incident_queue.run_open_incident_queue(spark, folder, t, sink, checkpoint,
                                           max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink)
    expected = queues.open_incident_queue_keyed(t)
    assert bag(got, expected.columns) == bag(expected, expected.columns)


def test_incidents_without_a_date_are_queued_once(spark, folder):
    t = load_tables(spark, ROOT)
    sink, checkpoint = new_run_dir(spark, "queue-sink"), new_run_dir(spark, "queue-cp")
    data = pq.read_table(os.path.join(ROOT, "incident.parquet"))
    at = data.schema.get_field_index("incidentreporteddate")
    data = data.set_column(at, data.schema.field(at), pa.nulls(data.num_rows, data.schema.field(at).type))
    for name in ("a", "b"):
        write_files([(os.path.join(folder, f"{name}.parquet"), data)])
        incident_queue.run_open_incident_queue(spark, folder, t, sink, checkpoint).awaitTermination()
    expected = queues.open_incident_queue_keyed(t).select("incidentid")
    assert bag(spark.read.parquet(sink), ["incidentid"]) == bag(expected, ["incidentid"])


def test_posts_without_a_time_are_seen_again(spark):
    posts = spark.createDataFrame([(1, None), (2, None)], "post_id long, posted_at timestamp")
    store = SimpleNamespace(paths=lambda name: ["handled"], read=lambda name: posts.where("post_id = 1"))
    assert [r.post_id for r in post_streams.unseen_posts(store, posts).collect()] == [2]


def test_form_post_stream_equals_whole_batch(spark, folder):
    files = split_files("form_posts", "post_id", 3, folder)
    write_files(files)
    store = open_store(spark, new_run_dir(spark, "post-store"), ROOT, STORE_TABLES)
    handler = post_streams.form_post_batch_handler(store, USER, DAY)
    post_streams.run_post_stream(spark, folder, store, new_run_dir(spark, "post-cp"), handler,
                                 max_files_per_trigger=1).awaitTermination()
    whole = workflows.apply_posts(load_tables(spark, ROOT), USER, DAY)
    for name, df in whole.tables.items():
        cols = SCHEMAS[name].names
        assert bag(store.read(name), cols) == bag(df, cols), name
    cols = SCHEMAS["laboratory_audit"].names
    assert bag(store.read("laboratory_audit"), cols) == bag(whole.audit, cols)
    rejected = store.read("rejected_posts").select("post_id", "rule")
    assert bag(rejected, ["post_id", "rule"]) == bag(whole.rejected, ["post_id", "rule"])

"""Published post batches rewrite only the tables their routes changed."""

from pyspark.sql import functions as F

from labledger.plans import workflows
from labledger.session import new_run_dir
from labledger.sources.store import open_store
from labledger.sources.tables import load_tables
from tests.conftest import sf_dir

NAMES = ["administrator", "facilitator", "inspector", "bioagent", "researchentity",
         "laboratory", "laboratory_with_array", "experiment", "experiment_bioagent",
         "laboratoryinspection", "incident", "form_posts"]


def test_insert_only_batch_appends_and_untouched_tables_stay(spark):
    root = sf_dir("sf0.001")
    t = load_tables(spark, root)
    only_adds = t["form_posts"].where(F.col("route").isin("add_inspection", "add_lab"))
    store = open_store(spark, new_run_dir(spark, "publish-test"), root, NAMES, fresh=True)
    batch = workflows.apply_posts(t.with_tables(form_posts=only_adds), "u", "2026-07-01")
    workflows.publish_posts(store, batch, 1)
    kinds = {n: k for b, n, k, _ in store.manifest() if b == 1}
    assert kinds["laboratoryinspection"] == "append" and kinds["laboratory"] == "append"
    assert "experiment" not in kinds and "incident" not in kinds
    for name in ["laboratoryinspection", "laboratory", "experiment", "incident"]:
        assert store.read(name).count() == batch.tables[name].count(), name


def test_update_batches_write_deltas_and_compact(spark):
    import collections

    from labledger.schemas import SCHEMAS
    from tests.compare import norm

    root = sf_dir("sf0.001")
    t = load_tables(spark, root)
    posts = t["form_posts"]
    ids = sorted({r.post_id for r in posts.select("post_id").collect()})
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    store = open_store(spark, new_run_dir(spark, "delta-test"), root, NAMES, fresh=True)
    for i in range(3):
        part = posts.where((F.col("post_id") >= cuts[i]) & (F.col("post_id") < cuts[i + 1]))
        batch = workflows.apply_posts(store.tables().with_tables(form_posts=part), "u", "2026-07-01")
        workflows.publish_posts(store, batch, i + 1, max_deltas=1)
    kinds = [k for b, n, k, _ in store.manifest() if n == "experiment" and b > 0]
    assert kinds[0].startswith("upsert:") and kinds[1] == "snapshot" and kinds[2].startswith("upsert:")
    whole = workflows.apply_posts(t, "u", "2026-07-01")
    for name, df in whole.tables.items():
        cols = SCHEMAS[name].names
        got = collections.Counter(norm(r) for r in store.read(name).select(*cols).collect())
        want = collections.Counter(norm(r) for r in df.select(*cols).collect())
        assert got == want, name

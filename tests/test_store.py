"""The versioned store: entry order, idempotent batches, state visible to a new reader."""

import pytest

from labledger.session import new_run_dir
from labledger.sources.store import Store

SCHEMA = "k long, v string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_append_upsert_order_and_replay(spark):
    root = new_run_dir(spark, "store-test")
    store = Store(spark, root, fresh=True)
    df = lambda data: spark.createDataFrame(data, SCHEMA)
    store.publish(0, {"t": ("snapshot", df([(1, "a"), (2, "b"), (2, "b2")]))})
    store.publish(1, {"t": ("append", df([(3, "c")]))})
    store.publish(2, {"t": ("upsert:k", df([(2, "B"), (4, "d")]))})
    assert rows(store.read("t")) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    # A used batch id is refused and changes nothing.
    with pytest.raises(ValueError):
        store.publish(2, {"t": ("upsert:k", df([(1, "zzz")]))})
    assert rows(store.read("t")) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    store.publish(3, {"t": ("append", df([(5, "e")]))}, source="stream#0")
    # The same source again is a replay, whatever batch id it comes with.
    store.publish(9, {"t": ("append", df([(5, "e")]))}, source="stream#0")
    store.publish(4, {"t": ("upsert:k", df([(5, "E")]))})
    assert store.deltas_since_snapshot("t") == 2
    store.compact("t", 5)
    assert store.deltas_since_snapshot("t") == 0
    # A new reader (as after a restart) sees the same published state.
    again = Store(spark, root)
    assert again.is_published(4) and not again.is_published(6)
    assert rows(again.read("t")) == [(1, "a"), (2, "B"), (3, "c"), (4, "d"), (5, "E")]

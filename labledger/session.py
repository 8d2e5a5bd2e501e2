"""Spark session defaults and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job here is written for: ANSI semantics, UTC dates,
# adaptive execution (runtime broadcast choice, partition coalescing and
# skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(app_name: str = "labledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with ``DEFAULT_CONF`` applied under ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir`` and must be set.  Only a
    local-mode session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="labledger-")
        _LOCAL_ROOTS[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A not-yet-existing path under the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "materialized"):
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts the lineage in one job (a checkpoint computes the plan twice
    unless it is cached first), and the written table survives the loss of
    any executor, which cached or locally checkpointed blocks do not.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

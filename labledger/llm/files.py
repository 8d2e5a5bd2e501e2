"""Opening shared files inside tasks, by URI, on any file system Arrow knows."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def create_file(folder: str, suffix: str):
    """Open a new file with a unique name in ``folder``; returns its URI and stream.

    A task that is retried or run twice writes another file.  Only files named
    in the rows that Spark commits count, so leftovers are never read.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """Open a file for random access."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def reading_tasks(spark: SparkSession, size: int | None) -> int:
    """How many tasks should share reading ``size`` bytes: Spark's own readers would use as many."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", setting).groups()
    return max(1, -(-(size or 0) // (int(number) << 10 * " kmgtp".index(unit or " "))))

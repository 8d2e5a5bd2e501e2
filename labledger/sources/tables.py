"""Reading the compliance tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from labledger.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A table's path for streaming reads.

    A stream takes a folder of files or a pattern, but no single file; this
    pattern matches the table alone, whichever of the two it is.
    """
    return table_path(root, name)[:-1] + "[t]"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Selecting ``columns`` here or later makes no difference to the scan:
    Catalyst prunes the Parquet read to the columns the plan uses.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables(Mapping[str, DataFrame]):
    """The named tables of one store, loaded lazily and overridable.

    ``with_tables`` returns a copy where some names point at other
    DataFrames, so a query can run over the state after a change batch.
    """

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def _names(self) -> list[str]:
        if self.root is None:
            return list(self._frames)
        return list(dict.fromkeys([*SCHEMAS, *self._frames]))

    def __iter__(self) -> Iterator[str]:
        return iter(self._names())

    def __len__(self) -> int:
        return len(self._names())

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)

"""Copying compliance tables between the lake and a relational database.

The database is read in parallel: ``numPartitions`` range queries over a
numeric column between its minimum and maximum, so each executor pulls one
slice.  Writes go through ``numPartitions`` concurrent connections in
batches.  The JDBC driver of the database must be on the cluster's class
path; none is bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.schemas import SCHEMAS
from labledger.sources.tables import scan_table


def read_options(url: str, table: str, column: str, lower: int, upper: int,
                 num_partitions: int, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options for a parallel JDBC read of ``table`` split on ``column``."""
    opts = {"url": url, "dbtable": table, "partitionColumn": column,
            "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(num_partitions), "fetchsize": "10000"}
    opts.update(properties or {})
    return opts


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").options(url=url, dbtable=query, **(properties or {}))
           .load().first())
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table in parallel, cast to its declared schema where known."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    df = (spark.read.format("jdbc")
          .options(**read_options(url, table, column, lo, hi + 1, num_partitions, properties))
          .load())
    df = df.toDF(*[c.lower() for c in df.columns])
    if table.lower() in SCHEMAS:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[table.lower()].fields])
    return df


def copy_to_lake(spark: SparkSession, url: str, tables: dict[str, str], dest_root: str,
                 num_partitions: int, properties: dict[str, str] | None = None) -> None:
    """Copy each table (name -> numeric split column) into ``dest_root`` as Parquet."""
    for table, column in tables.items():
        (read_table(spark, url, table, column, num_partitions, properties)
         .write.mode("errorifexists").parquet(f"{dest_root.rstrip('/')}/{table}.parquet"))


def copy_to_database(spark: SparkSession, source_root: str, url: str, tables: list[str],
                     num_partitions: int, mode: str = "append",
                     properties: dict[str, str] | None = None) -> None:
    """Write lake tables into the database over ``num_partitions`` connections."""
    for table in tables:
        df = scan_table(spark, source_root, table)
        (df.repartition(num_partitions).write.format("jdbc").mode(mode)
         .options(url=url, dbtable=table, batchsize="5000",
                  numPartitions=str(num_partitions), **(properties or {}))
         .save())

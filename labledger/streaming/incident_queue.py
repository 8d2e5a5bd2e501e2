"""The open-incident queue kept current as incident rows arrive.

Incident rows stream in as Parquet files; laboratories and owners are
static.  Each micro-batch keeps its open or unstatused rows once per incident
id, drops those the queue already holds, joins the owners and appends the
rest.  Rows sharing an id are copies with the same report date, so only the
queue's rows of the batch's dates are looked at and no state is kept.  The
checkpoint makes a restarted query continue where it stopped; a micro-batch
that runs twice finds its own rows in the queue and adds none.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labledger.plans.queues import INCIDENT_QUEUE_COLUMNS, is_open, labs_with_owner
from labledger.schemas import SCHEMAS


def incident_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["incident"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def open_incident_queue_updates(incidents: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    """Queue rows of some incident rows, once per incident (owners from ``t``)."""
    owners = labs_with_owner(t["laboratory"].select("laboratoryid", "managingentityid"), t)
    fresh = incidents.where(is_open()).dropDuplicates(["incidentid"])
    return (fresh.join(owners.select("laboratoryid", "entityname"), "laboratoryid", "inner")
            .select("incidentid", *INCIDENT_QUEUE_COLUMNS))


def run_open_incident_queue(spark: SparkSession, source_dir: str, t: Mapping[str, DataFrame],
                            sink: str, checkpoint: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    stream = incident_stream(spark, source_dir, file_glob, max_files_per_trigger)
    empty = open_incident_queue_updates(spark.createDataFrame([], SCHEMAS["incident"]), t)
    # An empty first file, so that the queue can be read before it has rows.
    empty.write.mode("append").parquet(sink)

    def add(batch: DataFrame, _: int) -> None:
        date = F.col("incidentreporteddate")
        first, last, rows = batch.agg(F.min(date), F.max(date), F.count(F.lit(1))).first()
        if not rows:
            return
        queued = (spark.read.schema(empty.schema).parquet(sink)
                  .where(date.between(first, last) | date.isNull()).select("incidentid"))
        fresh = open_incident_queue_updates(batch, t).join(queued, "incidentid", "left_anti")
        fresh.write.mode("append").parquet(sink)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

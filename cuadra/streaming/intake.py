"""Accepted new incidents per day and severity, kept current as the change
feed streams in.

A create is accepted when its id is not stored and it is the lowest
change_id create of that id. Spark's streaming state keeps each new id's earliest
create; every micro-batch publishes only the ids whose earliest create it has seen or
replaced, and readers take the earliest per id. Late rows land on their own day, and a
replayed batch publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.streaming.versions import all_versions, write_version

FIRST = "first_creates"
FIRST_SCHEMA = "doc_id string, change_id bigint, dia date, severidad string"


def first_creates(changes: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The earliest create of every incident that is not stored."""
    creates = changes.filter((F.col("register") == "incidencias") & (F.col("action") == "CREATE") & F.col("doc_id").isNotNull())
    created = F.struct("change_id", F.to_date("received_at").alias("dia"),
                       F.get_json_object("payload", "$.severidad").alias("severidad"))
    return (creates.join(stored_ids, "doc_id", "left_anti").groupBy("doc_id")
            .agg(F.min_by(created, "change_id").alias("_c")).select("doc_id", "_c.*"))


def start_incident_intake_stream(spark: SparkSession, source_path: str, stored_ids: DataFrame,
                                 out_root: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(TABLE_SCHEMAS["register_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    firsts = first_creates(reader.parquet(source_path), stored_ids.select("doc_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_root, FIRST, batch_id)

    return (firsts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_intake_counts(spark: SparkSession, out_root: str) -> DataFrame:
    published = all_versions(spark, out_root, FIRST, FIRST_SCHEMA)
    firsts = published.groupBy("doc_id").agg(F.min_by(F.struct("dia", "severidad"), "change_id").alias("_c"))
    return firsts.groupBy("_c.dia", "_c.severidad").agg(F.count(F.lit(1)).alias("altas"))

"""Running landed-row counts per period and table while rows stream in.

No watermark: late rows (after the period's reconciliation cut-off) are
counted into their period, never dropped. The state is one row per
(esquema, tabla), so it stays small however many rows arrive; the complete
result of each micro-batch is written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.functions.dates import reconciliation_cutoff
from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.streaming.versions import latest, write_version

RESULT = "landing_counts"


def landing_counts(rows: DataFrame) -> DataFrame:
    """Counts per (esquema, tabla): all rows, late rows, last arrival."""
    late = F.col("loaded_at") > reconciliation_cutoff("esquema")
    return rows.groupBy("esquema", "tabla").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"))


def start_landing_count_stream(spark: SparkSession, source_path: str, out_root: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(TABLE_SCHEMAS["landed_rows"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = landing_counts(reader.parquet(source_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_root, RESULT, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landing_counts(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "esquema string, tabla string, row_count bigint, late_rows bigint, last_loaded_at timestamp_ntz"
    df = latest(spark, out_root, RESULT, schema)
    return df if df is not None else spark.createDataFrame([], schema)

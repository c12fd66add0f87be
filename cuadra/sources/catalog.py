"""Which tables exist in each period schema, and how many rows landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.sinks import folder_names

KEY = ["esquema", "tabla"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_counts(landed_rows: DataFrame) -> DataFrame:
    """Rows per (esquema, tabla), repeats counted. A partial (map-side)
    count runs before the shuffle, so a hot table costs one row per task."""
    return landed_rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"))


def period_table_scan(landed_tables: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """A table exists if the catalog lists it or some row landed in it."""
    listed = landed_tables.select(*KEY).distinct().withColumn("in_catalog", F.lit(True))
    with_rows = landed_counts(landed_rows)
    return (listed.join(with_rows, KEY, "full")
            .select(*KEY,
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.col("row_count").isNotNull().alias("has_rows")))


def table_row_counts(landed_tables: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Exact rows per existing (esquema, tabla); 0 for an existing empty table."""
    listed = landed_tables.select(*KEY).distinct()
    with_rows = landed_counts(landed_rows)
    return (listed.join(with_rows, KEY, "full")
            .select(*KEY, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def separate_table_counts(spark: SparkSession, folder: str, esquema: str) -> DataFrame:
    """Rows of each table of a period that is stored on its own, as Parquet files in
    ``<folder>/<esquema>/<tabla>/``, whatever its columns; 0 for an empty one.

    One job counts all tables. It reads no column, so Parquet answers from the row
    counts in the files' footers. Names are compared exactly."""
    root = f"{folder.rstrip('/')}/{esquema}"
    names = folder_names(spark, root)  # one per table of the period
    tables = spark.createDataFrame([(esquema, n) for n in names], "esquema string, tabla string")
    if not names:
        return tables.withColumn("row_count", F.lit(0).cast("long"))
    path = F.split(F.col("_metadata.file_path"), "/")
    # File paths come encoded; a plus sign in them is one, not a space.
    tabla = F.url_decode(F.replace(F.element_at(path, -2), F.lit("+"), F.lit("%2B")))
    # Spark would list each table's folder in a task of its own, which takes longer than counting.
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        rows = spark.read.schema("row_id long").option("recursiveFileLookup", "true").parquet(root)
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    counts = rows.select(tabla.alias("tabla")).groupBy("tabla").agg(F.count(F.lit(1)).alias("row_count"))
    return tables.join(counts, "tabla", "left").select(*KEY, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))

"""The published control table: every write is a version, and readers take the newest.

A version is a folder of whole periods (``version=N-<id>/esquema=.../``) that counts
once Spark has put its success marker there. So a period changes in one step: until
the marker stands, readers see the old rows, afterwards the new ones, and a write that
was stopped leaves nothing to read. Nothing is overwritten, so a job can merge into the
table that it reads. Folders ``esquema=...`` directly below the table, as partitioned
writes leave them, are its oldest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.schemas import CONTROL_MODEL


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.globStatus(path) or []]


def newest_periods(spark: SparkSession, target: str) -> list[str]:
    """The folder that holds each published period now."""
    target = target.rstrip("/")
    finished = {p.rsplit("/", 1)[0] for p in _matching(spark, f"{target}/version=*/_SUCCESS")}
    found = {p.rsplit("/", 1)[1]: p for p in _matching(spark, f"{target}/esquema=*")}
    for path in sorted(_matching(spark, f"{target}/version=*/esquema=*")):  # later versions take the place of earlier ones
        version, period = path.rsplit("/", 1)
        if version in finished:
            found[period] = path
    return sorted(found.values())


def read_control_table(spark: SparkSession, target: str) -> DataFrame:
    """The control table at ``target`` as it is now; empty if nothing was published."""
    paths = newest_periods(spark, target)
    table = spark.createDataFrame([], CONTROL_MODEL)
    for versioned in (True, False):  # Spark reads folders of one layout at a time
        alike = [p for p in paths if ("/version=" in p) == versioned]
        if alike:
            rows = spark.read.schema(CONTROL_MODEL).option("basePath", target).parquet(*alike)
            table = table.unionByName(rows.select(*CONTROL_MODEL.fieldNames()))
    return table


def publish_periods(rows: DataFrame, target: str) -> None:
    """Publish ``rows`` (whole periods) at ``target`` as its newest version. Periods
    without rows stay as they are."""
    spark, target = rows.sparkSession, target.rstrip("/")
    numbers = [int(p.rsplit("version=", 1)[1].split("-")[0]) for p in _matching(spark, f"{target}/version=*")]
    version = f"version={max(numbers, default=0) + 1:010d}-{uuid.uuid4().hex}"
    (rows.select(*CONTROL_MODEL.fieldNames()).repartition("esquema")
     .write.partitionBy("esquema").parquet(f"{target}/{version}"))

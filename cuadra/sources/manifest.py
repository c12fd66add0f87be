"""Manifest scan: the raw lines of the monthly control-total CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.ranking import global_position

# The period is the six digits right after ``cifras_`` in the file name.
FILE_PERIOD_PATTERN = r"cifras_(\d{6})"


def file_period(file_name: str = "file_name"):
    return F.nullif(F.regexp_extract(F.col(file_name), FILE_PERIOD_PATTERN, 1), F.lit(""))


def manifest_scan(lines: DataFrame) -> DataFrame:
    """Lines after each file's first (its header, whatever it says), with the
    period taken from the file name; everything else copied unchanged."""
    return (lines.filter(F.col("line_no") != 1)
            .select("line_id", file_period().alias("periodo"), "file_name", "line_no", "line"))


def read_manifest_files(spark, paths: list[str]) -> DataFrame:
    """Read manifest CSV files from storage into the ``manifest_lines`` shape.

    Each file is read as plain lines (no CSV interpretation yet: the lenient
    parse happens in ``manifest_parse``), keeping the file name and the
    1-based line number; the line id orders files by name, then lines.
    """
    raw = (spark.read.text(paths)
           .select(F.col("value").alias("line"),
                   F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                   F.monotonically_increasing_id().alias("_seq")))
    numbered = raw.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("file_name").orderBy("_seq")).cast("int"))
    ranked = global_position(numbered, [F.col("file_name"), F.col("line_no")], "line_id")
    return ranked.select(F.col("line_id").cast("long"), "file_name", "line_no", "line", "received_at")

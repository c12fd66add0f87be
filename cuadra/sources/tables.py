"""Read the stored tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table from the folder ``base`` (``<base>/<name>.parquet``).

    The read is lazy: Catalyst prunes the columns and pushes the filters of
    whatever query consumes it down into the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).landed_rows`` and so on."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

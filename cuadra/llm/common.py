"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cuadra.session import new_run_dir

PART_BYTES = 4_000_000  # text that a task takes apart at a time


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    What follows reads the written files, so a lost executor costs no more
    than its own tasks and nothing upstream is computed twice.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, local or an object store, and the folder's path in it."""
    return fs.FileSystem.from_uri(path)


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``PART_BYTES`` of its ``text``, so that what is
    derived from every word or text at once stays small. A longer text is a slice
    of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    first = held = 0
    for i, size in enumerate(sizes):
        if i > first and held + size > PART_BYTES:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield batch.slice(first)
    pa.default_memory_pool().release_unused()

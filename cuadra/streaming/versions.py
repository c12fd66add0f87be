"""Results published from ``foreachBatch``, one version a batch.

What a stream has to remember lies in Spark's own state; this is only where results
go. Each micro-batch writes ``<root>/<name>/batch=<id>``. A batch replayed after a
restart (same id, same input) finds its version finished or writes it again, so
results are published exactly once, and nothing written is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.sinks import committed_attempt, folder_names, write_once


def _batch_ids(spark: SparkSession, root: str, name: str) -> list[int]:
    return sorted(int(n.removeprefix("batch=")) for n in folder_names(spark, f"{root}/{name}") if n.startswith("batch="))


def all_versions(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The rows that all finished batches published as ``name``."""
    found = [committed_attempt(spark, f"{root}/{name}/batch={i}") for i in _batch_ids(spark, root, name)]
    found = [path for path in found if path]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def latest(spark: SparkSession, root: str, name: str, schema, before: int | None = None) -> DataFrame | None:
    """Newest finished version of ``name`` (below ``before`` if given)."""
    ids = (i for i in reversed(_batch_ids(spark, root, name)) if before is None or i < before)
    path = next(filter(None, (committed_attempt(spark, f"{root}/{name}/batch={i}") for i in ids)), None)
    return spark.read.schema(schema).parquet(path) if path else None


def write_version(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write this batch's version unless an earlier attempt of the same batch
    already finished it (a replay computes the same rows from the same
    input), and read it back."""
    path = write_once(df, f"{root}/{name}/batch={batch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_glob(base: str, name: str) -> str:
    """A file-stream source path for one stored table file."""
    return f"{base.rstrip('/')}/{name}.parquet*"

"""Publishing results: versioned snapshots and RFC 4180 CSV exports.

Nothing is overwritten: every finished write has a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cuadra.session import new_run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The folder of the write to ``folder`` that counts, if one was finished.
    If two were, it is the first by name, for every reader."""
    return next((f"{folder}/{n}" for n in folder_names(spark, folder) if path_exists(spark, f"{folder}/{n}/_SUCCESS")), None)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back, so that
    several results share the work and their plans start from a short scan."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` below ``folder`` unless an earlier attempt finished, and
    return where the finished one lies. Every attempt has a folder of its own, so
    files left by an interrupted one are never read."""
    done = committed_attempt(df.sparkSession, folder)
    if done is None:
        df.write.parquet(f"{folder}/attempt-{uuid.uuid4().hex}")
        done = committed_attempt(df.sparkSession, folder)
    return done


def write_result(df: DataFrame, folder: str) -> DataFrame:
    """``write_once`` and read back what counts."""
    return df.sparkSession.read.schema(df.schema).parquet(write_once(df, folder))


def publish_snapshot(df: DataFrame, target: str, version: str) -> str:
    """Write ``df`` as version ``version`` of the snapshot at ``target``.

    A rerun of a finished version is a no-op, so a retried job publishes the
    same snapshot once, and nothing already written is ever deleted. Returns
    the folder to read.
    """
    return write_once(df, f"{target.rstrip('/')}/version={version}")


def read_snapshot(spark: SparkSession, target: str, version: str, schema=None) -> DataFrame:
    path = committed_attempt(spark, f"{target.rstrip('/')}/version={version}")
    if path is None:
        raise FileNotFoundError(f"{target} has no finished version {version}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# CSV options for RFC 4180 output: quotes doubled inside quoted fields,
# values that hold commas, quotes or newlines quoted, white space kept,
# UTF-8 without a byte-order mark, empty strings written as empty.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as CSV part files with a header in column order into a
    new folder ``path`` (an existing folder is refused, never replaced)."""
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by ``write_csv`` (multi-line quoted values)."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path))

"""Exact positions over a whole table without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned by the sort key (Spark samples
the key, so a hot group is split across tasks), each row takes its index
within its partition, and a tiny table of per-partition row counts (one row
per partition, a proven bound) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.session import new_run_dir


def global_position(df: DataFrame, order: list[Column], name: str = "posicion") -> DataFrame:
    """Add a 1-based position by ``order`` (which should be a unique key)."""
    spark = df.sparkSession
    path = new_run_dir(spark, "positions")
    # The sorted rows with their partition and in-partition index are
    # written once to the shared folder: both the offsets and the final
    # positions read the same files, so the ids cannot drift between two
    # evaluations, and the lineage ends there.
    (df.orderBy(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(path))
    indexed = spark.read.parquet(path)
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + within + 1)
            .drop("_pid", "_mid", "_off"))


def position_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                           name: str = "posicion", size_name: str | None = None) -> DataFrame:
    """1-based position inside each group of ``keys`` by ``order``.

    Skew-safe: the global sort splits a hot group across tasks, and the
    group's first global position comes from a partial aggregation.
    """
    ranked = global_position(df, [F.col(k).asc() for k in keys] + order, "_g")
    aggs = [F.min("_g").alias("_first")]
    if size_name:
        aggs.append(F.count(F.lit(1)).alias(size_name))
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    firsts = ranked.groupBy(*keys).agg(*aggs).select(*renamed, *[a for a in ["_first", size_name] if a])
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = ranked.join(firsts, cond).drop(*[f"_key{i}" for i in range(len(keys))])
    return joined.withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")

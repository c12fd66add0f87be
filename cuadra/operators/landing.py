"""Analyses of the landed rows themselves: repeated loads, late arrivals,
volume trends, distinct policies, premium quantiles and hot policies.

The landed rows are the one table that grows with the data (one row per
source row), so every job here aggregates them first with map-side partial
aggregation and only then joins or windows the small per-table results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import period_of_schema, reconciliation_cutoff, shift_period


def duplicate_load_detection(landed_rows: DataFrame) -> DataFrame:
    """Tables holding repeated rows.

    Rows of a table with one ``row_id`` are copies of each other, so counting
    ids is enough: the wide columns, the raw source line above all, are neither
    read nor shuffled, and copies are counted before the shuffle.
    """
    per_id = landed_rows.groupBy("esquema", "tabla", "row_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_table = per_id.groupBy("esquema", "tabla").agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"))
    return (per_table.withColumn("extra_rows", F.col("total_rows") - F.col("distinct_rows"))
            .filter(F.col("extra_rows") > 0)
            .select("esquema", "tabla", "total_rows", "distinct_rows", "extra_rows", "repeated_ids"))


def late_arrivals(landed_rows: DataFrame) -> DataFrame:
    """Rows loaded after 08:00 on the 1st of the month after their period."""
    late = F.col("loaded_at") > reconciliation_cutoff("esquema")
    per_table = landed_rows.groupBy("esquema", "tabla").agg(
        F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("total_rows"),
        F.min(F.when(late, F.col("loaded_at"))).alias("first_late"),
        F.max(F.when(late, F.col("loaded_at"))).alias("last_late"))
    return per_table.filter(F.col("late_rows") > 0).select(
        "esquema", "tabla", "late_rows", "total_rows", "first_late", "last_late")


def period_over_period_volume(row_counts: DataFrame) -> DataFrame:
    """Each existing table's count against the same table one calendar month
    before (no gap filling: a missing month gives nulls)."""
    cur = row_counts.select(period_of_schema("esquema").alias("periodo"), "tabla", "row_count")
    prev = cur.select(shift_period("periodo", 1).alias("periodo"), "tabla",
                      F.col("row_count").alias("prev_count"))
    joined = cur.join(prev, ["periodo", "tabla"], "left")
    return joined.select(
        "periodo", "tabla", "row_count", "prev_count",
        (F.col("row_count") - F.col("prev_count")).alias("change"),
        F.when(F.col("prev_count") != 0,
               F.col("row_count").cast("double") / F.col("prev_count")).alias("ratio"))


# Relative standard deviation asked of the HyperLogLog++ sketch (well inside
# a 5% error bound at large counts; small counts are counted almost exactly).
DISTINCT_POLICIES_RSD = 0.01


def approx_distinct_policies(landed_rows: DataFrame, rsd: float = DISTINCT_POLICIES_RSD) -> DataFrame:
    """Estimated distinct non-null policies per table, from mergeable sketches
    (one fixed-size sketch per table and task), never above the row count."""
    per_table = landed_rows.groupBy("esquema", "tabla").agg(
        F.approx_count_distinct("poliza_id", rsd).alias("_est"),
        F.count("poliza_id").alias("_nonnull"))
    return per_table.select("esquema", "tabla",
                            F.least("_est", "_nonnull").cast("long").alias("policies_est"))


# Rank accuracy of the quantile sketch: relative rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def premium_quantiles(landed_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of non-null premiums per period
    and business line (null line is its own group), repeats counted."""
    priced = landed_rows.filter(F.col("prima_centavos").isNotNull())
    q = F.percentile_approx("prima_centavos", [0.5, 0.95], accuracy)
    per_group = priced.groupBy("esquema", "linea_negocio").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_group.select("esquema", "linea_negocio", "n",
                            F.col("_q")[0].cast("long").alias("p50"),
                            F.col("_q")[1].cast("long").alias("p95"))


def top_policies(landed_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most distinct landed row ids (a repeated
    load counts once), ties by policy id; with the tables they appear in.

    The distinct counts are computed as two-level aggregations (policy and
    row id first), so the hot policy is combined map-side; only the top-k
    rows reach the final sort.
    """
    rows = landed_rows.filter(F.col("poliza_id").isNotNull())
    per_policy = rows.groupBy("poliza_id").agg(
        F.count_distinct("row_id").alias("rows"), F.count_distinct("tabla").alias("tables"))
    top = per_policy.orderBy(F.col("rows").desc(), F.col("poliza_id")).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("poliza_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "poliza_id",
                      F.col("rows").cast("long").alias("rows"),
                      F.col("tables").cast("long").alias("tables"))

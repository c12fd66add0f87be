"""Positions without a single-partition window, and the approximate
aggregates against exact counts."""

import math

from pyspark.sql import functions as F
from pyspark.sql import Window

from cuadra.functions.ranking import global_position, position_within_groups
from cuadra.plans import reconciliation as rec
from cuadra.sources.tables import Tables


def test_global_position_equals_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v")).repartition(9)
    got = {r["k"]: r["p"] for r in global_position(df, [F.col("k")], "p").collect()}
    assert got == {k: k + 1 for k in range(5000)}


def test_position_within_hot_group(spark):
    # One key holds most rows, as a hot request or owner would.
    df = spark.range(3000).select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(
        (F.col("id") % 7).cast("string")).alias("g"), F.col("id").alias("v")).repartition(6)
    got = position_within_groups(df, ["g"], [F.col("v").desc()], "p", size_name="n")
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc()))) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(map(tuple, got.select("g", "v", "p", "n").collect())) == \
        sorted(map(tuple, want.select("g", "v", "p", "n").collect()))


def test_distinct_policy_estimates_within_bounds(spark, sf001):
    est = {(r["esquema"], r["tabla"]): r["policies_est"]
           for r in rec.run_approx_distinct_policies(spark, sf001).collect()}
    rows = Tables(spark, sf001).landed_rows
    exact = {(r["esquema"], r["tabla"]): (r["d"], r["n"]) for r in rows.groupBy("esquema", "tabla").agg(
        F.count_distinct("poliza_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(est) == set(exact)
    for key, (d, n) in exact.items():
        tol = 0.05 * d if d > 1000 else 50
        assert abs(est[key] - d) <= tol and est[key] <= n, key


def test_premium_quantile_ranks_within_tolerance(spark, sf001):
    rows = Tables(spark, sf001).landed_rows.filter(F.col("prima_centavos").isNotNull())
    groups = {}
    for r in rows.select("esquema", "linea_negocio", "prima_centavos").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in rec.run_premium_quantiles(spark, sf001).collect():
        values = sorted(groups[(r["esquema"], r["linea_negocio"])])
        n = len(values)
        assert r["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r, q)

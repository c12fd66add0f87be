"""Plan checks: no Python evaluation anywhere, filters reach the scans,
and summary laws hold."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonUDF")
# Jobs whose DataFrame is the file-backed result of a stream; their work ran already.
STREAMS = {"landing_count_stream", "incident_intake_stream", "change_feed_stream"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_no_python_and_no_pair_joins_in_plan(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_period_filter_reaches_landed_rows_scan(spark):
    from cuadra.plans import reconciliation as rec
    from cuadra.sources.tables import Tables
    out = rec.reconcile_periods(Tables(spark, data_dir("sf0.001")), ["202412"])
    plan = out["candidates"]._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(esquema,insumos_202412)" in plan


def test_projection_is_pruned_for_counts(spark):
    df = JOBS["table_row_counts"](spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "record:string" not in plan
    assert "struct<esquema:string,tabla:string>" in plan


def test_summary_laws(spark):
    s = JOBS["control_summary"](spark, data_dir("sf0.01"))
    bad = s.filter((F.col("tablas_ok") + F.col("tablas_dif") != F.col("total_tablas"))
                   | (F.col("total_diferencia") != F.col("total_unloaded") - F.col("total_copied")))
    assert bad.count() == 0
    shares = JOBS["incidents_by_branch"](spark, data_dir("sf0.01")).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    rollup = JOBS["dashboard_rollup"](spark, data_dir("sf0.01"))
    per_level = {r["nivel"]: r["s"] for r in rollup.groupBy("nivel").agg(F.sum("incidentes").alias("s")).collect()}
    assert len(set(per_level.values())) == 1 and set(per_level) == {0, 1, 2, 3, 4}


def test_closure_is_idempotent(spark):
    from cuadra.operators import hierarchy
    from cuadra.sources.tables import Tables
    reqs = Tables(spark, data_dir("sf0.01")).work_requests
    matches = reqs.filter(F.col("doc_id").endswith("7")).select(F.col("doc_id").alias("id_pedimento"))
    once = hierarchy.ancestor_closure(reqs, matches)
    twice = hierarchy.ancestor_closure(reqs, once.select("id_pedimento"))
    assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in twice.collect())

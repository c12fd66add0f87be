"""Reconciliation: counts, statuses, ranking, summary, idempotent upsert
and the published control table."""

import datetime as dt
import os
import tempfile

from cuadra.operators import control as ctl
from cuadra.operators import reconcile
from cuadra.plans import reconciliation as rec
from cuadra.sources import catalog
from cuadra.sources.schemas import CONTROL_MODEL, TABLE_SCHEMAS

T0 = dt.datetime(2024, 2, 1, 7, 0)

# A made-up month: loaded counts chosen so that one table is short, one has
# surplus rows, one matches, and two were never loaded.
SAMPLE = [
    ("core", "policies", 1500000, 1499990),
    ("core", "products", 250, 250),
    ("dwh", "policy_facts", 980000, 980010),
    ("staging", "issues", 45000, None),
    ("staging", "empty_feed", 0, None),
]


def _sample(spark):
    lines = [(0, "cifras_202401.csv", 1, "Database,Tabla,Unloaded", T0)]
    for i, (db, tabla, unloaded, _) in enumerate(SAMPLE, start=1):
        lines.append((i, "cifras_202401.csv", i + 1, f"{db},{tabla},{unloaded}", T0))
    manifest = spark.createDataFrame(lines, TABLE_SCHEMAS["manifest_lines"])
    tables = spark.createDataFrame(
        [("insumos_202401", t, T0) for _, t, _, n in SAMPLE if n is not None],
        TABLE_SCHEMAS["landed_tables"])
    counts = [(f"insumos_202401", t, n) for _, t, _, n in SAMPLE if n is not None]
    row_counts = spark.createDataFrame(counts, "esquema string, tabla string, row_count long")
    return manifest, tables, row_counts


def test_sample_month(spark):
    from cuadra.sources.manifest import manifest_scan
    manifest, _, row_counts = _sample(spark)
    parsed = reconcile.manifest_parse(manifest_scan(manifest))
    rows = {r["tabla"]: r for r in reconcile.reconcile_counts(parsed, row_counts).collect()}
    assert rows["policies"]["diferencia"] == 10 and rows["policies"]["estatus"] == "DISCREPANCIA"
    assert rows["products"]["estatus"] == "OK"
    assert rows["policy_facts"]["diferencia"] == -10
    assert rows["issues"]["copied"] == 0
    assert rows["issues"]["observaciones"] == "Tabla no encontrada en insumos_202401"
    assert rows["empty_feed"]["estatus"] == "OK" and rows["empty_feed"]["observaciones"] is not None

    control = reconcile.reconcile_counts(parsed, row_counts).drop("line_id")
    ranked = {r["tabla"]: r["posicion"] for r in ctl.discrepancy_ranking(control).collect()}
    assert ranked == {"issues": 1, "policies": 2, "policy_facts": 3}
    summary = ctl.control_summary(control).first()
    assert (summary["total_tablas"], summary["tablas_ok"], summary["tablas_dif"]) == (5, 2, 3)
    assert summary["total_unloaded"] == 2525250
    assert summary["total_copied"] == 2480250
    assert summary["total_diferencia"] == 45000


def test_report_line_format(spark):
    df = spark.createDataFrame([("insumos_202401", "core", "policies", 1500000, 1499990)],
                               "esquema string, database string, tabla string, unloaded long, copied long")
    line = ctl.report_lines(ctl.discrepancy_ranking(df)).first()["linea"]
    assert line == "core            policies                               1,500,000    1,499,990           10"


def test_alert_only_when_a_row_differs(spark):
    df = spark.createDataFrame(
        [("insumos_202401", "a", "t1", 5, 4), ("insumos_202401", "a", "t2", 4, 5),
         ("insumos_202402", "a", "t1", 3, 3)],
        "esquema string, database string, tabla string, unloaded long, copied long")
    alerts = {r["esquema"]: r for r in ctl.discrepancy_alerts(df).collect()}
    assert set(alerts) == {"insumos_202401"}
    assert alerts["insumos_202401"]["total_diferencia"] == 0
    assert "202401" in alerts["insumos_202401"]["subject"]
    assert "2" in alerts["insumos_202401"]["subject"]


def test_upsert_is_idempotent(spark, sf001):
    once = rec.run_control_upsert(spark, sf001)
    stored = once.select(*ctl.CONTROL_COLUMNS)
    twice = ctl.control_upsert(stored, rec.run_reconcile_counts(spark, sf001), "cifras_202412_20250101_080000",
                               "2025-01-01 08:00:00")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_monthly_job_publishes_only_its_period(spark, sf001):
    target = tempfile.mkdtemp(prefix="cuadra-control-")
    other = spark.createDataFrame([("insumos_202301", "x", "y", 1, 1, 0, "OK", None, None, None)],
                                  CONTROL_MODEL)
    other.write.partitionBy("esquema").mode("overwrite").parquet(target)
    before = set(os.listdir(os.path.join(target, "esquema=insumos_202301")))
    out = rec.monthly_reconciliation_job(spark, sf001, "202412", "run-1", "2025-01-01 08:00:00", target)
    first = sorted(map(tuple, out["published"].collect()))
    assert first and all(r[0] == "insumos_202412" for r in first)
    again = rec.monthly_reconciliation_job(spark, sf001, "202412", "run-1", "2025-01-01 08:00:00", target)
    assert sorted(map(tuple, again["published"].collect())) == first
    assert set(os.listdir(os.path.join(target, "esquema=insumos_202301"))) == before


def test_backfill_resumes_and_matches_one_batch(spark, sf001):
    whole = sorted(map(tuple, rec.reconciliation_backfill_job(
        spark, sf001, "run-c", "2025-01-01 08:00:00", tempfile.mkdtemp(prefix="cuadra-bf-"))["control"].collect()))
    target = tempfile.mkdtemp(prefix="cuadra-bf-")
    batched = rec.reconciliation_backfill_job(spark, sf001, "run-c", "2025-01-01 08:00:00", target,
                                              periods_per_batch=7)["control"]
    assert sorted(map(tuple, batched.collect())) == whole
    # A rerun with the same run id finds every period done and rewrites nothing.
    stamp = {p: os.path.getmtime(os.path.join(target, p)) for p in os.listdir(target)}
    assert len(stamp) > 1
    rec.reconciliation_backfill_job(spark, sf001, "run-c", "2025-01-01 08:00:00", target, periods_per_batch=7)
    assert stamp == {p: os.path.getmtime(os.path.join(target, p)) for p in os.listdir(target)}


def test_row_counts_keep_empty_tables(spark):
    tables = spark.createDataFrame([("insumos_202401", "empty", T0), ("insumos_202401", "full", T0)],
                                   TABLE_SCHEMAS["landed_tables"])
    rows = spark.createDataFrame([(1, "insumos_202401", "full"), (1, "insumos_202401", "full"),
                                  (2, "insumos_202401", "Full")],
                                 "row_id long, esquema string, tabla string")
    got = {r["tabla"]: r["row_count"] for r in catalog.table_row_counts(tables, rows).collect()}
    assert got == {"empty": 0, "full": 2, "Full": 1}
    scan = {r["tabla"]: (r["in_catalog"], r["has_rows"])
            for r in catalog.period_table_scan(tables, rows).collect()}
    assert scan == {"empty": (True, False), "full": (True, True), "Full": (False, True)}


def test_monthly_job_merges_into_its_own_table(spark, sf001):
    target = tempfile.mkdtemp(prefix="cuadra-control-")
    first = rec.monthly_reconciliation_job(spark, sf001, "202412", "run-1", "2025-01-01 08:00:00", target,
                                           merge_into_target=True)["published"]
    rows = sorted(map(tuple, first.collect()))
    again = rec.monthly_reconciliation_job(spark, sf001, "202412", "run-1", "2025-01-01 08:00:00", target,
                                           merge_into_target=True)["published"]
    assert sorted(map(tuple, again.collect())) == rows
    later = rec.monthly_reconciliation_job(spark, sf001, "202411", "run-2", "2024-12-01 08:00:00", target,
                                           merge_into_target=True)["published"]
    assert later.count() > 0
    table = rec.read_control_table(spark, target)
    assert sorted(map(tuple, table.filter("esquema = 'insumos_202412'").collect())) == rows


def test_backfill_into_an_existing_control_table(spark, sf001):
    from cuadra.operators import control as ops
    from cuadra.sources.tables import Tables
    target = tempfile.mkdtemp(prefix="cuadra-control-")
    stored = ops.stored_control(Tables(spark, sf001).control_totals)
    stored.repartition("esquema").write.partitionBy("esquema").mode("append").parquet(target)
    whole = sorted(map(tuple, rec.reconciliation_backfill_job(
        spark, sf001, "run-m", "2025-01-01 08:00:00", tempfile.mkdtemp(prefix="cuadra-bf-"))["control"].collect()))
    merged = rec.reconciliation_backfill_job(spark, sf001, "run-m", "2025-01-01 08:00:00", target,
                                             periods_per_batch=10, merge_into_target=True)["control"]
    assert sorted(map(tuple, merged.collect())) == whole

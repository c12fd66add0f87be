"""The control table changes in one step and takes any 64-bit counts."""

import datetime
import os

import pytest

from cuadra.operators import control as ctl
from cuadra.plans import reconciliation as rec
from cuadra.session import new_run_dir
from cuadra.sources.control_table import publish_periods, read_control_table
from cuadra.sources.schemas import CONTROL_MODEL, TABLE_SCHEMAS

AT = datetime.datetime(2025, 1, 1, 8)
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def control(spark, *rows):
    return spark.createDataFrame([(e, "d", t, n, 0, n, "OK", AT, "run", None) for e, t, n in rows], CONTROL_MODEL)


def found(spark, target) -> list[tuple]:
    return sorted((r.esquema, r.tabla, r.unloaded) for r in read_control_table(spark, target).collect())


def test_a_stop_while_publishing_leaves_the_old_period(spark):
    target = new_run_dir(spark, "control")
    assert found(spark, target) == []
    publish_periods(control(spark, ("insumos_202401", "a", 1), ("insumos_202402", "a", 2)), target)
    publish_periods(control(spark, ("insumos_202402", "b", 3)), target)
    now = [("insumos_202401", "a", 1), ("insumos_202402", "b", 3)]
    assert found(spark, target) == now
    # What a write leaves that was stopped before its marker was set.
    newest = f"{target}/{max(os.listdir(target))}".replace("version=0000000002", "version=0000000003")
    control(spark, ("insumos_202401", "c", 9)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("esquema").parquet(newest)
    assert found(spark, target) == now
    publish_periods(control(spark, ("insumos_202401", "d", 4)), target)
    assert found(spark, target) == [("insumos_202401", "d", 4), now[1]]


def test_a_job_merges_into_the_table_it_reads(spark):
    target = new_run_dir(spark, "control")
    control(spark, ("insumos_202401", "a", 1), ("insumos_202402", "a", 2)).write.partitionBy("esquema").parquet(target)
    publish_periods(read_control_table(spark, target).filter("esquema = 'insumos_202401'")
                    .unionByName(control(spark, ("insumos_202401", "b", 5))), target)
    assert found(spark, target) == [("insumos_202401", "a", 1), ("insumos_202401", "b", 5), ("insumos_202402", "a", 2)]


@pytest.fixture(scope="module")
def extreme_tables(spark, tmp_path_factory):
    """A made-up month whose manifest holds both 64-bit limits."""
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = ["Database,Tabla,Unloaded", f"d,least,{LEAST}", f"d,most,{MOST}", f"e,most,{MOST}", "d,fine,2"]
    rows = {
        "manifest_lines": [(i, "cifras_202412.csv", i + 1, line, AT) for i, line in enumerate(lines)],
        "landed_tables": [("insumos_202412", t, AT) for t in ("least", "most", "fine")],
        "landed_rows": [tuple({"row_id": i, "esquema": "insumos_202412", "tabla": t}.get(f.name) for f in TABLE_SCHEMAS["landed_rows"])
                        for i, t in enumerate(["least", "fine", "fine"])],
        "control_totals": [(1, "insumos_202411", "d", "old", LEAST, 5, "DISCREPANCIA", AT, "r", None),
                           (2, "insumos_202412", "d", "gone", MOST, -5, "DISCREPANCIA", AT, "r", None)]}
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_control_job_takes_extreme_counts(spark, extreme_tables):
    want = {("d", "least"): (LEAST, 1, None), ("d", "most"): (MOST, 0, MOST), ("e", "most"): (MOST, 0, MOST),
            ("d", "fine"): (2, 2, 0), ("d", "gone"): (MOST, -5, None)}
    shown = lambda df: {(r.database, r.tabla): (r.unloaded, r.copied, r.diferencia)
                        for r in df.filter("esquema = 'insumos_202412'").collect()}
    assert shown(rec.run_control_upsert(spark, extreme_tables)) == want
    assert shown(rec.monthly_reconciliation(spark, extreme_tables)) == want
    assert shown(rec.reconciliation_backfill(spark, extreme_tables)) == want
    merged = rec.monthly_reconciliation(spark, extreme_tables)
    assert [r.total_unloaded for r in ctl.control_summary(merged).collect()] == [None]
    ranked = ctl.discrepancy_ranking(merged)
    assert [r.tabla for r in ranked.orderBy("posicion").collect()][0] == "least" or ranked.count() == 4
    lines = {r.tabla: r for r in ctl.report_lines(ranked).collect()}
    assert lines["least"].linea.endswith("-9,223,372,036,854,775,809") and lines["least"].clase == "EXCEDENTE"
    for job in (rec.run_control_summary, rec.run_discrepancy_ranking, rec.run_report_lines, rec.run_discrepancy_alerts,
                rec.run_control_drift, rec.run_control_status, rec.discrepancy_report, rec.run_prepare_period_control):
        assert job(spark, extreme_tables).count() >= 1


def test_an_upsert_publishes_only_changed_periods(spark, extreme_tables):
    target = new_run_dir(spark, "control")
    whole = rec.run_control_upsert(spark, extreme_tables, target=target)
    assert whole.filter("esquema = 'insumos_202411'").count() == 1
    assert {e for e, _, _ in found(spark, target)} == {"insumos_202412"}
    again = rec.run_control_upsert(spark, extreme_tables, target=target)
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.filter("esquema = 'insumos_202412'").collect()))

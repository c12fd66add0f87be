"""Streams: the final result equals the batch result however the input is
split into micro-batches, and a restart neither loses nor repeats rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from cuadra.plans.sql import result_sql
from cuadra.sources import registers as reg
from cuadra.sources.tables import Tables
from cuadra.streaming.changes import read_change_feed_state, start_change_feed_stream
from cuadra.streaming.intake import read_intake_counts, start_incident_intake_stream
from cuadra.streaming.landing import read_landing_counts, start_landing_count_stream
from cuadra.plans import changes as chg

SQL = result_sql()


def _split(src, folder, parts, order):
    """Write ``src`` as ``parts`` files in ``order``, oldest file first."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_landing_counts_any_split_and_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "landed")
    _split(f"{sf001}/landed_rows.parquet", src, 5, "loaded_at")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_landing_count_stream(spark, src, out, ckpt, max_files_per_trigger=2).awaitTermination()
    # Restart on the same checkpoint after more rows arrived: the new file
    # repeats rows of the first file (a reload), which must count again.
    pq.write_table(pq.read_table(f"{src}/part-000.parquet"), f"{src}/part-999.parquet")
    start_landing_count_stream(spark, src, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = read_landing_counts(spark, out)
    all_rows = spark.read.parquet(src)
    from cuadra.streaming.landing import landing_counts
    want = landing_counts(all_rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_intake_counts_any_split(spark, sf001, tmp_path):
    src = str(tmp_path / "changes")
    _split(f"{sf001}/register_changes.parquet", src, 4, "change_id")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stored = Tables(spark, sf001).incidents.select("doc_id")
    start_incident_intake_stream(spark, src, stored, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same(read_intake_counts(spark, out), duck(sf001), SQL["incident_intake_stream"])


def _split_by_register(src, folder):
    """One file per register (each doc keeps its change order)."""
    import pyarrow.compute as pc
    table = pq.read_table(src).sort_by("change_id")
    os.makedirs(folder, exist_ok=True)
    for i, register in enumerate(["incidencias", "reglas", "usuarios", "pedimentos"]):
        part = table.filter(pc.equal(table["register"], register))
        pq.write_table(part, f"{folder}/part-{i:03d}.parquet")
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("layout", ["by_change_id", "by_register"])
def test_change_feed_matches_batch_jobs(spark, sf001, tmp_path, layout):
    src = str(tmp_path / "changes")
    if layout == "by_change_id":
        _split(f"{sf001}/register_changes.parquet", src, 3, "change_id")
    else:
        _split_by_register(f"{sf001}/register_changes.parquet", src)
    t = Tables(spark, sf001)
    initial = {"incidencias": reg.conform_incidents(t.incidents),
               "pedimentos": reg.conform_requests(t.work_requests),
               "reglas": reg.conform_rules(t.quality_rules), "usuarios": reg.conform_users(t.gov_users)}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_change_feed_stream(spark, src, initial, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_change_feed_state(spark, out).collect()))
    want = []
    for register, table in chg.TABLE.items():
        res = chg.apply_changes(register, getattr(t, table), t.register_changes)
        keys = {"incidencias": "id_bitacora", "pedimentos": "id_pedimento", "reglas": "id_incidencia",
                "usuarios": "id_usuario"}
        act = res["snapshot"].select(F.col(keys[register]).alias("doc_id"), "activo")
        want += res["stats"].join(act, "doc_id").select(
            "registro", "doc_id", "last_change_id", "activo", "applied").collect()
    assert got == sorted(map(tuple, want))


def test_resends_are_applied_once_and_late_creates_move_their_day(spark, tmp_path):
    """Made-up changes: a resend in the same file and one in the next, and an earlier create that comes late."""
    import datetime as dt
    from cuadra.sources.schemas import TABLE_SCHEMAS

    def create(change_id, day, doc="INC-NEW"):
        payload = '{"poliza_id_nk": "P", "severidad": "ALTA", "descripcion_error": "e", "valores": {}}'
        return (change_id, "incidencias", "CREATE", doc, dt.datetime(2024, 5, day), payload)
    src, batches = str(tmp_path / "feed"), [[create(5, 5), create(6, 5)], [create(7, 5), create(8, 6, "INC-2")], [create(2, 2)]]
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    initial = {"incidencias": reg.conform_incidents(t.incidents), "pedimentos": reg.conform_requests(t.work_requests),
               "reglas": reg.conform_rules(t.quality_rules), "usuarios": reg.conform_users(t.gov_users)}
    for rows in batches:  # every file is a run of its own: the state must survive restarts
        spark.createDataFrame(rows, TABLE_SCHEMAS["register_changes"]).coalesce(1).write.mode("append").parquet(src)
        start_change_feed_stream(spark, src, initial, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
        start_incident_intake_stream(spark, src, t.incidents, str(tmp_path / "in"), str(tmp_path / "in-ckpt")).awaitTermination()
        if len(rows) == 2 and rows[0][0] == 7:
            got = {r.doc_id: (r.last_change_id, r.applied) for r in read_change_feed_state(spark, str(tmp_path / "out")).collect()}
            assert got == {"INC-NEW": (5, 1), "INC-2": (8, 1)}
    assert sorted(map(tuple, read_intake_counts(spark, str(tmp_path / "in")).collect())) == [
        (dt.date(2024, 5, 2), "ALTA", 1), (dt.date(2024, 5, 6), "ALTA", 1)]

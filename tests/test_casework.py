"""Jobs on open incidents and requests against one-at-a-time versions in plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cuadra.operators import metrics
from cuadra.plans import casework
from cuadra.plans.registers import run_next_folio
from cuadra.plans.validation import revalidate_reload
from cuadra.sources import registers as reg
from cuadra.sources.tables import Tables

AS_OF = dt.date(2025, 1, 1)


def _written(spark, folder):
    return spark.read.option("recursiveFileLookup", True).parquet(str(folder))


def _as_tables(spark, base, job, tmp_path):
    """The stored tables with the registers that ``job`` wrote in place of its inputs."""
    t, again = Tables(spark, base), tmp_path / "again"
    for name in ("incidents", "work_requests", "gov_users"):
        written = job / name
        df = _written(spark, written) if written.exists() else getattr(t, name)
        df.write.parquet(str(again / f"{name}.parquet"))
    return str(again)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_incidents_go_to_responsible_users_in_turn(spark, tmp_path, name):
    base = data_dir(name)
    got = {r.id_bitacora: (r.candidatos, r.asignado) for r in casework.assign_incidents(spark, base, str(tmp_path)).collect()}
    t = Tables(spark, base)
    incidents = [i for i in reg.conform_incidents(t.incidents).filter(metrics.open_incident()).collect() if not i.usuario_atencion]
    users = reg.conform_users(t.gov_users).filter("activo").collect()
    teams, want = defaultdict(list), {}
    for i in incidents:
        scope = (i.linea_negocio, i.ramo, i.sub_ramo, i.cve_producto)
        covering = {(u.id_usuario, r.es_principal) for u in users for r in u.responsabilidades
                    if all(have in ("General", "") or have == value for have, value in zip(r[:4], scope))}
        principal = {u for u, p in covering if p}
        teams[tuple(sorted(principal or {u for u, _ in covering}))].append(i.id_bitacora)
    for team, ids in teams.items():
        for turn, i in enumerate(sorted(ids)):
            want[i] = (len(team), team[turn % len(team)] if team else None)
    assert got == want
    after = {r.doc_id: r for r in _written(spark, tmp_path / "incidents").collect()}
    for before in t.incidents.collect():
        handler = want.get(before.doc_id, (0, None))[1]
        assert after[before.doc_id] == (before if handler is None else type(before)(**(before.asDict() | {"usuario_atencion": handler})))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_remediation_requests_cover_every_incident_once(spark, tmp_path, name):
    base, job = data_dir(name), tmp_path / "job"
    links = casework.open_remediation_requests(spark, base, str(job)).collect()
    t = Tables(spark, base)
    stored = {r.doc_id for r in t.work_requests.select("doc_id").collect()}
    want = {i.id_bitacora: (i.linea_negocio or "", i.ramo or "") for i in reg.conform_incidents(t.incidents).collect()
            if i.activo and i.status == "DETECTADA" and (not i.id_pedimento_ref or i.id_pedimento_ref not in stored)}
    assert {r.id_bitacora: (r.linea_negocio, r.ramo) for r in links} == want
    first = int({r.anio: r.nuevo_id for r in run_next_folio(spark, base).collect()}[2025].rsplit("-", 1)[1])
    ids = {scope: f"PED-2025-{first + n:03d}" for n, scope in enumerate(sorted(set(want.values())))}
    assert all(r.id_pedimento == ids[r.linea_negocio, r.ramo] for r in links)
    assert not stored & set(ids.values())
    assert _written(spark, job / "work_requests").count() == t.work_requests.count() + len(ids)
    again = _as_tables(spark, base, job, tmp_path)
    assert casework.open_remediation_requests(spark, again, str(tmp_path / "rerun")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_escalations_reach_the_first_active_manager(spark, tmp_path, name):
    base = data_dir(name)
    got = {r.id_pedimento: tuple(r)[1:] for r in casework.escalation_notices(spark, base, str(tmp_path)).collect()}
    t = Tables(spark, base)
    users = {u.id_usuario: u for u in reg.conform_users(t.gov_users).collect()}
    want = {}
    for r in metrics.deadline_status(reg.conform_requests(t.work_requests), str(AS_OF)).filter("semaforo = 'ESCALADO'").collect():
        met, at, found = {r.id_responsable}, users.get(r.id_responsable), (None, None)
        while at and at.id_reporta_a in users and at.id_reporta_a not in met:
            at = users[at.id_reporta_a]
            met.add(at.id_usuario)
            if at.activo:
                found = (at.id_usuario, len(met) - 1)
                break
        want[r.id_pedimento] = (r.id_responsable, *found, (AS_OF - r.escala).days)
    assert got == want
    lines, unreached = _written(spark, tmp_path / "notice_lines"), _written(spark, tmp_path / "unreached")
    assert lines.count() + unreached.count() == len(want)
    assert _written(spark, tmp_path / "notices").agg(F.sum("pedimentos")).first()[0] == lines.count()


def test_a_corrected_reload_closes_what_passes(spark, odd, tmp_path):
    t = Tables(spark, odd)
    clean = t.landed_rows.withColumn("ramo", F.upper(F.trim("ramo")))
    found = revalidate_reload(t.quality_rules, t.landed_rows, clean, t.incidents, str(tmp_path / "a")).collect()
    register = {r.doc_id: r for r in _written(spark, tmp_path / "a" / "incidents").collect()}
    before = {r.doc_id: r for r in t.incidents.collect()}
    assert {r.status for r in found} == {"CERRADA-REPROCESO", "DETECTADA"}
    assert all(register[r.id_bitacora].status == r.status for r in found if r.id_bitacora not in before)
    touched = {r.id_bitacora for r in found}
    assert set(register) == set(before) | touched
    assert all(register[i] == doc for i, doc in before.items() if i not in touched)
    # The other way round, what was closed is new; the same load again changes nothing.
    back = revalidate_reload(t.quality_rules, clean, t.landed_rows, t.incidents, str(tmp_path / "b"))
    assert {r.id_bitacora for r in back.filter("nueva").collect()} == {r.id_bitacora for r in found if r.status != "DETECTADA"}
    same = revalidate_reload(t.quality_rules, clean, clean, t.incidents, str(tmp_path / "c"))
    assert same.filter("nueva OR status <> 'DETECTADA'").count() == 0

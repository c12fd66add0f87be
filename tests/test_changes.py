"""Change feeds: the Spark jobs against a one-change-at-a-time Python fold."""

import os

import pyarrow.parquet as pq
import pytest

import brute_changes as brute
from conftest import data_dir
from cuadra.plans import changes as chg

DATASETS = ["sf0.01", "odd"]


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("sf", DATASETS)
def test_incident_changes(spark, sf):
    got = _rows(chg.run_apply_incident_changes(spark, data_dir(sf)), "id_bitacora")
    want, _ = brute.incidents(data_dir(sf))
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["poliza_id_nk"], g["severidad"], g["status"], g["descripcion_error"], g["fec_deteccion"],
                g["fec_actualizacion"], g["activo"]) == (
            w["poliza_id_nk"], w["severidad"], w["status"], w["descripcion_error"], w["fec_deteccion"],
            w["fec_actualizacion"], w["activo"]), k


@pytest.mark.parametrize("sf", DATASETS)
def test_request_changes(spark, sf):
    got = _rows(chg.run_apply_request_changes(spark, data_dir(sf)), "id_pedimento")
    want, _ = brute.requests(data_dir(sf))
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert {f: g[f] for f in w} == w, k


@pytest.mark.parametrize("sf", DATASETS)
def test_rule_changes(spark, sf):
    got = _rows(chg.run_apply_rule_changes(spark, data_dir(sf)), "id_incidencia")
    want, _ = brute.rules(data_dir(sf))
    assert set(got) == set(want)
    for k, w in want.items():
        assert {f: got[k][f] for f in w} == w, k


@pytest.mark.parametrize("sf", DATASETS)
def test_user_changes(spark, sf):
    got = _rows(chg.run_apply_user_changes(spark, data_dir(sf)), "id_usuario")
    want, _, _ = brute.users(data_dir(sf))
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["nombre_completo"], g["rol_jerarquico"], g["status"], g["activo"], g["n_responsabilidades"],
                g["fec_status"]) == (w["nombre_completo"], w["rol_jerarquico"], w["status"], w["activo"],
                                     len(w["resp"]), w["fec_status"]), k


@pytest.mark.parametrize("sf", DATASETS)
def test_edit_responsibilities(spark, sf):
    got = {r["id_usuario"]: [tuple(x) for x in r["responsabilidades"]]
           for r in chg.run_edit_responsibilities(spark, data_dir(sf)).collect()}
    state, _, touched = brute.users(data_dir(sf), edits_only=True)
    assert set(got) == touched
    for k in touched:
        assert got[k] == state[k]["resp"], k


def test_rerun_publishes_the_same_snapshot(spark, sf001, tmp_path):
    target = str(tmp_path / "registers")
    a = chg.apply_register_changes(spark, sf001, "reglas", target)["published"]
    first = sorted(map(tuple, a.collect()))
    b = chg.apply_register_changes(spark, sf001, "reglas", target)["published"]
    assert sorted(map(tuple, b.collect())) == first


def test_refusals_have_reasons(spark, sf001, tmp_path):
    out = chg.apply_register_changes(spark, sf001, "incidencias", str(tmp_path / "r"))
    reasons = {r["reason"] for r in out["published_refusals"].collect()}
    assert reasons and None not in reasons
    assert reasons <= {"null_doc_id", "resent", "unknown_action", "unparseable_payload", "duplicate_key",
                       "unknown_key", "missing_required", "bad_field_type"}


def test_update_can_preserve_fields(spark):
    import datetime as dt
    from cuadra.operators import changes as ops
    from cuadra.sources import registers as reg
    from cuadra.sources.schemas import TABLE_SCHEMAS
    t0 = dt.datetime(2024, 1, 1)
    # A made-up stored incident and a made-up update that omits the detection time.
    stored = spark.createDataFrame([("I1", "I1", "POL-1", None, "2024-01-01T10:00:00", None, "DETECTADA", None,
                                     "ALTA", None, None, None, None, None, "x", ("a", "b"), [], True)],
                                   TABLE_SCHEMAS["incidents"])
    feed = spark.createDataFrame([(1, "incidencias", "UPDATE", "I1", t0,
                                   '{"poliza_id_nk": "POL-1", "severidad": "BAJA", "descripcion_error": "y",'
                                   ' "valores": {"valor_incorrecto": "1"}}')], TABLE_SCHEMAS["register_changes"])
    conformed = reg.conform_incidents(stored)
    plain = ops.apply_keyed(ops.INCIDENTS, conformed, feed)["snapshot"].first()
    kept = ops.apply_keyed(ops.INCIDENTS, conformed, feed, preserve=("fec_deteccion",))["snapshot"].first()
    assert plain["fec_deteccion"] is None
    assert kept["fec_deteccion"] == dt.datetime(2024, 1, 1, 10, 0)
    assert kept["severidad"] == "BAJA" and kept["fec_actualizacion"] == t0


def test_long_user_history(spark, tmp_path):
    """Made-up users, one of whom has most of 4,000 changes, with replacements among them."""
    import datetime as dt
    import json
    import random
    from pyspark.sql import functions as F
    from cuadra.sources.schemas import TABLE_SCHEMAS
    rng = random.Random(3)
    base = str(tmp_path)
    given = spark.read.parquet(os.path.join(data_dir("sf0.001"), "gov_users.parquet")).filter(F.col("nombre_completo").isNotNull()).limit(3)
    pq.write_table(given.toArrow(), f"{base}/gov_users.parquet")
    ids = [r["doc_id"] for r in given.collect()] + ["new", "never"]

    def change(i):
        doc = ids[0] if rng.random() < 0.7 else rng.choice(ids)
        action = rng.choices(["ADD_RESP", "REMOVE_RESP", "UPDATE", "UPSERT", "DELETE"], [50, 45, 0.3, 0.3, 2])[0]
        if doc == "never" and action == "UPSERT":
            action = "UPDATE"
        payload = {"ADD_RESP": {"ramo": f"r{i}"}, "REMOVE_RESP": {"index": rng.choice([0, 1, 2, 30, -1])},
                   "DELETE": {}}.get(action, {"nombre_completo": f"n{i}", "responsabilidades": [{"ramo": "a"}] * 3})
        return i, "usuarios", action, doc, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), json.dumps(payload)

    feed = spark.createDataFrame([change(i) for i in range(1, 4001)], TABLE_SCHEMAS["register_changes"])
    pq.write_table(feed.toArrow(), f"{base}/register_changes.parquet")
    out = chg.apply_changes("usuarios", spark.read.parquet(f"{base}/gov_users.parquet"),
                            spark.read.parquet(f"{base}/register_changes.parquet"))
    want, stats, _ = brute.users(base)
    got = _rows(out["snapshot"], "id_usuario")
    assert set(got) == set(want) and "never" not in got
    for k, w in want.items():
        assert [tuple(x) for x in got[k]["responsabilidades"]] == w["resp"], k
        assert (got[k]["activo"], got[k]["fec_status"]) == (w["activo"], w["fec_status"]), k
    assert {r["doc_id"]: [r["applied"], r["last_change_id"]] for r in out["stats"].collect()} == stats
    assert out["refusals"].count() == 4000 - sum(n for n, _ in stats.values())

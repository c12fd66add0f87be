"""What leaves for the incident register and for the export files."""

from cuadra.plans import registers as regs
from cuadra.plans import validation
from cuadra.sources.registers import conform_incidents
from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.sources.tables import Tables


def _store(spark, base, name, rows):
    """Write ``rows`` (dicts; absent fields are null) as the stored table ``name``."""
    fields = TABLE_SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS[name]).write.parquet(
        f"{base}/{name}.parquet")


def test_failures_join_the_stored_register_once(spark, sf001, tmp_path):
    base = str(tmp_path)
    _store(spark, base, "incidents", [{"doc_id": "INC-1", "id_bitacora": "INC-1", "poliza_id_nk": "POL-00000001",
                                       "severidad": "ALTA", "descripcion_error": "x"}])
    target = f"{base}/incidents.parquet"
    added = validation.run_rule_failures_to_incidents(spark, sf001, "2025-01-01 08:00:00", target)
    wanted = {(r.id_bitacora, r.fec_deteccion, r.valor_incorrecto) for r in added.collect()}
    assert wanted
    found = conform_incidents(Tables(spark, base).incidents).filter("id_bitacora <> 'INC-1'").collect()
    complete = {r.id_bitacora for r in added.filter("poliza_id_nk is not null").collect()}
    assert complete <= {r.id_bitacora for r in found}
    assert {(r.id_bitacora, r.fec_deteccion, r.valores.valor_incorrecto) for r in found} <= wanted
    assert validation.run_rule_failures_to_incidents(spark, sf001, "2025-02-01 08:00:00", target).isEmpty()
    assert Tables(spark, base).incidents.count() == len(wanted) + 1


def test_exports_show_and_select_the_status_of_the_searches(spark, tmp_path):
    base = str(tmp_path)
    flags = {"a": True, "b": False, "c": None}
    _store(spark, base, "quality_rules", [{"doc_id": k, "nombre_funcion": "f", "severidad": "ALTA", "activo": v}
                                          for k, v in flags.items()])
    _store(spark, base, "gov_users", [{"doc_id": k, "nombre_completo": "n", "activo": v} for k, v in flags.items()])
    shown = {"a": "ACTIVO", "b": "INACTIVO", "c": "INACTIVO"}
    assert {r["ID"]: r["Status"] for r in regs.run_export_rules(spark, base).collect()} == shown
    assert {r["ID Usuario"]: r["Status"] for r in regs.run_export_users(spark, base).collect()} == shown
    assert {r["ID"] for r in regs.run_export_rules(spark, base, status="INACTIVO").collect()} == {"b", "c"}
    assert {r["ID Usuario"] for r in regs.run_export_users(spark, base, status="ACTIVO").collect()} == {"a"}

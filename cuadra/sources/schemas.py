"""Explicit schemas of the stored tables and of the conformed register models.

Nothing is inferred: every read states the types it expects, so a drifted
file fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

VALORES = _struct(("valor_incorrecto", S), ("valor_sugerido", S))

RESPONSIBILITY = _struct(("linea_negocio", S), ("ramo", S), ("subramo", S),
                         ("cve_producto", S), ("es_principal", B))

TABLE_SCHEMAS: dict[str, StructType] = {
    "manifest_lines": _struct(("line_id", L), ("file_name", S), ("line_no", I),
                              ("line", S), ("received_at", TS)),
    "landed_tables": _struct(("esquema", S), ("tabla", S), ("created_at", TS)),
    "landed_rows": _struct(("row_id", L), ("esquema", S), ("tabla", S), ("poliza_id", S),
                           ("rfc", S), ("linea_negocio", S), ("ramo", S), ("subramo", S),
                           ("cve_producto", S), ("fec_emision", D), ("prima_centavos", L),
                           ("record", S), ("loaded_at", TS)),
    "landed_row_batches": _struct(("entry_id", L), ("batch_id", L), ("row_id", L)),
    "control_totals": _struct(("id", L), ("esquema", S), ("database", S), ("tabla", S),
                              ("unloaded", L), ("copied", L), ("estatus", S),
                              ("fecha_ejecucion", TS), ("pipeline_run_id", S),
                              ("observaciones", S)),
    "control_runs": _struct(("entry_id", L), ("esquema", S), ("database", S), ("tabla", S),
                            ("unloaded", L), ("copied", L), ("estatus", S), ("fecha_ejecucion", TS),
                            ("pipeline_run_id", S), ("observaciones", S)),
    "incidents": _struct(("doc_id", S), ("id_bitacora", S), ("poliza_id_nk", S),
                         ("id_pedimento_ref", S), ("fec_deteccion", S),
                         ("fec_actualizacion", S), ("status", S), ("usuario_atencion", S),
                         ("severidad", S), ("linea_negocio", S), ("ramo", S), ("sub_ramo", S),
                         ("cve_producto", S), ("fase_proceso", S), ("descripcion_error", S),
                         ("valores", VALORES), ("tags_config", ArrayType(S)), ("activo", B)),
    "work_requests": _struct(("doc_id", S), ("id_pedimento", S), ("id_pedimento_padre", S),
                             ("titulo", S), ("id_responsable", S),
                             ("usuarios_involucrados", ArrayType(S)), ("status", S),
                             ("fec_inicio", S), ("fec_fin", S), ("fec_escala", S),
                             ("linea_negocio", S), ("ramo", S), ("subramo", S),
                             ("cve_producto", S), ("tags_pedimento", ArrayType(S)),
                             ("activo", B), ("fec_status", TS)),
    "request_comments": _struct(("id_comentario", S), ("id_pedimento", S),
                                ("id_usuario_emisor", S), ("texto", S), ("fec_hora", TS)),
    "quality_rules": _struct(("doc_id", S), ("id_incidencia", S), ("nombre_funcion", S),
                             ("descripcion", S), ("severidad", S), ("linea_producto", S),
                             ("ramo", S), ("subramo", S), ("cve_producto", S),
                             ("tags_config", S), ("status", S), ("activo", B),
                             ("fec_status", TS)),
    "gov_users": _struct(("doc_id", S), ("id_usuario", S), ("nombre_completo", S),
                         ("correo_electronico", S), ("id_reporta_a", S),
                         ("rol_jerarquico", S), ("responsabilidades", ArrayType(RESPONSIBILITY)),
                         ("tags", S), ("activo", B), ("status", S), ("fec_status", TS)),
    "register_changes": _struct(("change_id", L), ("register", S), ("action", S),
                                ("doc_id", S), ("received_at", TS), ("payload", S)),
}

# Conformed register models (what the load_*_register jobs publish).
INCIDENT_MODEL = _struct(
    ("id_bitacora", S), ("poliza_id_nk", S), ("id_pedimento_ref", S), ("fec_deteccion", TS),
    ("fec_actualizacion", TS), ("status", S), ("usuario_atencion", S), ("severidad", S),
    ("linea_negocio", S), ("ramo", S), ("sub_ramo", S), ("cve_producto", S),
    ("fase_proceso", S), ("descripcion_error", S), ("valores", VALORES),
    ("tags_config", ArrayType(S)), ("activo", B))

REQUEST_MODEL = _struct(
    ("id_pedimento", S), ("id_pedimento_padre", S), ("titulo", S), ("id_responsable", S),
    ("usuarios_involucrados", ArrayType(S)), ("status", S), ("fec_inicio", D), ("fec_fin", D),
    ("fec_escala", D), ("linea_negocio", S), ("ramo", S), ("subramo", S), ("cve_producto", S),
    ("tags_pedimento", ArrayType(S)), ("activo", B), ("fec_status", TS))

RULE_MODEL = _struct(
    ("id_incidencia", S), ("nombre_funcion", S), ("descripcion", S), ("severidad", S),
    ("linea_producto", S), ("ramo", S), ("subramo", S), ("cve_producto", S),
    ("tags_config", S), ("status", S), ("activo", B), ("fec_status", TS))

USER_MODEL = _struct(
    ("id_usuario", S), ("nombre_completo", S), ("correo_electronico", S), ("id_reporta_a", S),
    ("rol_jerarquico", S), ("responsabilidades", ArrayType(RESPONSIBILITY)), ("tags", S),
    ("activo", B), ("status", S), ("fec_status", TS))

CONTROL_MODEL = _struct(
    ("esquema", S), ("database", S), ("tabla", S), ("unloaded", L), ("copied", L),
    ("diferencia", L), ("estatus", S), ("fecha_ejecucion", TS), ("pipeline_run_id", S),
    ("observaciones", S))

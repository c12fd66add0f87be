"""Register scans: exported documents conformed to their models.

Each loader returns ``(conformed, quarantine)``. A document missing a
required field goes to quarantine with the names of the missing fields;
the rest take the model's defaults (nested ones too). The document id
always overrides the stored key field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.dates import parse_iso_date, parse_iso_timestamp

# Required (non-null) fields of each register model; empty strings pass.
REQUIRED = {
    "incidencias": ["poliza_id_nk", "severidad", "descripcion_error", "valores"],
    "pedimentos": ["titulo"],
    "reglas": ["nombre_funcion", "severidad"],
    "usuarios": ["nombre_completo"],
}
# Stored key field of each register (the document id overrides it).
KEY_FIELD = {"incidencias": "id_bitacora", "pedimentos": "id_pedimento",
             "reglas": "id_incidencia", "usuarios": "id_usuario"}
# Default values of optional fields.
INCIDENT_DEFAULT_STATUS = "DETECTADA"
INCIDENT_DEFAULT_PHASE = "MIT_VALIDACION"
REQUEST_DEFAULT_STATUS = "SOLICITADO"
RULE_DEFAULT_STATUS = "ACTIVO"
USER_DEFAULT_ROLE = "ANALISTA"
USER_DEFAULT_STATUS = "ACTIVO"
RESPONSIBILITY_DEFAULT_LINE = "General"
RESPONSIBILITY_DEFAULT_BRANCH = "General"


def missing_fields(register: str) -> Column:
    """Names of the register's required fields that are null, ascending."""
    checks = [F.when(F.col(f).isNull(), F.lit(f)) for f in sorted(REQUIRED[register])]
    return F.array_compact(F.array(*checks))


def _conforming(df: DataFrame, register: str) -> Column:
    cond = F.lit(True)
    for f in REQUIRED[register]:
        cond = cond & F.col(f).isNotNull()
    return cond


def quarantine(df: DataFrame, register: str) -> DataFrame:
    return (df.filter(~_conforming(df, register))
            .select(F.lit(register).alias("registro"), "doc_id",
                    missing_fields(register).alias("errors")))


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def conform_incidents(raw: DataFrame) -> DataFrame:
    return raw.filter(_conforming(raw, "incidencias")).select(
        F.col("doc_id").alias("id_bitacora"), "poliza_id_nk", "id_pedimento_ref",
        parse_iso_timestamp("fec_deteccion").alias("fec_deteccion"),
        parse_iso_timestamp("fec_actualizacion").alias("fec_actualizacion"),
        F.coalesce("status", F.lit(INCIDENT_DEFAULT_STATUS)).alias("status"),
        "usuario_atencion", "severidad", "linea_negocio", "ramo", "sub_ramo", "cve_producto",
        F.coalesce("fase_proceso", F.lit(INCIDENT_DEFAULT_PHASE)).alias("fase_proceso"),
        "descripcion_error", "valores",
        F.coalesce("tags_config", empty_string_array()).alias("tags_config"),
        F.coalesce("activo", F.lit(True)).alias("activo"))


def conform_requests(raw: DataFrame) -> DataFrame:
    return requests_with_defaults(raw.filter(_conforming(raw, "pedimentos")))


def requests_with_defaults(raw: DataFrame) -> DataFrame:
    """Requests as their model has them, those that miss a required field too."""
    blank = F.lit("")
    return raw.select(
        F.col("doc_id").alias("id_pedimento"),
        F.coalesce("id_pedimento_padre", blank).alias("id_pedimento_padre"), "titulo",
        F.coalesce("id_responsable", blank).alias("id_responsable"),
        F.coalesce("usuarios_involucrados", empty_string_array()).alias("usuarios_involucrados"),
        F.coalesce("status", F.lit(REQUEST_DEFAULT_STATUS)).alias("status"),
        parse_iso_date("fec_inicio").alias("fec_inicio"),
        parse_iso_date("fec_fin").alias("fec_fin"),
        parse_iso_date("fec_escala").alias("fec_escala"),
        F.coalesce("linea_negocio", blank).alias("linea_negocio"),
        F.coalesce("ramo", blank).alias("ramo"),
        F.coalesce("subramo", blank).alias("subramo"),
        F.coalesce("cve_producto", blank).alias("cve_producto"),
        F.coalesce("tags_pedimento", empty_string_array()).alias("tags_pedimento"),
        F.coalesce("activo", F.lit(True)).alias("activo"), "fec_status")


def conform_rules(raw: DataFrame) -> DataFrame:
    return raw.filter(_conforming(raw, "reglas")).select(
        F.col("doc_id").alias("id_incidencia"), "nombre_funcion", "descripcion", "severidad",
        "linea_producto", "ramo", "subramo", "cve_producto", "tags_config",
        F.coalesce("status", F.lit(RULE_DEFAULT_STATUS)).alias("status"),
        F.coalesce("activo", F.lit(True)).alias("activo"), "fec_status")


def conform_responsibility(r: Column) -> Column:
    """One responsibility element with the model defaults."""
    return F.struct(
        F.coalesce(r["linea_negocio"], F.lit(RESPONSIBILITY_DEFAULT_LINE)).alias("linea_negocio"),
        F.coalesce(r["ramo"], F.lit(RESPONSIBILITY_DEFAULT_BRANCH)).alias("ramo"),
        F.coalesce(r["subramo"], F.lit("")).alias("subramo"),
        F.coalesce(r["cve_producto"], F.lit("")).alias("cve_producto"),
        F.coalesce(r["es_principal"], F.lit(False)).alias("es_principal"))


def conform_responsibilities(c: Column) -> Column:
    return F.transform(F.coalesce(c, F.array().cast(
        "array<struct<linea_negocio:string,ramo:string,subramo:string,cve_producto:string,"
        "es_principal:boolean>>")), conform_responsibility)


def conform_users(raw: DataFrame) -> DataFrame:
    blank = F.lit("")
    return raw.filter(_conforming(raw, "usuarios")).select(
        F.col("doc_id").alias("id_usuario"), "nombre_completo",
        F.coalesce("correo_electronico", blank).alias("correo_electronico"),
        F.coalesce("id_reporta_a", blank).alias("id_reporta_a"),
        F.coalesce("rol_jerarquico", F.lit(USER_DEFAULT_ROLE)).alias("rol_jerarquico"),
        conform_responsibilities(F.col("responsabilidades")).alias("responsabilidades"),
        F.coalesce("tags", blank).alias("tags"),
        F.coalesce("activo", F.lit(True)).alias("activo"),
        F.coalesce("status", F.lit(USER_DEFAULT_STATUS)).alias("status"), "fec_status")


def load_incident_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_incidents(raw), quarantine(raw, "incidencias")


def load_request_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_requests(raw), quarantine(raw, "pedimentos")


def load_rule_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_rules(raw), quarantine(raw, "reglas")


def load_user_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_users(raw), quarantine(raw, "usuarios")


def register_key_mismatches(raws: dict[str, DataFrame]) -> DataFrame:
    """Documents whose stored key field is null or differs from the id."""
    parts = []
    for register, df in raws.items():
        key = F.col(KEY_FIELD[register])
        parts.append(df.filter(key.isNull() | (key != F.col("doc_id"))).select(
            F.lit(register).alias("registro"), "doc_id", key.alias("stored_key"),
            F.when(key.isNull(), "missing").otherwise("different").alias("key_status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_records(raws: dict[str, DataFrame]) -> DataFrame:
    """Every document missing a required field, with the missing names."""
    parts = [quarantine(df, register) for register, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

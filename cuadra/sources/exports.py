"""Audit exports of the incident and request registers as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.dates import ts_literal, wall_text, whole_days

INCIDENT_EXPORT_COLUMNS = ["ID_Bitacora", "Poliza_NK", "Severidad", "Status", "Fec_Status",
                           "Antiguedad", "Linea", "Ramo", "Subramo", "Producto", "Fase",
                           "Valor_Incorrecto", "Valor_Sugerido", "Descripcion", "Tags"]
REQUEST_EXPORT_COLUMNS = ["ID", "Titulo", "Padre", "Responsable", "Status", "Fec_Inicio", "Fec_Fin",
                          "Linea", "Ramo", "Producto", "Involucrados", "Tags"]


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def export_incidents_frame(incidents: DataFrame, as_of) -> DataFrame:
    """All conformed incidents as fifteen text columns (nulls as empty)."""
    age = F.coalesce(whole_days(F.col("fec_deteccion"), ts_literal(as_of)), F.lit(0))
    cols = [F.col("id_bitacora"), F.col("poliza_id_nk"), F.col("severidad"), F.col("status"),
            wall_text("fec_actualizacion", "yyyy-MM-dd HH:mm"), age,
            F.col("linea_negocio"), F.col("ramo"), F.col("sub_ramo"), F.col("cve_producto"),
            F.col("fase_proceso"), F.col("valores.valor_incorrecto"), F.col("valores.valor_sugerido"),
            F.col("descripcion_error"), F.array_join("tags_config", "|")]
    return incidents.select(*[_text(c).alias(n) for c, n in zip(cols, INCIDENT_EXPORT_COLUMNS)])


def export_requests_frame(requests: DataFrame) -> DataFrame:
    """All conformed requests as twelve text columns (nulls as empty)."""
    cols = [F.col("id_pedimento"), F.col("titulo"), F.col("id_pedimento_padre"),
            F.col("id_responsable"), F.col("status"), F.date_format("fec_inicio", "yyyy-MM-dd"),
            F.date_format("fec_fin", "yyyy-MM-dd"), F.col("linea_negocio"), F.col("ramo"),
            F.col("cve_producto"), F.array_join("usuarios_involucrados", ";"),
            F.array_join("tags_pedimento", "|")]
    return requests.select(*[_text(c).alias(n) for c, n in zip(cols, REQUEST_EXPORT_COLUMNS)])

RULE_EXPORT_COLUMNS = ["ID", "Función", "Descripción", "Severidad", "Línea", "Ramo", "Subramo", "Producto",
                       "Tags", "Status", "Fecha Actualización"]
USER_EXPORT_COLUMNS = ["ID Usuario", "Nombre", "Email", "Rol", "Reporta A", "Lineas_Asignadas", "Status"]


def shown_status(activo) -> F.Column:
    """Status as the registers show it: ACTIVO when active, else INACTIVO."""
    return F.when(activo == F.lit(True), "ACTIVO").otherwise("INACTIVO")


def export_rules_frame(rules: DataFrame) -> DataFrame:
    """Conformed rules as eleven text columns; status shown from ``activo``,
    the update time as ISO text."""
    cols = [F.col("id_incidencia"), F.col("nombre_funcion"), F.col("descripcion"), F.col("severidad"),
            F.col("linea_producto"), F.col("ramo"), F.col("subramo"), F.col("cve_producto"),
            F.col("tags_config"), shown_status(F.col("activo")),
            wall_text("fec_status", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")]
    return rules.select(*[_text(c).alias(n) for c, n in zip(cols, RULE_EXPORT_COLUMNS)])


def export_users_frame(users: DataFrame) -> DataFrame:
    """Conformed users as seven text columns; responsibilities as
    ``[line-branch]`` items joined by ``; ``."""
    assigned = F.array_join(F.transform("responsabilidades", lambda r: F.concat(
        F.lit("["), F.coalesce(r["linea_negocio"], F.lit("")), F.lit("-"),
        F.coalesce(r["ramo"], F.lit("")), F.lit("]"))), "; ")
    cols = [F.col("id_usuario"), F.col("nombre_completo"), F.col("correo_electronico"),
            F.col("rol_jerarquico"), F.col("id_reporta_a"), assigned, shown_status(F.col("activo"))]
    return users.select(*[_text(c).alias(n) for c, n in zip(cols, USER_EXPORT_COLUMNS)])

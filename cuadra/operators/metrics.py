"""Dashboard and workload metrics over the conformed registers.

Open request: active and neither FINALIZADO nor CANCELADO. Open incident:
active and DETECTADA or EN_PEDIMENTO. Every metric aggregates first; the
only windows run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import (fractional_days, parse_iso_timestamp, ts_literal, wall_text,
                                    whole_days)

CLOSED_REQUEST_STATUSES = ["FINALIZADO", "CANCELADO"]
OPEN_INCIDENT_STATUSES = ["DETECTADA", "EN_PEDIMENTO"]
HIGH_SEVERITY = "ALTA"
REPROCESSED_STATUS = "CERRADA-REPROCESO"


def open_request() -> Column:
    return (F.col("activo") == F.lit(True)) & ~F.coalesce(
        F.col("status").isin(CLOSED_REQUEST_STATUSES), F.lit(False))


def open_incident() -> Column:
    return (F.col("activo") == F.lit(True)) & F.coalesce(
        F.col("status").isin(OPEN_INCIDENT_STATUSES), F.lit(False))


def critical_incident() -> Column:
    return open_incident() & F.coalesce(F.col("severidad") == HIGH_SEVERITY, F.lit(False))


def as_of_date(as_of) -> Column:
    return F.to_date(ts_literal(as_of))


def deadline_status(requests: DataFrame, as_of) -> DataFrame:
    """Traffic light of each open request: ESCALADO past its escalation date
    (default the commitment date), else VENCIDO past the commitment date,
    else EN_TIEMPO. ``requests`` is conformed."""
    d = as_of_date(as_of)
    escala = F.coalesce("fec_escala", "fec_fin")
    semaforo = (F.when(escala.isNotNull() & (d > escala), "ESCALADO")
                .when(F.col("fec_fin").isNotNull() & (d > F.col("fec_fin")), "VENCIDO")
                .otherwise("EN_TIEMPO"))
    return requests.filter(open_request()).select(
        "id_pedimento", escala.alias("escala"), semaforo.alias("semaforo"),
        "id_responsable", "linea_negocio", "status", "fec_status")


def dashboard_kpis(requests: DataFrame, incidents: DataFrame, as_of) -> DataFrame:
    """One row: open requests, escalated open requests, open ALTA incidents."""
    req = deadline_status(requests, as_of).select(
        F.lit(1).alias("_open"), (F.col("semaforo") == "ESCALADO").cast("int").alias("_esc"),
        F.lit(0).alias("_crit"))
    inc = incidents.select(F.lit(0).alias("_open"), F.lit(0).alias("_esc"),
                           F.coalesce(critical_incident(), F.lit(False)).cast("int").alias("_crit"))
    return req.unionByName(inc).agg(
        F.coalesce(F.sum("_open"), F.lit(0)).cast("long").alias("pedimentos_abiertos"),
        F.coalesce(F.sum("_esc"), F.lit(0)).cast("long").alias("pedimentos_escalados"),
        F.coalesce(F.sum("_crit"), F.lit(0)).cast("long").alias("incidencias_criticas"))


def attention_time_trend(incidents: DataFrame) -> DataFrame:
    """Mean days from detection to last update of non-open incidents per
    update month, with the previous calendar month's mean and the change."""
    done = incidents.filter(~open_incident() & F.col("fec_deteccion").isNotNull()
                            & F.col("fec_actualizacion").isNotNull())
    monthly = done.groupBy(wall_text("fec_actualizacion", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(fractional_days(F.col("fec_deteccion"), F.col("fec_actualizacion"))).alias("dias_promedio"))
    prev = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("mes", F.lit("-01"))), 1), "yyyy-MM").alias("mes"),
        F.col("dias_promedio").alias("previo"))
    return monthly.join(prev, "mes", "left").select(
        "mes", "n", "dias_promedio", "previo", (F.col("dias_promedio") - F.col("previo")).alias("cambio"))


def remediation_rate(incidents: DataFrame) -> DataFrame:
    """Share of each detection month's incidents now closed by reprocessing."""
    detected = incidents.filter(F.col("fec_deteccion").isNotNull())
    monthly = detected.groupBy(wall_text("fec_deteccion", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("detectadas"),
        F.count_if(F.col("status") == REPROCESSED_STATUS).alias("reprocesadas"))
    return monthly.withColumn(
        "porcentaje", F.lit(100.0) * F.col("reprocesadas") / F.col("detectadas"))


def count_and_share(df: DataFrame, key: str) -> DataFrame:
    """Count per value (null its own group) and its share of all rows; the
    share window runs over the aggregated values only."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(key, "n", (F.col("n") / total).cast("double").alias("share"))


def incidents_by_branch(incidents: DataFrame) -> DataFrame:
    return count_and_share(incidents, "ramo")


def requests_by_status(requests: DataFrame) -> DataFrame:
    return count_and_share(requests, "status")


def incidents_by_phase(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("fase_proceso").agg(F.count(F.lit(1)).alias("n"))


def owner_workload(requests: DataFrame, incidents: DataFrame, as_of) -> DataFrame:
    """Per owner and line: open requests, open ALTA incidents, last activity
    and state. Each side is aggregated first, then the two small results
    are full-joined (a null line is its own group)."""
    owned = F.col("owner").isNotNull() & (F.col("owner") != "")
    req = (deadline_status(requests, as_of).withColumnRenamed("id_responsable", "owner")
           .filter(owned).groupBy("owner", "linea_negocio").agg(
               F.count(F.lit(1)).alias("pedimentos"), F.max("fec_status").alias("_req_last"),
               F.max(F.col("status") == "BLOQUEADO").alias("_blocked"),
               F.max(F.col("semaforo") == "ESCALADO").alias("_escalated")))
    inc = (incidents.filter(critical_incident()).withColumnRenamed("usuario_atencion", "owner")
           .filter(owned).groupBy("owner", "linea_negocio").agg(
               F.count(F.lit(1)).alias("criticas"), F.max("fec_actualizacion").alias("_inc_last")))
    r, i = req.alias("r"), inc.alias("i")
    j = r.join(i, (F.col("r.owner") == F.col("i.owner"))
               & F.col("r.linea_negocio").eqNullSafe(F.col("i.linea_negocio")), "full")
    estado = (F.when(F.coalesce(F.col("_blocked"), F.lit(False)), "BLOQUEADO")
              .when(F.coalesce(F.col("_escalated"), F.lit(False)), "ALERTA").otherwise("EN_TIEMPO"))
    return j.select(
        F.coalesce("r.owner", "i.owner").alias("responsable"),
        F.when(F.col("r.owner").isNotNull(), F.col("r.linea_negocio"))
        .otherwise(F.col("i.linea_negocio")).alias("linea_negocio"),
        F.coalesce("pedimentos", F.lit(0)).cast("long").alias("pedimentos"),
        F.coalesce("criticas", F.lit(0)).cast("long").alias("criticas"),
        F.greatest("_req_last", "_inc_last").alias("ultima_actividad"), estado.alias("estado"))


ROLLUP_LEVELS = ["linea_negocio", "ramo", "sub_ramo", "cve_producto"]


def dashboard_rollup(incidents: DataFrame) -> DataFrame:
    """Incident counts from the grand total down to product; ``nivel`` tells
    a rolled-up null from a data null."""
    nivel = sum((1 - F.grouping(c)) for c in ROLLUP_LEVELS)
    return (incidents.rollup(*ROLLUP_LEVELS)
            .agg(F.count(F.lit(1)).alias("incidentes"), nivel.cast("int").alias("nivel"))
            .select("nivel", *ROLLUP_LEVELS, "incidentes"))


def schedule_projection(requests: DataFrame) -> DataFrame:
    """Requests as schedule tasks (conformed input)."""
    return requests.select(
        "id_pedimento", F.col("titulo").alias("name"), F.col("fec_inicio").alias("inicio"),
        F.col("fec_fin").alias("fin"), F.coalesce("id_pedimento_padre", F.lit("")).alias("dependencia"),
        F.when(F.col("status") == "FINALIZADO", 100).otherwise(40).cast("int").alias("progreso"),
        F.coalesce(F.col("status") == "BLOQUEADO", F.lit(False)).alias("bloqueado"))


def incident_age(incidents_raw: DataFrame, as_of) -> DataFrame:
    """Whole days from detection to ``as_of``, truncated toward zero; 0 when
    detection is null or unparseable."""
    detected = parse_iso_timestamp("fec_deteccion")
    return incidents_raw.select(
        F.col("doc_id").alias("id_bitacora"),
        F.coalesce(whole_days(detected, ts_literal(as_of)), F.lit(0)).cast("int").alias("antiguedad"))

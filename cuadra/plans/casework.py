"""Jobs that move open incidents and requests on.

Each writes the changed registers in the stored form below ``target`` (without one,
below the shared checkpoint folder), so the next job can start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import casework
from cuadra.plans import defaults
from cuadra.session import new_run_dir
from cuadra.sources import registers as reg
from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.sources.sinks import write_result
from cuadra.sources.tables import Tables


def update_documents(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored register with the non-null values of ``changes`` (``doc_id`` and some of
    its fields); all other documents and fields as they are."""
    new = changes.select("doc_id", *[F.col(c).alias(f"_new_{c}") for c in changes.columns if c != "doc_id"])
    return stored.join(new, "doc_id", "left").select(*[
        F.coalesce(f"_new_{c}", c).alias(c) if f"_new_{c}" in new.columns else F.col(c) for c in stored.columns])


def assign_incidents(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Give open incidents without a handler to responsible users. Writes the incident
    register with the handlers, and the business scopes that nobody covers."""
    t, target = Tables(spark, base), target or new_run_dir(spark, "assignments")
    dealt = write_result(casework.assign_incidents(reg.conform_incidents(t.incidents), reg.conform_users(t.gov_users)),
                         f"{target}/assignments")
    handlers = dealt.select(F.col("id_bitacora").alias("doc_id"), F.col("asignado").alias("usuario_atencion"))
    write_result(update_documents(t.incidents, handlers), f"{target}/incidents")
    uncovered = dealt.filter(F.col("candidatos") == 0).groupBy(*casework.SCOPE).agg(F.count(F.lit(1)).alias("incidencias"))
    write_result(uncovered, f"{target}/uncovered_scopes")
    return dealt.select("id_bitacora", "candidatos", "asignado")


def open_remediation_requests(spark: SparkSession, base: str, target: str | None = None, year: int = 2025) -> DataFrame:
    """Open one request per business line and branch for the incidents that none covers.
    Writes the request register with the new requests and the incident register with
    the links."""
    t, target = Tables(spark, base), target or new_run_dir(spark, "remediation")
    links = write_result(casework.remediation_requests(reg.conform_incidents(t.incidents), t.work_requests, year),
                         f"{target}/links")
    scope = F.concat_ws(" / ", *[F.when(F.col(c) != "", F.col(c)) for c in ("linea_negocio", "ramo")])
    known = {"doc_id": F.col("id_pedimento"), "id_pedimento": F.col("id_pedimento"), "linea_negocio": F.col("linea_negocio"),
             "ramo": F.col("ramo"), "titulo": F.rtrim(F.concat(F.lit("Remediación de incidencias "), scope)),
             "status": F.lit(reg.REQUEST_DEFAULT_STATUS), "activo": F.lit(True)}
    new = links.select("id_pedimento", "linea_negocio", "ramo").distinct().select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["work_requests"]])
    write_result(t.work_requests.unionByName(new), f"{target}/work_requests")
    linked = links.select(F.col("id_bitacora").alias("doc_id"), F.col("id_pedimento").alias("id_pedimento_ref"),
                          F.lit("EN_PEDIMENTO").alias("status"))
    write_result(update_documents(t.incidents, linked), f"{target}/incidents")
    return links


def escalation_notices(spark: SparkSession, base: str, target: str | None = None, as_of: str = defaults.AS_OF) -> DataFrame:
    """Find the manager to inform of every escalated request. Writes one notice per
    manager (``notices``), its lines sorted by manager and urgency (``notice_lines``),
    and the requests that reach nobody."""
    t, target = Tables(spark, base), target or new_run_dir(spark, "notices")
    found = write_result(casework.escalation_notices(reg.conform_requests(t.work_requests), reg.conform_users(t.gov_users), as_of),
                         f"{target}/escalated")
    sent = found.filter(F.col("destinatario").isNotNull())
    write_result(sent.groupBy("destinatario").agg(F.count(F.lit(1)).alias("pedimentos"), F.max("dias_vencido").alias("dias_vencido")),
                 f"{target}/notices")
    write_result(sent.orderBy("destinatario", F.col("dias_vencido").desc(), "id_pedimento"), f"{target}/notice_lines")
    write_result(found.filter(F.col("destinatario").isNull()), f"{target}/unreached")
    return found

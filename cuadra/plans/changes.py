"""Change-feed jobs over the four registers.

``apply_register_changes`` conforms the stored register, applies the feed,
and publishes the new snapshot and the refused changes as one version named
after the last change it covers: the version folder is complete only when
Spark's commit marker is written, and a rerun over the same feed finds that
version already published and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import changes as chg
from cuadra.session import new_run_dir
from cuadra.sources import registers as reg
from cuadra.sources.sinks import publish_snapshot
from cuadra.sources.tables import Tables

SPECS = {"incidencias": chg.INCIDENTS, "pedimentos": chg.REQUESTS, "reglas": chg.RULES}
CONFORM = {"incidencias": reg.conform_incidents, "pedimentos": reg.conform_requests,
           "reglas": reg.conform_rules, "usuarios": reg.conform_users}
TABLE = {"incidencias": "incidents", "pedimentos": "work_requests", "reglas": "quality_rules",
         "usuarios": "gov_users"}


def apply_changes(register: str, stored_raw: DataFrame, changes: DataFrame, cache: bool = False) -> dict:
    stored = CONFORM[register](stored_raw)
    if register == "usuarios":
        return chg.apply_users(stored, changes, cache=cache)
    return chg.apply_keyed(SPECS[register], stored, changes, cache=cache)


def _fingerprint(df: DataFrame) -> str:
    """Tells whether the rows of a table changed, in whatever order they come."""
    n, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{n}x{int(total or 0) % (1 << 64):016x}"


def apply_register_changes(spark: SparkSession, base: str, register: str, target: str) -> dict:
    """Apply the feed to one register and publish snapshot and refusals."""
    t = Tables(spark, base)
    changes = t.register_changes
    out = apply_changes(register, getattr(t, TABLE[register]), changes, cache=True)
    version = f"{_fingerprint(getattr(t, TABLE[register]))}-{_fingerprint(changes.filter(F.col('register') == register))}"
    snap_path = publish_snapshot(out["snapshot"], f"{target}/{register}", version)
    ref_path = publish_snapshot(out["refusals"], f"{target}/{register}_refused", version)
    chg.release(out)
    out["published"] = spark.read.schema(out["snapshot"].schema).parquet(snap_path)
    out["published_refusals"] = spark.read.schema(out["refusals"].schema).parquet(ref_path)
    return out


def run_apply_incident_changes(spark: SparkSession, base: str) -> DataFrame:
    out = apply_register_changes(spark, base, "incidencias", new_run_dir(spark, "registers"))
    return out["published"].select("id_bitacora", "poliza_id_nk", "severidad", "status",
                                   "descripcion_error", "fec_deteccion", "fec_actualizacion", "activo")


def run_apply_request_changes(spark: SparkSession, base: str) -> DataFrame:
    out = apply_register_changes(spark, base, "pedimentos", new_run_dir(spark, "registers"))
    return out["published"].select("id_pedimento", "titulo", "id_pedimento_padre", "id_responsable",
                                   "status", "fec_inicio", "fec_fin", "activo", "fec_status")


def run_apply_rule_changes(spark: SparkSession, base: str) -> DataFrame:
    out = apply_register_changes(spark, base, "reglas", new_run_dir(spark, "registers"))
    return out["published"].select("id_incidencia", "nombre_funcion", "severidad", "status",
                                   "activo", "fec_status")


def run_apply_user_changes(spark: SparkSession, base: str) -> DataFrame:
    out = apply_register_changes(spark, base, "usuarios", new_run_dir(spark, "registers"))
    return out["published"].select("id_usuario", "nombre_completo", "rol_jerarquico", "status", "activo",
                                   F.size("responsabilidades").cast("int").alias("n_responsabilidades"),
                                   "fec_status")


def _raws(t: Tables) -> dict[str, DataFrame]:
    return {r: getattr(t, TABLE[r]) for r in TABLE}


def run_insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.insert_if_absent(_raws(t), t.register_changes)


def run_update_by_key(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.update_by_key(_raws(t), t.register_changes)


def run_soft_delete(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.soft_delete(_raws(t), t.register_changes)


def run_replace_upsert(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.replace_upsert(t.gov_users, t.register_changes)


def run_edit_responsibilities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.edit_responsibilities(reg.conform_users(t.gov_users), t.register_changes)


def run_status_change_stamp(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chg.status_change_stamp(t.incidents, t.register_changes)

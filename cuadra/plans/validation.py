"""Validation jobs: rule failures, and failures turned into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import ts_literal, wall_text
from cuadra.operators import rules
from cuadra.operators.metrics import REPROCESSED_STATUS
from cuadra.plans import defaults
from cuadra.plans.casework import update_documents
from cuadra.session import new_run_dir
from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.sources.sinks import path_exists, write_result
from cuadra.sources.tables import Tables

FAILURE_COLUMNS = ["row_id", "esquema", "tabla", "id_regla", "nombre_funcion", "severidad",
                   "poliza_id", "valor_incorrecto"]


def run_apply_rules(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rules.apply_rules(t.quality_rules, t.landed_rows).select(*FAILURE_COLUMNS)


def incident_documents(incidents: DataFrame) -> DataFrame:
    """New incidents as documents of the stored incident register: times as ISO
    text, the wrong and the suggested value in ``valores``, fields that a failure lacks null."""
    known = {"doc_id": F.col("id_bitacora"),
             "fec_deteccion": wall_text("fec_deteccion", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
             "valores": F.struct("valor_incorrecto", "valor_sugerido")}
    known |= {c: F.col(c) for c in incidents.columns if c not in known}
    return incidents.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in TABLE_SCHEMAS["incidents"]])


def add_incidents(failures: DataFrame, stored: DataFrame, target: str, as_of) -> DataFrame:
    """Append incidents for new ``failures`` to the stored incident register at
    ``target`` (ids already there or in ``stored`` are skipped, so a rerun appends
    nothing) and return the rows that were added."""
    spark, existing = failures.sparkSession, stored.select("doc_id")
    if path_exists(spark, target):
        existing = existing.unionByName(
            spark.read.schema(TABLE_SCHEMAS["incidents"]).parquet(target).select("doc_id"))
    new = rules.failures_to_incidents(failures, existing, ts_literal(as_of))
    # The new rows are materialised first: the append then never races the
    # read of ``target`` that decided which ids are new.
    staged = new_run_dir(spark, "staging")
    new.write.parquet(staged)
    added = spark.read.schema(new.schema).parquet(staged)
    incident_documents(added).write.mode("append").parquet(target)
    return added


def rule_failures_to_incidents_job(spark: SparkSession, base: str, target: str, as_of) -> DataFrame:
    """Validate the landed rows and add incidents for new failures at ``target``."""
    t = Tables(spark, base)
    failures = rules.apply_rules(t.quality_rules, t.landed_rows)
    return add_incidents(failures, t.incidents, target, as_of).drop("valor_sugerido")


def suggest_corrections(spark: SparkSession, base: str, as_of: str = defaults.AS_OF,
                        target: str | None = None) -> DataFrame:
    """Validate the landed rows, add incidents for new failures at ``target`` and
    return every failure with a value that would pass, where one can be told."""
    t, found = Tables(spark, base), new_run_dir(spark, "failures")
    failures = rules.apply_rules(t.quality_rules, t.landed_rows)
    failures.write.parquet(found)  # read twice: by the register and by the result
    failures = spark.read.schema(failures.schema).parquet(found)
    add_incidents(failures, t.incidents, target or new_run_dir(spark, "incidents"), as_of)
    return failures.select(rules.incident_id().alias("id_bitacora"), "row_id", "id_regla", "valor_incorrecto",
                           rules.suggested_value().alias("valor_sugerido"))


def revalidate_reload(checks: DataFrame, earlier: DataFrame, reloaded: DataFrame, stored: DataFrame,
                      target: str, as_of=defaults.AS_OF) -> DataFrame:
    """Validate landed rows again after a corrected reload.

    Returns every (row, rule) that fails in either load: closed if it now passes, else
    detected, and ``nueva`` if it passed before. Writes the incident register ``stored``
    with both loads' failures added and those that pass closed; other incidents stay."""
    before = write_result(rules.apply_rules(checks, earlier), f"{target}/earlier_failures")
    after = write_result(rules.apply_rules(checks, reloaded), f"{target}/reload_failures")
    pair = ["row_id", "id_regla"]
    both = (before.select(*pair, F.lit(True).alias("_before"))
            .join(after.select(*pair, F.lit(True).alias("_after")), pair, "full"))
    outcome = both.select(rules.incident_id().alias("id_bitacora"), *pair,
                          F.when(F.col("_after"), "DETECTADA").otherwise(REPROCESSED_STATUS).alias("status"),
                          F.col("_before").isNull().alias("nueva"))
    failures = before.unionByName(after.join(before.select(*pair), pair, "left_anti"))
    added = incident_documents(rules.failures_to_incidents(failures, stored.select("doc_id"), ts_literal(as_of)))
    closed = outcome.filter(F.col("status") == REPROCESSED_STATUS).select(
        F.col("id_bitacora").alias("doc_id"), "status", F.lit(False).alias("activo"),
        wall_text(ts_literal(as_of), "yyyy-MM-dd'T'HH:mm:ss").alias("fec_actualizacion"))
    write_result(update_documents(stored.unionByName(added), closed), f"{target}/incidents")
    return outcome


def run_rule_failures_to_incidents(spark: SparkSession, base: str, as_of: str = defaults.AS_OF,
                                   target: str | None = None) -> DataFrame:
    return rule_failures_to_incidents_job(spark, base, target or new_run_dir(spark, "incidents"), as_of)


def run_rule_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    failures = rules.apply_rules(t.quality_rules, t.landed_rows)
    return rules.rule_failure_rates(t.quality_rules, t.landed_rows, failures)

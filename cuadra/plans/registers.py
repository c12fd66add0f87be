"""Register jobs: loads, searches, hierarchy, housekeeping and metrics.

Each ``run_*`` function takes a session and the folder of stored tables and
returns the job's result. Searches registered here run with every parameter
unset (the whole register); the operators take the parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import hierarchy, metrics, registry, search
from cuadra.plans import defaults
from cuadra.session import new_run_dir
from cuadra.sources import registers as reg
from cuadra.sources.exports import (INCIDENT_EXPORT_COLUMNS, REQUEST_EXPORT_COLUMNS,
                                    RULE_EXPORT_COLUMNS, USER_EXPORT_COLUMNS, export_incidents_frame,
                                    export_requests_frame, export_rules_frame, export_users_frame)
from cuadra.sources.schemas import INCIDENT_MODEL, REQUEST_MODEL, RULE_MODEL, USER_MODEL
from cuadra.sources.sinks import path_exists, publish_snapshot, read_csv, write_csv
from cuadra.sources.tables import Tables


def _incidents(t: Tables) -> DataFrame:
    return reg.conform_incidents(t.incidents)


def _requests(t: Tables) -> DataFrame:
    return reg.conform_requests(t.work_requests)


def _raws(t: Tables) -> dict[str, DataFrame]:
    return {"incidencias": t.incidents, "pedimentos": t.work_requests,
            "reglas": t.quality_rules, "usuarios": t.gov_users}


# ------------------------------------------------------------------ loads

def load_register_job(spark: SparkSession, raw: DataFrame, register: str, target: str,
                      version: str) -> dict:
    """Conform one register, publish the conformed snapshot and quarantine
    under ``target`` as version ``version``, and return both."""
    loaders = {"incidencias": reg.load_incident_register, "pedimentos": reg.load_request_register,
               "reglas": reg.load_rule_register, "usuarios": reg.load_user_register}
    models = {"incidencias": INCIDENT_MODEL, "pedimentos": REQUEST_MODEL,
              "reglas": RULE_MODEL, "usuarios": USER_MODEL}
    conformed, quarantined = loaders[register](raw)
    path = publish_snapshot(conformed, f"{target}/{register}", version)
    qpath = publish_snapshot(quarantined, f"{target}/{register}_quarantine", version)
    return {"register": spark.read.schema(models[register]).parquet(path),
            "quarantine": spark.read.schema(quarantined.schema).parquet(qpath)}


def _load(spark: SparkSession, base: str, table: str, register: str) -> DataFrame:
    raw = getattr(Tables(spark, base), table)
    return load_register_job(spark, raw, register, new_run_dir(spark, "registers"),
                             "loaded")["register"]


def run_load_incident_register(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "incidents", "incidencias")


def run_load_request_register(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "work_requests", "pedimentos")


def run_load_rule_register(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "quality_rules", "reglas")


def run_load_user_register(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, "gov_users", "usuarios")


def run_register_scan(spark: SparkSession, base: str) -> DataFrame:
    return reg.register_key_mismatches(_raws(Tables(spark, base)))


def run_conform_records(spark: SparkSession, base: str) -> DataFrame:
    return reg.conform_records(_raws(Tables(spark, base)))


def run_validate_users(spark: SparkSession, base: str) -> DataFrame:
    return registry.validate_users(Tables(spark, base).gov_users)


# --------------------------------------------------------------- searches

def run_incident_search(spark: SparkSession, base: str) -> DataFrame:
    return search.incident_search(Tables(spark, base).incidents)


def run_incident_search_fields(spark: SparkSession, base: str) -> DataFrame:
    return search.incident_search_fields(Tables(spark, base).incidents)


def run_request_search(spark: SparkSession, base: str) -> DataFrame:
    return search.request_search(Tables(spark, base).work_requests)


def run_request_search_fields(spark: SparkSession, base: str) -> DataFrame:
    return search.request_search_fields(Tables(spark, base).work_requests)


def run_rule_search(spark: SparkSession, base: str) -> DataFrame:
    return search.rule_search(Tables(spark, base).quality_rules)


def run_rule_search_record(spark: SparkSession, base: str) -> DataFrame:
    return search.rule_search_record(Tables(spark, base).quality_rules)


def run_user_search(spark: SparkSession, base: str) -> DataFrame:
    return search.user_search(Tables(spark, base).gov_users)


def run_root_requests(spark: SparkSession, base: str) -> DataFrame:
    return search.root_requests(Tables(spark, base).work_requests)


def run_severity_order(spark: SparkSession, base: str) -> DataFrame:
    return search.severity_order(Tables(spark, base).incidents)


def match_counts(t: Tables, params: dict | None = None) -> DataFrame:
    """Result size of each standard search for one parameter set per search
    (``params[search_name]``; unset searches return the whole register)."""
    p = params or {}
    counts = {
        "incident_search": search.incident_search_predicates(**p.get("incident_search", {})),
        "incident_search_fields": search.incident_search_fields_predicates(
            **p.get("incident_search_fields", {})),
        "request_search": search.request_search_predicates(**p.get("request_search", {})),
        "request_search_fields": search.request_search_fields_predicates(
            **p.get("request_search_fields", {})),
        "rule_search": search.rule_search_predicates(**p.get("rule_search", {})),
        "rule_search_record": search.rule_search_record_predicates(
            t.quality_rules, **p.get("rule_search_record", {})),
        "user_search": search.user_search_predicates(t.gov_users, **p.get("user_search", {})),
    }
    tables = {"incident_search": t.incidents, "incident_search_fields": t.incidents,
              "request_search": t.work_requests, "request_search_fields": t.work_requests,
              "rule_search": t.quality_rules, "rule_search_record": t.quality_rules,
              "user_search": t.gov_users}
    parts = []
    for name, preds in counts.items():
        cond = search._and(preds)
        cnt = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        parts.append(tables[name].agg(cnt.cast("long").alias("matches"))
                     .select(F.lit(name).alias("search"), "matches"))
    closure = search_with_ancestors(t.work_requests, p.get("request_search_fields", {}))
    parts.append(closure.agg(F.count(F.lit(1)).alias("matches"))
                 .select(F.lit("request_search_with_ancestors").alias("search"), "matches"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_match_counts(spark: SparkSession, base: str) -> DataFrame:
    return match_counts(Tables(spark, base))


# -------------------------------------------------------------- hierarchy

def search_with_ancestors(requests: DataFrame, params: dict | None = None) -> DataFrame:
    """Browser request search plus every ancestor of its matches. With no
    predicate every request matches, and ancestors are requests too, so the
    closure is the register itself and no walk is needed."""
    params = params or {}
    if not search.request_search_fields_predicates(**params):
        return requests.select(F.col("doc_id").alias("id_pedimento"), F.lit(True).alias("es_match"))
    return hierarchy.ancestor_closure(requests, search.request_search_fields(requests, **params))


def run_ancestor_closure(spark: SparkSession, base: str) -> DataFrame:
    return search_with_ancestors(Tables(spark, base).work_requests)


def run_tree_flatten(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.tree_flatten(Tables(spark, base).work_requests)


def run_request_tree_integrity(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.request_tree_integrity(Tables(spark, base).work_requests)


def run_manager_chain(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.manager_chain(Tables(spark, base).gov_users)


def run_period_containment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hierarchy.period_containment(_requests(t), reg.requests_with_defaults(t.work_requests))


def run_inherit_from_parent(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hierarchy.inherit_from_parent(_requests(t), reg.requests_with_defaults(t.work_requests))


def run_schedule_projection(spark: SparkSession, base: str) -> DataFrame:
    return metrics.schedule_projection(_requests(Tables(spark, base)))


# ----------------------------------------------------------- housekeeping

def run_comment_thread(spark: SparkSession, base: str) -> DataFrame:
    return registry.comment_thread(Tables(spark, base).request_comments)


def comment_append_job(spark: SparkSession, submitted: DataFrame, target: str, as_of) -> DataFrame:
    """Append the new non-blank comments to the stored comment table at
    ``target``: rows whose id is already stored are left alone, earlier
    files are never rewritten, and a rerun appends nothing."""
    new = registry.comment_append(submitted, as_of)
    if path_exists(spark, target):
        stored = spark.read.schema(new.schema).parquet(target)
        new = new.join(stored.select("id_comentario"), "id_comentario", "left_anti")
    staged = new_run_dir(spark, "staging")
    new.write.parquet(staged)
    spark.read.schema(new.schema).parquet(staged).write.mode("append").parquet(target)
    return spark.read.schema(new.schema).parquet(target)


def run_comment_append(spark: SparkSession, base: str) -> DataFrame:
    return comment_append_job(spark, Tables(spark, base).request_comments,
                              new_run_dir(spark, "comments"), defaults.AS_OF)


def run_tag_normalize(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.tag_normalize(t.quality_rules, t.gov_users)


def run_responsibility_summary(spark: SparkSession, base: str) -> DataFrame:
    return registry.responsibility_summary(reg.conform_users(Tables(spark, base).gov_users))


def run_dangling_references(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.dangling_references(t.incidents, t.work_requests, t.request_comments, t.gov_users)


def run_next_folio(spark: SparkSession, base: str) -> DataFrame:
    return registry.next_folio(Tables(spark, base).work_requests, defaults.FOLIO_YEARS)


def run_assign_folios(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.assign_folios(t.work_requests, t.register_changes)


def run_time_stamped_ids(spark: SparkSession, base: str) -> DataFrame:
    return registry.time_stamped_ids(Tables(spark, base).register_changes)


def run_incident_age(spark: SparkSession, base: str) -> DataFrame:
    return metrics.incident_age(Tables(spark, base).incidents, defaults.AS_OF)


# ---------------------------------------------------------------- metrics

def run_deadline_status(spark: SparkSession, base: str) -> DataFrame:
    return metrics.deadline_status(_requests(Tables(spark, base)), defaults.AS_OF).select(
        "id_pedimento", "escala", "semaforo")


def run_dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metrics.dashboard_kpis(_requests(t), _incidents(t), defaults.AS_OF)


def run_attention_time_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.attention_time_trend(_incidents(Tables(spark, base)))


def run_remediation_rate(spark: SparkSession, base: str) -> DataFrame:
    return metrics.remediation_rate(_incidents(Tables(spark, base)))


def run_incidents_by_branch(spark: SparkSession, base: str) -> DataFrame:
    return metrics.incidents_by_branch(Tables(spark, base).incidents)


def run_requests_by_status(spark: SparkSession, base: str) -> DataFrame:
    return metrics.requests_by_status(_requests(Tables(spark, base)))


def run_incidents_by_phase(spark: SparkSession, base: str) -> DataFrame:
    return metrics.incidents_by_phase(_incidents(Tables(spark, base)))


def run_owner_workload(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metrics.owner_workload(_requests(t), _incidents(t), defaults.AS_OF)


def run_dashboard_rollup(spark: SparkSession, base: str) -> DataFrame:
    return metrics.dashboard_rollup(Tables(spark, base).incidents)


# ---------------------------------------------------------------- exports

def export_job(spark: SparkSession, frame: DataFrame, columns: list[str], path: str,
               quote_all: bool = False) -> DataFrame:
    """Write ``frame`` as RFC 4180 CSV at ``path`` and return it read back."""
    from pyspark.sql.types import StringType, StructField, StructType
    write_csv(frame, path, quote_all=quote_all)
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    back = read_csv(spark, path, schema)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def run_export_incidents(spark: SparkSession, base: str) -> DataFrame:
    frame = export_incidents_frame(_incidents(Tables(spark, base)), defaults.AS_OF)
    return export_job(spark, frame, INCIDENT_EXPORT_COLUMNS, new_run_dir(spark, "export-incidents"))


def run_export_requests(spark: SparkSession, base: str) -> DataFrame:
    frame = export_requests_frame(_requests(Tables(spark, base)))
    return export_job(spark, frame, REQUEST_EXPORT_COLUMNS, new_run_dir(spark, "export-requests"))


def run_export_rules(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Export the rules that ``filters`` select, all without any; they are those
    of the rule search. As there, a rule without an active flag is inactive."""
    rules = search.matching_rules(Tables(spark, base).quality_rules, **filters)
    frame = export_rules_frame(reg.conform_rules(rules.fillna(False, "activo")))
    return export_job(spark, frame, RULE_EXPORT_COLUMNS, new_run_dir(spark, "export-rules"))


def run_export_users(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Export the users that ``filters`` select, all without any; they are those
    of the user search. As there, a user without an active flag is inactive."""
    users = search.matching_users(Tables(spark, base).gov_users, **filters)
    frame = export_users_frame(reg.conform_users(users.fillna(False, "activo")))
    return export_job(spark, frame, USER_EXPORT_COLUMNS, new_run_dir(spark, "export-users"), quote_all=True)

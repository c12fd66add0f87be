"""Validation rules evaluated on the landed rows.

A rule names a check (``nombre_funcion``) and a scope (line, branch,
sub-branch, product; blank means any). Each landed row is checked once per
known check, in one pass over the table; only failing (row, check) pairs
are exploded and joined to the rules of that check on equal keys (the
scope wildcards become key variants), so the work is one scan plus an
equi-join on the (few) failures. The rule register is broadcast only after
its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.dates import period_of_schema
from cuadra.functions.joins import broadcast_if_small
from cuadra.functions.text import is_blank, trim_spaces_tabs, trim_white

# Branch catalogue of the ramo check, and the policy id format.
BRANCH_CATALOGUE = ["VIDA", "GMM", "AUTOS", "DAÑOS"]
POLICY_PATTERN = r"^POL-[0-9]{8}\z"
# Valid tax-id lengths.
RFC_LENGTHS = [12, 13]


def _month_end(esquema: Column) -> Column:
    return F.last_day(F.try_to_date(F.concat(period_of_schema(esquema), F.lit("01")), "yyyyMMdd"))


def check_failures() -> dict[str, tuple[Column, Column]]:
    """Known checks: name -> (fails, checked value as text)."""
    rfc, pol, prima = F.col("rfc"), F.col("poliza_id"), F.col("prima_centavos")
    emision, prod, ramo = F.col("fec_emision"), F.col("cve_producto"), F.col("ramo")
    return {
        "fn_rfc_longitud": (rfc.isNull() | ~F.char_length(rfc).isin(RFC_LENGTHS), rfc),
        "fn_poliza_formato": (~F.coalesce(pol.rlike(POLICY_PATTERN), F.lit(False)), pol),
        "fn_prima_positiva": (prima.isNull() | (prima <= 0), prima.cast("string")),
        "fn_emision_en_periodo": (emision.isNull()
                                  | F.coalesce(emision > _month_end(F.col("esquema")), F.lit(False)),
                                  F.date_format(emision, "yyyy-MM-dd")),
        "fn_producto_informado": (is_blank(prod), prod),
        "fn_ramo_catalogo": (~F.coalesce(ramo.isin(BRANCH_CATALOGUE), F.lit(False)), ramo),
    }


def active_rules(rules: DataFrame) -> DataFrame:
    """Active: activo true, or activo null and status (trimmed, upper) ACTIVO."""
    status_active = F.coalesce(F.upper(trim_white("status")) == "ACTIVO", F.lit(False))
    active = F.coalesce(F.col("activo"), status_active)
    return rules.filter(active & F.col("nombre_funcion").isin(list(check_failures())))


# Scope fields of a rule and the landed-row fields they are compared with.
SCOPE_FIELDS = [("linea_producto", "linea_negocio"), ("ramo", "ramo"), ("subramo", "subramo"),
                ("cve_producto", "cve_producto")]


def rule_scope_keys(rules: DataFrame) -> DataFrame:
    """Each rule's scope as join keys: per field a flag "any" (blank) and
    the required value (null when any)."""
    out = rules
    for i, (rule_col, _) in enumerate(SCOPE_FIELDS):
        out = (out.withColumn(f"_a{i}", is_blank(rule_col))
               .withColumn(f"_v{i}", F.when(is_blank(rule_col), F.lit(None).cast("string"))
                           .otherwise(F.col(rule_col))))
    return out


def row_scope_variants(df: DataFrame) -> DataFrame:
    """Each row once per way a rule can scope it (every field either "any"
    or the row's own value): sixteen variants, exactly one of which has the
    key of any rule whose scope the row is in. Rules then join on equal
    keys, with no comparison of every row against every rule."""
    variants = []
    for mask in range(1 << len(SCOPE_FIELDS)):
        parts = []
        for i, (_, row_col) in enumerate(SCOPE_FIELDS):
            anyf = bool(mask >> i & 1)
            parts += [F.lit(anyf).alias(f"_a{i}"),
                      (F.lit(None).cast("string") if anyf else F.col(row_col)).alias(f"_v{i}")]
        variants.append(F.struct(*parts))
    keys = [c for i in range(len(SCOPE_FIELDS)) for c in (f"_a{i}", f"_v{i}")]
    return df.withColumn("_k", F.explode(F.array(*variants))).select(
        "*", *[F.col(f"_k.{c}").alias(c) for c in keys]).drop("_k")


def _scope_join(rows: DataFrame, rules: DataFrame, extra_keys: list[str]) -> DataFrame:
    cond = [rows[k] == rules[k] for k in extra_keys]
    for i in range(len(SCOPE_FIELDS)):
        cond += [rows[f"_a{i}"] == rules[f"_a{i}"], rows[f"_v{i}"].eqNullSafe(rules[f"_v{i}"])]
    joined = rows.join(rules, cond)
    drop = [rules[k] for k in extra_keys] + [rules[f"_{x}{i}"] for i in range(len(SCOPE_FIELDS))
                                             for x in "av"]
    drop += [rows[f"_{x}{i}"] for i in range(len(SCOPE_FIELDS)) for x in "av"]
    for c in drop:
        joined = joined.drop(c)
    return joined


def apply_rules(rules: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """One row per distinct (row_id, rule) where an active rule in scope fails.

    Landed rows with the same row_id are copies, so the failing (row, check)
    pairs are made distinct before the join (the smallest set to shuffle);
    each rule has one check, so the join then yields one row per
    (row_id, rule)."""
    checks = check_failures()
    failing = F.array_compact(F.array(*[
        F.when(fails, F.struct(F.lit(name).alias("fn"), value.alias("valor")))
        for name, (fails, value) in checks.items()]))
    failures = (landed_rows.select("row_id", "esquema", "tabla", "poliza_id", "linea_negocio",
                                   "ramo", "subramo", "cve_producto", F.explode(failing).alias("_f"))
                .select("*", F.col("_f.fn").alias("nombre_funcion"),
                        F.col("_f.valor").alias("valor_incorrecto")).drop("_f")
                .distinct())
    r = rule_scope_keys(active_rules(rules)).select(
        F.col("doc_id").alias("id_regla"), "nombre_funcion", F.col("severidad").alias("_sev"),
        F.col("descripcion").alias("_r_desc"), *[f"_{x}{i}" for i in range(len(SCOPE_FIELDS)) for x in "av"])
    scoped = _scope_join(row_scope_variants(failures), broadcast_if_small(r), ["nombre_funcion"])
    return scoped.select("row_id", "esquema", "tabla", "id_regla", "nombre_funcion",
                         F.col("_sev").alias("severidad"), "poliza_id", "valor_incorrecto",
                         F.col("_r_desc").alias("descripcion"))


# Most characters to insert, delete or replace for a catalogue entry to be suggested.
MAX_EDITS = 2


def suggested_value(check: str = "nombre_funcion", wrong: str = "valor_incorrecto") -> Column:
    """A value that would pass the check that ``wrong`` failed, or null.

    The value without spaces and tabs at its ends and in upper case is suggested where
    it passes. A branch becomes the catalogue's entry that takes the fewest edits, if
    they are few and no other entry is as near."""
    clean = F.upper(trim_spaces_tabs(wrong))
    near = F.array_sort(F.array(*[F.struct(F.levenshtein(clean, F.lit(b)).alias("edits"), F.lit(b).alias("branch"))
                                  for b in BRANCH_CATALOGUE]))
    single = (clean != "") & (near[0]["edits"] <= MAX_EDITS) & (near[0]["edits"] < near[1]["edits"])
    return (F.when((F.col(check) == "fn_rfc_longitud") & F.char_length(clean).isin(RFC_LENGTHS), clean)
            .when((F.col(check) == "fn_poliza_formato") & clean.rlike(POLICY_PATTERN), clean)
            .when((F.col(check) == "fn_ramo_catalogo") & single, near[0]["branch"]))


def incident_id() -> Column:
    """The id of the incident that a rule's failure on a row opens."""
    return F.concat(F.lit("INC-"), F.col("id_regla"), F.lit("-"), F.col("row_id").cast("string"))


def failures_to_incidents(failures: DataFrame, existing_ids: DataFrame, as_of_col: Column) -> DataFrame:
    """New incidents for failures whose id is not already an incident, with the
    wrong value and, where there is one, a value that would pass."""
    new = failures.select(
        incident_id().alias("id_bitacora"),
        F.col("poliza_id").alias("poliza_id_nk"), "severidad",
        F.lit("DETECTADA").alias("status"), F.lit("MIT_VALIDACION").alias("fase_proceso"),
        as_of_col.alias("fec_deteccion"),
        F.when(is_blank("descripcion"), F.col("nombre_funcion")).otherwise(F.col("descripcion"))
        .alias("descripcion_error"),
        "valor_incorrecto", F.lit(True).alias("activo"), suggested_value().alias("valor_sugerido"))
    return new.join(existing_ids.select(F.col("doc_id").alias("id_bitacora")), "id_bitacora", "left_anti")


def rule_failure_rates(rules: DataFrame, landed_rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Per active rule and period: distinct rows in the rule's scope, distinct
    failing rows, and the failure rate.

    Rows are first counted per (period, line, branch, sub-branch, product),
    a small table, and only those counts meet the rules, by equal scope
    keys; no landed row is paired with a rule.
    """
    scope_cols = ["linea_negocio", "ramo", "subramo", "cve_producto"]
    per_scope = (landed_rows.select("esquema", "row_id", *scope_cols).distinct()
                 .groupBy("esquema", *scope_cols).agg(F.count(F.lit(1)).alias("_rows")))
    r = rule_scope_keys(active_rules(rules)).select(
        F.col("doc_id").alias("id_regla"), "nombre_funcion",
        *[f"_{x}{i}" for i in range(len(SCOPE_FIELDS)) for x in "av"])
    in_scope = (_scope_join(row_scope_variants(per_scope), broadcast_if_small(r), [])
                .groupBy("esquema", "id_regla", "nombre_funcion")
                .agg(F.sum("_rows").cast("long").alias("filas")))
    failing = failures.groupBy("esquema", "id_regla").agg(F.count(F.lit(1)).alias("fallas"))  # a row fails a rule once
    return (in_scope.join(failing, ["esquema", "id_regla"], "left")
            .select("esquema", "id_regla", "nombre_funcion", "filas",
                    F.coalesce("fallas", F.lit(0)).cast("long").alias("fallas"),
                    (F.coalesce("fallas", F.lit(0)) / F.col("filas")).cast("double").alias("tasa")))

"""Who takes care of open incidents and late requests, and which requests remedy incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.formatting import folio
from cuadra.functions.ranking import global_position, position_within_groups
from cuadra.functions.text import null_as_empty
from cuadra.operators.hierarchy import ancestor_chains
from cuadra.operators.metrics import as_of_date, deadline_status, open_incident
from cuadra.operators.registry import next_folio
from cuadra.operators.rules import SCOPE_FIELDS, row_scope_variants

# Values of a responsibility's field that cover everything.
COVERS_ALL = ["General", ""]
SCOPE = [field for _, field in SCOPE_FIELDS]


def _same_scope(a: DataFrame, b: DataFrame, columns: list[str]) -> list:
    return [a[c].eqNullSafe(b[c]) for c in columns]


def responsible_users(scopes: DataFrame, users: DataFrame) -> DataFrame:
    """Each business scope with ``candidatos``: the ids, in order, of the users with a
    responsibility that covers it; only those with a principal one, if there are any.

    Scopes and responsibilities meet on equal keys. A list is as long as the staff at most."""
    duty = users.select("id_usuario", F.explode("responsabilidades").alias("_r"))
    keys = []
    for i, field in enumerate(SCOPE):
        everything = F.col(f"_r.{field}").isin(COVERS_ALL)
        keys += [everything.alias(f"_a{i}"), F.when(~everything, F.col(f"_r.{field}")).alias(f"_v{i}")]
    duty = duty.select(*keys, "id_usuario", F.col("_r.es_principal").alias("_p"))
    wanted = row_scope_variants(scopes)
    pairs = wanted.join(duty, _same_scope(wanted, duty, [f"_{x}{i}" for i in range(len(SCOPE)) for x in "av"]))
    found = (pairs.groupBy(*SCOPE, "id_usuario").agg(F.max("_p").alias("_p"))
             .groupBy(*SCOPE).agg(F.max("_p").alias("_any"), F.collect_list(F.struct("id_usuario", "_p")).alias("_u")))
    chosen = F.filter("_u", lambda u: u["_p"] | ~F.col("_any"))
    return found.select(*SCOPE, F.sort_array(F.transform(chosen, lambda u: u["id_usuario"])).alias("candidatos"))


def assign_incidents(incidents: DataFrame, users: DataFrame) -> DataFrame:
    """A user for every open incident without one (both inputs conformed). Incidents with
    the same candidates are dealt out in turn, by ascending id."""
    waiting = (incidents.filter(open_incident() & (null_as_empty("usuario_atencion") == ""))
               .withColumnRenamed("sub_ramo", "subramo").select("id_bitacora", *SCOPE))
    teams = responsible_users(waiting.select(*SCOPE).distinct(), users.filter("activo"))
    teams = teams.withColumn("_team", F.sha2(F.to_json("candidatos"), 256))
    placed = waiting.join(teams, _same_scope(waiting, teams, SCOPE), "left").select(waiting["*"], "_team")
    turns = position_within_groups(placed, ["_team"], [F.col("id_bitacora").asc()], "_turn")
    members = teams.select("_team", "candidatos").distinct()
    size = F.coalesce(F.size("candidatos"), F.lit(0))
    return turns.join(members, "_team", "left").select(
        "id_bitacora", *SCOPE, F.when(F.col("candidatos").isNull(), 0).otherwise(size).cast("int").alias("candidatos"),
        F.when(F.col("candidatos").isNotNull(),
               F.try_element_at("candidatos", ((F.col("_turn") - 1) % size + 1).cast("int"))).alias("asignado"))


def remediation_requests(incidents: DataFrame, requests_raw: DataFrame, year: int) -> DataFrame:
    """Detected incidents that no stored request covers, each with the id of the new
    request for its business line and branch."""
    named = F.when(F.col("id_pedimento_ref") != "", F.col("id_pedimento_ref")).alias("_ref")
    line_branch = [null_as_empty(c).alias(c) for c in ("linea_negocio", "ramo")]
    uncovered = (incidents.filter(F.col("activo") & (F.col("status") == "DETECTADA")).select("id_bitacora", *line_branch, named)
                 .join(requests_raw.select(F.col("doc_id").alias("_ref")), "_ref", "left_anti"))
    taken = next_folio(requests_raw, [year]).first().max_seq
    groups = uncovered.select("linea_negocio", "ramo").distinct()
    numbered = global_position(groups, [F.col("linea_negocio"), F.col("ramo")], "_n")
    new = numbered.select("linea_negocio", "ramo", folio(F.lit(year), F.col("_n") + taken).alias("id_pedimento"))
    return uncovered.join(new, ["linea_negocio", "ramo"]).select("id_bitacora", "id_pedimento", "linea_negocio", "ramo")


def escalation_notices(requests: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Every request past its escalation date with the first active manager above its
    owner (both inputs conformed)."""
    late = deadline_status(requests, as_of).filter(F.col("semaforo") == "ESCALADO")
    lines = ancestor_chains(users.select(F.col("id_usuario").alias("id"), F.col("id_reporta_a").alias("parent")))
    owners = late.select(F.col("id_responsable").alias("id")).distinct()
    above = lines.join(owners, "id", "left_semi").select("id", F.posexplode("anc").alias("_up", "_manager"))
    active = users.filter("activo").select(F.col("id_usuario").alias("_manager"))
    nearest = above.join(active, "_manager").groupBy(F.col("id").alias("id_responsable")).agg(
        F.min_by("_manager", "_up").alias("destinatario"), (F.min("_up") + 1).cast("int").alias("niveles"))
    return late.join(nearest, "id_responsable", "left").select(
        "id_pedimento", F.col("id_responsable").alias("responsable"), "destinatario", "niveles",
        F.datediff(as_of_date(as_of), "escala").cast("int").alias("dias_vencido"))

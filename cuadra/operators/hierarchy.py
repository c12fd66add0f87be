"""Parent links walked as Spark jobs: request trees and reporting lines.

``ancestor_chains`` finds, for every node, the list of its ancestors
(nearest first) by pointer doubling: each round joins every unfinished node
to the node at the far end of its known chain and appends that node's
chain, so chains double in length per round and a chain of depth ``d``
needs about ``log2(d)`` rounds, not ``d``. Each round is written to the shared
checkpoint folder and read back, which cuts the lineage (the plan would
otherwise double per round) and keeps finished rounds on shared storage. Cycles stop
the walk: a chain ends at the first repeat.

The join key of a round is the far end of each chain; many nodes of one
big tree converge on the same far end, which AQE's skew-join handling
splits (the other side has exactly one row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.ranking import global_position
from cuadra.session import new_run_dir

# States of a chain: still walking, ended at a node without parent, ended at
# a node whose parent id names nothing, or ran into a repeat.
OPEN, ROOT, MISSING, CYCLE = "open", "root", "missing", "cycle"

# Safety stop: doubling reaches depth 2**64 long before this many rounds.
MAX_ROUNDS = 64


def ancestor_chains(edges: DataFrame) -> DataFrame:
    """``edges(id, parent)`` with unique ids to ``(id, parent, anc, state,
    on_cycle)``.

    ``anc``: the ancestors reached by following parents until a node with a
    null or empty parent (state ``root``), a parent id that names no node
    (state ``missing``) or a repeat (state ``cycle``); distinct, nearest
    first, never the node itself. ``on_cycle``: following parents returns
    to the node.

    Finished nodes never change again, so each round writes only the nodes
    it advanced, split by state; the far-end lookup reads every finished
    part plus the current open part. Whether anything is still open is a
    file-listing check, not a Spark job.
    """
    spark = edges.sparkSession
    work = new_run_dir(spark, "ancestor-rounds")
    ids = edges.select(F.col("id").alias("_known"))
    e = edges.join(ids, edges["parent"] == ids["_known"], "left")
    no_parent = F.col("parent").isNull() | (F.col("parent") == "")
    self_loop = F.col("parent") == F.col("id")
    state = (F.when(no_parent, ROOT).when(F.col("_known").isNull(), MISSING)
             .when(self_loop, CYCLE).otherwise(OPEN))
    first = e.select(
        "id", "parent",
        F.when(state == OPEN, F.array(F.col("parent"))).otherwise(
            F.array().cast("array<string>")).alias("anc"),
        state.alias("state"),
        F.coalesce(self_loop & ~no_parent, F.lit(False)).alias("on_cycle"))
    schema = first.schema
    done, open_path = _write_round(first, f"{work}/round=0")
    for step in range(1, MAX_ROUNDS + 1):
        if open_path is None:
            return _read(spark, schema, done)
        walking = _read(spark, schema, [open_path]).withColumn(
            "_tip", F.try_element_at("anc", F.lit(-1)))
        far = _read(spark, schema, done + [open_path]).select(
            F.col("id").alias("_t"), F.col("anc").alias("_tanc"), F.col("state").alias("_tstate"))
        stepped = walking.join(far, walking["_tip"] == far["_t"], "inner")
        seq = F.concat(F.array(F.col("id")), F.col("anc"), F.col("_tanc"))
        distinct = F.array_distinct(seq)
        repeat = F.size(distinct) < F.size(seq)
        returns = F.array_contains(F.concat(F.col("anc"), F.col("_tanc")), F.col("id"))
        advanced = stepped.select(
            "id", "parent", F.slice(distinct, 2, F.size(distinct)).alias("anc"),
            F.when(repeat, CYCLE).otherwise(F.col("_tstate")).alias("state"),
            (F.col("on_cycle") | returns).alias("on_cycle"))
        finished, open_path = _write_round(advanced, f"{work}/round={step}")
        done = done + finished
    raise RuntimeError("ancestor walk did not finish")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_round(df: DataFrame, path: str) -> tuple[list[str], str | None]:
    """Write one round to the shared folder split by state; return the
    finished parts and the open part (None when nothing is open). The next
    round's plan starts at a file scan, and a lost executor costs at most
    the current round."""
    df.withColumn("_part", F.col("state")).write.partitionBy("_part").parquet(path)
    spark = df.sparkSession
    finished = [f"{path}/_part={s}" for s in (ROOT, MISSING, CYCLE) if _exists(spark, f"{path}/_part={s}")]
    open_part = f"{path}/_part={OPEN}"
    return finished, (open_part if _exists(spark, open_part) else None)


def _read(spark, schema, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def request_edges(requests: DataFrame) -> DataFrame:
    """Parent of a request: the request whose doc_id equals
    ``id_pedimento_padre`` exactly (no trimming)."""
    return requests.select(F.col("doc_id").alias("id"), F.col("id_pedimento_padre").alias("parent"))


def ancestor_closure(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches (``id_pedimento``) plus every request reached by following
    parents from them; ``es_match`` marks the direct matches."""
    chains = ancestor_chains(request_edges(requests))
    matched = chains.join(matches.select(F.col("id_pedimento").alias("id")), "id", "left_semi")
    direct = matched.select(F.col("id").alias("id_pedimento"), F.lit(True).alias("_m"))
    ancestors = matched.select(F.explode("anc").alias("id_pedimento"), F.lit(False).alias("_m"))
    return (direct.unionByName(ancestors).groupBy("id_pedimento")
            .agg(F.max("_m").alias("es_match")))


def tree_flatten(requests: DataFrame, collapsed: list[str] | None = None) -> DataFrame:
    """Depth-first pre-order of the request forest (roots and siblings by
    ascending id), with level, child flag and 1-based position; descendants
    of collapsed nodes are hidden, requests never reached from a root are
    left out. Pre-order is the order of the root-to-node id paths."""
    chains = ancestor_chains(request_edges(requests)).filter(F.col("state") == ROOT)
    parents = requests.select(F.col("id_pedimento_padre").alias("id")).distinct()
    shown = chains
    if collapsed:
        hidden = F.exists("anc", lambda a: a.isin(list(collapsed)))
        shown = chains.filter(~hidden)
    flat = (shown.join(parents.withColumn("tiene_hijos", F.lit(True)), "id", "left")
            .select(F.col("id").alias("id_pedimento"), F.size("anc").cast("int").alias("nivel"),
                    F.coalesce("tiene_hijos", F.lit(False)).alias("tiene_hijos"),
                    F.concat(F.reverse("anc"), F.array(F.col("id"))).alias("_path")))
    return global_position(flat, [F.col("_path")], "posicion").drop("_path")


def request_tree_integrity(requests: DataFrame) -> DataFrame:
    """Every request the tree cannot show, with the first problem found:
    self_parent, orphan, cycle (on a cycle of two or more) or broken_chain
    (leads to an orphan or a cycle it is not part of; ``raiz_rota`` names
    the first such request on its chain)."""
    chains = ancestor_chains(request_edges(requests))
    bad = chains.filter(F.col("state") != ROOT)
    ids = requests.select(F.col("doc_id").alias("_known"))
    with_known = bad.join(ids, bad["parent"] == ids["_known"], "left")
    self_parent = F.col("parent") == F.col("id")
    orphan = F.col("_known").isNull()
    problema = (F.when(self_parent, "self_parent").when(orphan, "orphan")
                .when(F.col("on_cycle"), "cycle").otherwise("broken_chain"))
    classified = with_known.select("id", "anc", "state", problema.alias("problema"))
    # For a chain into a cycle, the first cycle member is the parent of the
    # chain's last element; for a chain to an orphan, its last element.
    last_parent = chains.select(F.col("id").alias("_last"), F.col("parent").alias("_lp"))
    tail = F.try_element_at("anc", F.lit(-1))
    joined = classified.join(last_parent, tail == last_parent["_last"], "left")
    raiz = F.when(F.col("problema") != "broken_chain", F.lit(None).cast("string")) \
        .when(F.col("state") == MISSING, tail).otherwise(F.col("_lp"))
    return joined.select(F.col("id").alias("id_pedimento"), "problema", raiz.alias("raiz_rota"))


def manager_chain(users: DataFrame) -> DataFrame:
    """Each user's reporting line walked to its top: distinct managers
    reached, the last user reached, and ok / roto (missing id) / ciclo."""
    edges = users.select(F.col("doc_id").alias("id"), F.col("id_reporta_a").alias("parent"))
    chains = ancestor_chains(edges)
    estado = (F.when(F.col("state") == ROOT, "ok").when(F.col("state") == MISSING, "roto")
              .otherwise("ciclo"))
    return chains.select(F.col("id").alias("id_usuario"), F.size("anc").cast("int").alias("niveles"),
                         F.when(F.size("anc") > 0, F.try_element_at("anc", F.lit(-1)))
                         .otherwise(F.col("id")).alias("cima"), estado.alias("estado"))


def _parent_join(requests: DataFrame, stored: DataFrame) -> DataFrame:
    parents = stored.select(*[F.col(c).alias(f"p_{c}") for c in requests.columns])
    return requests.join(parents, requests["id_pedimento_padre"] == parents["p_id_pedimento"], "left")


def period_containment(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests whose dates fall outside their direct parent's (inclusive
    bounds; a null date violates nothing). ``requests`` is conformed; parents
    are looked up in ``stored``, which also has requests without a title."""
    j = _parent_join(requests, stored).filter(F.col("p_id_pedimento").isNotNull())
    early = F.coalesce(F.col("fec_inicio") < F.col("p_fec_inicio"), F.lit(False))
    late = F.coalesce(F.col("fec_fin") > F.col("p_fec_fin"), F.lit(False))
    return j.filter(early | late).select("id_pedimento", F.col("p_id_pedimento").alias("id_padre"),
                                         early.alias("starts_early"), late.alias("ends_late"))


def inherit_from_parent(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Line and branch taken from the direct parent when it exists (even
    blank); only one level, the parent's own inheritance is not applied.
    Tables as in ``period_containment``."""
    j = _parent_join(requests, stored)
    found = F.col("p_id_pedimento").isNotNull()
    return j.select("id_pedimento",
                    F.when(found, F.col("p_linea_negocio")).otherwise(F.col("linea_negocio"))
                    .alias("linea_negocio"),
                    F.when(found, F.col("p_ramo")).otherwise(F.col("ramo")).alias("ramo"),
                    found.alias("heredado"))



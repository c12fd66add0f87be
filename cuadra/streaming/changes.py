"""The register change feed applied continuously.

Spark's streaming state tells exact resends apart: it keeps, for every content of a
change, the first one that came and when. Each micro-batch (the feed arrives in
change_id order) then

1. writes the changes that are new in it;
2. applies them to the newest snapshot of each register with the same set-at-a-time
   rules as the batch jobs;
3. publishes the new snapshots, the refused changes (quarantine) and what it applied to
   each document; the four registers are independent and their Spark jobs run side by
   side, and a register the batch does not touch keeps its newest snapshot.
A replayed batch finds or repeats its own versions from the same predecessors, so
nothing is applied twice or lost across restarts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.operators import changes as chg
from cuadra.sources.schemas import (INCIDENT_MODEL, REQUEST_MODEL, RULE_MODEL, TABLE_SCHEMAS,
                                    USER_MODEL)
from cuadra.streaming.versions import all_versions, latest, write_version

REGISTERS = ["incidencias", "pedimentos", "reglas", "usuarios"]
MODELS = {"incidencias": INCIDENT_MODEL, "pedimentos": REQUEST_MODEL, "reglas": RULE_MODEL,
          "usuarios": USER_MODEL}
KEYS = {"incidencias": "id_bitacora", "pedimentos": "id_pedimento", "reglas": "id_incidencia",
        "usuarios": "id_usuario"}
NEW = "new_changes"
STATS = "document_stats"
QUARANTINE = "refused_changes"
STATS_SCHEMA = "registro string, doc_id string, last_change_id bigint, applied bigint"
REFUSED_SCHEMA = "change_id bigint, registro string, doc_id string, action string, reason string"


def without_resends(changes: DataFrame) -> DataFrame:
    """The streamed changes whose content hasn't come before; of equal ones in a batch,
    that with the lowest id. Within a micro-batch, Spark's current time is one fixed
    value, so a content is new where its first and last arrival agree."""
    content = F.sha2(F.to_json(F.struct("register", "action", "doc_id", "received_at", "payload")), 256)
    seen = changes.withColumn("_now", F.current_timestamp()).groupBy(content.alias("_content")).agg(
        F.min_by(F.struct(*chg.CHANGE_COLUMNS), "change_id").alias("_change"), F.min("_now").alias("_first"), F.max("_now").alias("_last"))
    return seen.filter(F.col("_first") == F.col("_last")).select("_change.*")


def apply_on_snapshot(register: str, snapshot: DataFrame, changes: DataFrame) -> dict:
    if register == "usuarios":
        return chg.apply_users(snapshot, changes, cache=True)
    spec = {"incidencias": chg.INCIDENTS, "pedimentos": chg.REQUESTS, "reglas": chg.RULES}[register]
    return chg.apply_keyed(spec, snapshot, changes, cache=True)


def change_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str,
                      initial: dict[str, DataFrame]) -> None:
    fresh = write_version(batch, out_root, NEW, batch_id)

    def one_register(register: str) -> None:
        if fresh.filter(F.col("register") == register).limit(1).count() == 0:
            return  # untouched: its newest snapshot stays current as it is
        prev = latest(spark, out_root, register, MODELS[register], before=batch_id)
        prev = prev if prev is not None else initial[register]
        out = apply_on_snapshot(register, prev, fresh)
        write_version(out["snapshot"].select(*[f.name for f in MODELS[register].fields]),
                      out_root, register, batch_id)
        write_version(out["stats"].select("registro", "doc_id", "last_change_id", "applied"),
                      out_root, f"{STATS}_{register}", batch_id)
        write_version(out["refusals"], out_root, f"{QUARANTINE}_{register}", batch_id)
        chg.release(out)

    # The four registers are independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(REGISTERS)) as pool:
        list(pool.map(one_register, REGISTERS))


def start_change_feed_stream(spark: SparkSession, source_path: str, initial: dict[str, DataFrame],
                             out_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``initial``: the conformed registers the feed starts from."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["register_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = without_resends(reader.parquet(source_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        change_feed_batch(spark, batch, batch_id, out_root, initial)

    return (changes.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_change_feed_state(spark: SparkSession, out_root: str) -> DataFrame:
    """Per touched document: last applied change, final activo, applied count."""
    stats = reduce(DataFrame.unionByName, [all_versions(spark, out_root, f"{STATS}_{r}", STATS_SCHEMA) for r in REGISTERS])
    stats = stats.groupBy("registro", "doc_id").agg(F.max("last_change_id").alias("last_change_id"),
                                                    F.sum("applied").cast("long").alias("applied"))
    actives = None
    for register in REGISTERS:
        snap = latest(spark, out_root, register, MODELS[register])
        if snap is None:
            continue
        part = snap.select(F.lit(register).alias("registro"),
                           F.col(KEYS[register]).alias("doc_id"), "activo")
        actives = part if actives is None else actives.unionByName(part)
    if actives is None:
        return stats.select("registro", "doc_id", "last_change_id", F.lit(None).cast("boolean").alias("activo"), "applied")
    return stats.join(actives, ["registro", "doc_id"], "left").select(
        "registro", "doc_id", "last_change_id", "activo", "applied")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Every refused change of every committed batch, with its reason."""
    return reduce(DataFrame.unionByName, [all_versions(spark, out_root, f"{QUARANTINE}_{r}", REFUSED_SCHEMA) for r in REGISTERS])

"""How registers looked at the end of each day or month, from one pass over the changes.

An applied change alone decides what a document is afterwards: a create or update
replaces it, a delete closes it. A document's history is therefore a row of intervals,
each from one change to the next. Every figure adds one where an interval begins and
takes it off where it ends, so a whole series is a running sum over a few added-up
steps; no day's register is ever rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.changes import KeyedRegister, decide_keyed
from cuadra.operators.metrics import critical_incident, open_incident, open_request

# What the figures need to know of a document.
STATES = "registro string, doc_id string, estado struct<abierto:boolean,critico:boolean,escala:date,responsable:string>"


def _state(register: str) -> Column:
    """The figures' view of a conformed document."""
    request = register == "pedimentos"
    none = F.lit(None)
    return F.struct(
        (open_request() if request else open_incident()).alias("abierto"),
        (F.lit(False) if request else critical_incident()).alias("critico"),
        (F.coalesce("fec_escala", "fec_fin") if request else none.cast("date")).alias("escala"),
        (F.col("id_responsable") if request else none.cast("string")).alias("responsable"))


def register_states(spec: KeyedRegister, conformed: DataFrame) -> DataFrame:
    return conformed.select(F.lit(spec.name).alias("registro"), F.col(spec.key).alias("doc_id"), _state(spec.name).alias("estado"))


def intervals(spec: KeyedRegister, states: DataFrame, changes: DataFrame, period: Column) -> DataFrame:
    """``(registro, doc_id, estado, desde, hasta, cambios)``: what each document was at the
    end of the periods from ``desde`` to before ``hasta``; null bounds are open.

    Changes apply by arrival time, then id. ``period`` is the date on which the period of
    a change's ``received_at`` begins. The changes of a document in one period are
    combined before anything is sorted, so a busy document has at most one row a period."""
    states = states.filter(F.col("registro") == spec.name)
    in_order = changes.withColumn("change_id", F.struct("received_at", "change_id"))
    applied = decide_keyed(spec, states.select(F.col("doc_id").alias(spec.key)), in_order).filter(F.col("reason").isNull())
    built = spec.build(F.col("_p"), F.col("received_at"), F.col("action") == spec.create)
    built["activo"] = F.when(F.col("action") == spec.delete, F.lit(False)).otherwise(built["activo"])
    documents = applied.select("doc_id", "change_id", period.alias("desde"), *[c.alias(f) for f, c in built.items()])
    changed = documents.groupBy("doc_id", "desde").agg(
        F.max_by(_state(spec.name), "change_id").alias("estado"), F.count(F.lit(1)).alias("cambios"))
    start = states.select("doc_id", F.lit(None).cast("date").alias("desde"), "estado", F.lit(0).cast("long").alias("cambios"))
    following = F.lead("desde").over(Window.partitionBy("doc_id").orderBy(F.col("desde").asc_nulls_first()))
    return start.unionByName(changed).select(F.lit(spec.name).alias("registro"), "doc_id", "estado", "desde",
                                             following.alias("hasta"), "cambios")


def _calendar(spark, first, last, step: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(f"INTERVAL {step}"))).alias("dia"))


def daily_figures(history: DataFrame, first, last) -> DataFrame:
    """Headline figures at the end of every day from ``first`` to ``last``. An open request
    becomes escalated on the day after its escalation date, with no change of its own."""
    request = F.col("registro") == "pedimentos"
    opened, until = F.coalesce("desde", F.lit(first)), F.col("hasta")
    escalated = F.greatest(opened, F.date_add("estado.escala", 1))
    figures = {
        "pedimentos_abiertos": (request & F.col("estado.abierto"), opened),
        "pedimentos_escalados": (request & F.col("estado.abierto") & F.col("estado.escala").isNotNull()
                                 & (until.isNull() | (escalated < until)), escalated),
        "incidencias_abiertas": (~request & F.col("estado.abierto"), opened),
        "incidencias_criticas": (F.col("estado.critico"), opened),
    }

    def step(name: str | None, when: Column, day: Column, by: Column) -> Column:
        return F.when(when, F.struct(day.alias("dia"), *[(by if f == name else F.lit(0)).cast("long").alias(f)
                                                         for f in [*figures, "cambios"]]))
    steps = [step("cambios", F.col("cambios") > 0, F.col("desde"), F.col("cambios"))]
    for name, (counts, day) in figures.items():
        steps += [step(name, counts, day, F.lit(1)), step(name, counts & until.isNotNull(), until, F.lit(-1))]
    per_day = (history.select(F.explode(F.array_compact(F.array(*steps))).alias("_s")).select("_s.*")
               .groupBy("dia").agg(*[F.sum(f).alias(f) for f in [*figures, "cambios"]]))
    running = Window.orderBy("dia")  # one row a day
    return (_calendar(history.sparkSession, first, last, "1 DAY").join(per_day, "dia", "left").select(
        "dia", *[F.coalesce(F.sum(f).over(running), F.lit(0)).alias(f) for f in figures],
        F.coalesce("cambios", F.lit(0)).cast("long").alias("cambios")))


def owner_backlog(history: DataFrame, first, last) -> DataFrame:
    """Open requests of each owner at the end of every month from ``first`` to ``last``
    (dates on which months begin), and the change from the month before."""
    owner = F.col("estado.responsable").alias("responsable")
    held = history.filter(F.col("estado.abierto") & (F.col("estado.responsable") != ""))
    held = held.withColumn("desde", F.coalesce("desde", F.lit(first))).filter(F.col("hasta").isNull() | (F.col("desde") < F.col("hasta")))
    steps = (held.select(owner, F.col("desde").alias("dia"), F.lit(1).alias("_n"))
             .unionByName(held.filter(F.col("hasta").isNotNull()).select(owner, F.col("hasta").alias("dia"), F.lit(-1).alias("_n")))
             .groupBy("responsable", "dia").agg(F.sum("_n").alias("_n")))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    owners = held.select(owner).distinct().withColumn("dia", F.explode(months))
    by_month = Window.partitionBy("responsable").orderBy("dia")  # one row a month
    counted = owners.join(steps, ["responsable", "dia"], "left").withColumn("abiertos", F.coalesce(F.sum("_n").over(by_month), F.lit(0)))
    return counted.select("responsable", F.date_format("dia", "yyyy-MM").alias("mes"), "abiertos",
                          (F.col("abiertos") - F.lag("abiertos").over(by_month)).alias("cambio"))

"""The control table: constraints, idempotent upsert, summaries and reports.

The control table holds one row per (esquema, database, tabla). It is small
(one row per source table per month), so per-period windows over it are
cheap; the landed rows only ever reach it as per-table counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import period_of_schema, reconciliation_cutoff, ts_literal, whole_days
from cuadra.functions.formatting import report_line
from cuadra.functions.ranking import position_within_groups

CONTROL_KEY = ["esquema", "database", "tabla"]
CONTROL_COLUMNS = ["esquema", "database", "tabla", "unloaded", "copied", "diferencia",
                   "estatus", "fecha_ejecucion", "pipeline_run_id", "observaciones"]
STATUSES = ["PENDIENTE", "OK", "DISCREPANCIA"]
# Column limits of the control table, in characters.
MAX_DATABASE_LENGTH = 100
MAX_TABLA_LENGTH = 200


def stored_control(control_totals: DataFrame) -> DataFrame:
    """Stored control rows in the published shape (difference computed)."""
    return control_totals.select(
        "esquema", "database", "tabla", "unloaded", "copied",
        F.try_subtract("unloaded", "copied").alias("diferencia"),
        "estatus", "fecha_ejecucion", "pipeline_run_id", "observaciones")


def control_constraints(candidates: DataFrame) -> DataFrame:
    """Candidate rows the control table would refuse, one row per broken rule.

    ``duplicate_key`` marks every line of a repeated key but the last.
    """
    last = F.max("line_id").over(Window.partitionBy(*CONTROL_KEY))
    checks = F.array_compact(F.array(
        F.when(F.col("database").isNull() | F.col("tabla").isNull()
               | F.col("unloaded").isNull() | F.col("copied").isNull(), F.lit("null_field")),
        F.when((F.char_length("database") > MAX_DATABASE_LENGTH)
               | (F.char_length("tabla") > MAX_TABLA_LENGTH), F.lit("too_long")),
        F.when(~F.coalesce(F.col("estatus").isin(STATUSES), F.lit(False)), F.lit("bad_status")),
        F.when(F.col("line_id") < F.col("_last"), F.lit("duplicate_key"))))
    return (candidates.withColumn("_last", last)
            .select("line_id", "esquema", "database", "tabla",
                    F.explode(checks).alias("violation")))


def latest_per_key(candidates: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the highest ``order`` per key, by a partial aggregation
    (``max_by``) so a hot key is combined map-side before the shuffle."""
    others = [c for c in candidates.columns if c not in key]
    packed = F.max_by(F.struct(*others), F.col(order)).alias("_r")
    return candidates.groupBy(*key).agg(packed).select(*key, "_r.*")


def row_violation() -> "F.Column":
    """A candidate row breaks a per-row constraint (null, length, status)."""
    return (F.col("database").isNull() | F.col("tabla").isNull() | F.col("unloaded").isNull()
            | F.col("copied").isNull() | (F.char_length("database") > MAX_DATABASE_LENGTH)
            | (F.char_length("tabla") > MAX_TABLA_LENGTH)
            | ~F.coalesce(F.col("estatus").isin(STATUSES), F.lit(False)))


def control_upsert(stored: DataFrame, candidates: DataFrame, run_id: str, as_of,
                   latest: bool = False) -> DataFrame:
    """Merge reconciliation results into the stored control rows.

    The last line per key wins (``latest=True`` when ``candidates`` already
    holds one row per key); a key with a change takes its counts, status
    and note (even null) and the run's id and time; every other stored row
    is kept as it is. Nothing is deleted, and applying the same changes
    twice gives the same table. A difference beyond 64 bits is null.
    """
    chosen = candidates if latest else latest_per_key(candidates, CONTROL_KEY, "line_id")
    changes = chosen.select(*CONTROL_KEY, "unloaded", "copied", "estatus", "observaciones")
    changed = changes.select(
        *CONTROL_KEY, "unloaded", "copied",
        F.try_subtract("unloaded", "copied").alias("diferencia"), "estatus",
        ts_literal(as_of).alias("fecha_ejecucion"),
        F.lit(run_id).alias("pipeline_run_id"), "observaciones")
    kept = stored.join(changes.select(*CONTROL_KEY), CONTROL_KEY, "left_anti")
    return kept.select(*CONTROL_COLUMNS).unionByName(changed)


def prepare_period_control(parsed: DataFrame, stored: DataFrame, period: str, as_of) -> DataFrame:
    """Default control rows for a period's listed tables, before counting.

    Keys already stored keep their values; new keys get zeros, ``PENDIENTE``
    and the run time. Stored keys the manifest omits are kept. Idempotent.
    """
    esquema = f"insumos_{period}"
    current = stored.filter(F.col("esquema") == esquema)
    keys = (parsed.filter(F.col("periodo") == period)
            .select(F.lit(esquema).alias("esquema"), "database", "tabla").distinct())
    new = keys.join(current.select(*CONTROL_KEY), CONTROL_KEY, "left_anti").select(
        *CONTROL_KEY, F.lit(0).cast("long").alias("unloaded"), F.lit(0).cast("long").alias("copied"),
        F.lit(0).cast("long").alias("diferencia"), F.lit("PENDIENTE").alias("estatus"),
        ts_literal(as_of).alias("fecha_ejecucion"), F.lit(None).cast("string").alias("pipeline_run_id"),
        F.lit(None).cast("string").alias("observaciones"))
    return current.select(*CONTROL_COLUMNS).unionByName(new)


def _wide_difference() -> Column:
    """The difference with room for any two 64-bit counts."""
    return F.col("unloaded").cast("decimal(20,0)") - F.col("copied").cast("decimal(20,0)")


def _total(amount: Column) -> Column:
    """The sum of 64-bit amounts; null if it needs more than 64 bits, 0 without any."""
    return F.coalesce(F.sum(amount.cast("decimal(28,0)")), F.lit(0)).try_cast("long")


def _period_totals(control: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("total_tablas"),
            F.count_if(F.col("unloaded") == F.col("copied")).alias("tablas_ok"),
            _total(F.col("unloaded")).alias("total_unloaded"),
            _total(F.col("copied")).alias("total_copied"),
            _total(_wide_difference()).alias("total_diferencia"),
            F.count_if(F.col("unloaded") != F.col("copied")).alias("n_discrepancias")]


def control_summary(control: DataFrame) -> DataFrame:
    """Per period: tables in total, matching and differing, and the sums.
    A PENDIENTE 0/0 row counts as matching; signed differences may cancel."""
    return (control.groupBy("esquema").agg(*_period_totals(control))
            .select("esquema", "total_tablas", "tablas_ok",
                    (F.col("total_tablas") - F.col("tablas_ok")).alias("tablas_dif"),
                    "total_unloaded", "total_copied", "total_diferencia"))


def discrepancy_ranking(control: DataFrame) -> DataFrame:
    """Differing rows ranked per period by absolute difference, largest
    first, then table and database (binary order): ranks are unique. A period
    with very many tables is ranked by several tasks."""
    differing = control.filter(F.col("unloaded") != F.col("copied")).select(
        "esquema", "database", "tabla", "unloaded", "copied", F.try_subtract("unloaded", "copied").alias("diferencia"))
    ranked = position_within_groups(differing, ["esquema"], [F.abs(_wide_difference()).desc(), F.col("tabla"), F.col("database")])
    return ranked.withColumn("posicion", F.col("posicion").cast("int"))


def report_lines(ranked: DataFrame) -> DataFrame:
    """Fixed-width text line per discrepancy and its missing/surplus class."""
    return ranked.select(
        "esquema", "database", "tabla",
        report_line(F.col("database"), F.col("tabla"), F.col("unloaded"), F.col("copied"),
                    _wide_difference()).alias("linea"),
        F.when(F.col("unloaded") > F.col("copied"), "FALTANTE").otherwise("EXCEDENTE").alias("clase"))


def alert_subject(periodo, n) -> "F.Column":
    return F.format_string("Cifras control %s: %d tablas con discrepancias", periodo, n)


def discrepancy_alerts(control: DataFrame) -> DataFrame:
    """One alert per period with any differing row, whatever the net total."""
    totals = control.groupBy("esquema").agg(*_period_totals(control))
    return (totals.filter(F.col("n_discrepancias") > 0)
            .select("esquema", period_of_schema("esquema").alias("periodo"), "n_discrepancias",
                    alert_subject(period_of_schema("esquema"), F.col("n_discrepancias")).alias("subject"),
                    "total_unloaded", "total_copied", "total_diferencia"))


def discrepancy_report(control: DataFrame) -> DataFrame:
    """Per period with discrepancies: the totals and the ranked detail text.

    The detail of one period is its report lines (one per differing source
    table, so bounded by the number of tables, not by the landed rows).
    """
    totals = (control.groupBy("esquema").agg(*_period_totals(control))
              .filter(F.col("n_discrepancias") > 0))
    ranked = discrepancy_ranking(control)
    lines = ranked.select("esquema", "posicion", report_line(
        F.col("database"), F.col("tabla"), F.col("unloaded"), F.col("copied"),
        _wide_difference()).alias("linea"))
    detail = lines.groupBy("esquema").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("posicion", "linea"))),
                                 lambda s: s["linea"]), "\n").alias("detalle"))
    return totals.join(detail, "esquema", "left").select(
        "esquema", period_of_schema("esquema").alias("periodo"), "n_discrepancias",
        "total_tablas", "tablas_ok", (F.col("total_tablas") - F.col("tablas_ok")).alias("tablas_dif"),
        "total_unloaded", "total_copied", "total_diferencia", "detalle")


def control_drift(control_totals: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Stored rows whose copied count no longer matches what is loaded now."""
    joined = control_totals.join(row_counts, ["esquema", "tabla"], "left")
    current = F.coalesce("row_count", F.lit(0).cast("long"))
    return (joined.filter(F.col("copied") != current)
            .select("esquema", "database", "tabla", F.col("copied").alias("stored_copied"),
                    current.alias("current_copied"), F.try_subtract(current, F.col("copied")).alias("delta"),
                    F.when(F.col("unloaded") == current, "OK").otherwise("DISCREPANCIA")
                    .alias("estatus_now")))


def period_labels(landed_tables: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Period code, year, month, month bounds and rebuilt schema name for
    every schema seen."""
    schemas = (landed_tables.select("esquema").union(control_totals.select("esquema"))
               .distinct())
    periodo = F.regexp_extract("esquema", r"insumos_(\d{6})", 1)
    anio = F.substring(periodo, 1, 4).try_cast("int")
    mes = F.substring(periodo, 5, 2).try_cast("int")
    inicio = F.try_to_date(F.concat(periodo, F.lit("01")), "yyyyMMdd")
    return schemas.select(
        "esquema", F.nullif(periodo, F.lit("")).alias("periodo"), anio.alias("anio"),
        mes.alias("mes"), inicio.alias("inicio"), F.last_day(inicio).alias("fin"),
        F.format_string("insumos_%04d%02d", anio, mes).alias("esquema_rebuilt"))



def control_history(runs: DataFrame) -> DataFrame:
    """What each run stored for each control key, in order of time, with the change
    since the key's previous run. Of a run that stored a key more than once (a retry),
    the last entry counts. A key has as many rows as runs, so its window stays small."""
    order = Window.partitionBy(*CONTROL_KEY).orderBy("fecha_ejecucion", "entry_id")
    change = lambda c: F.try_subtract(F.col(c), F.lag(c).over(order))
    last = latest_per_key(runs.withColumn("_last", F.col("entry_id")), [*CONTROL_KEY, "pipeline_run_id"], "_last")
    return last.select(
        *CONTROL_KEY, "pipeline_run_id", F.row_number().over(order).cast("int").alias("run_no"), "fecha_ejecucion",
        "unloaded", "copied", F.try_subtract("unloaded", "copied").alias("diferencia"), "estatus", "observaciones",
        change("unloaded").alias("cambio_unloaded"), change("copied").alias("cambio_copied"))


def stale_pending_controls(control: DataFrame, as_of) -> DataFrame:
    """Stored rows still PENDIENTE after their period's reconciliation
    cut-off (08:00 on the 1st of the following month) has passed at
    ``as_of``, with the whole days elapsed since the cut-off."""
    cutoff = reconciliation_cutoff("esquema")
    now = ts_literal(as_of)
    return (control.filter((F.col("estatus") == "PENDIENTE") & (cutoff < now))
            .select("esquema", "database", "tabla", "fecha_ejecucion", cutoff.alias("corte"),
                    whole_days(cutoff, now).cast("int").alias("dias_vencido")))

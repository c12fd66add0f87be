"""Series of the registers' figures over time, kept up to date day by day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import changes as chg
from cuadra.operators import history
from cuadra.session import new_run_dir
from cuadra.sources import registers as reg
from cuadra.sources.sinks import committed_attempt, folder_names, write_once, write_result
from cuadra.sources.tables import Tables

SERIES = ("dia date, pedimentos_abiertos bigint, pedimentos_escalados bigint, incidencias_abiertas bigint, "
          "incidencias_criticas bigint, cambios bigint")


def _stored_days(spark: SparkSession, target: str) -> dict[dt.date, str]:
    """Finished parts of the series by their last day, and where they lie."""
    names = folder_names(spark, f"{target}/series")
    found = {n.removeprefix("until="): committed_attempt(spark, f"{target}/series/{n}") for n in names}
    return {dt.date.fromisoformat(day): path for day, path in found.items() if path}


def extend_daily_series(spark: SparkSession, base: str, target: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Add the days that are missing from the series at ``target``, up to ``until`` or the
    newest change, and return the whole series.

    A new part starts from what the last one stored of every document (open or not,
    severity, escalation date, owner) and reads only newer changes; the registers are
    read once, for the first part. Earlier parts stay as they are. A day is added once,
    so add only days that are over. A part counts once its series is written, which
    happens last; a stopped run can simply be repeated."""
    t, target = Tables(spark, base), target or new_run_dir(spark, "daily-series")
    day = F.to_date("received_at")
    stored = _stored_days(spark, target)
    known = max(stored, default=None)
    changes = t.register_changes.filter((day > F.lit(known)) if known else F.lit(True))
    changes = changes.filter((day <= F.lit(until)) if until else F.lit(True))
    first, last = changes.agg(F.min(day), F.max(day)).first()
    last = until or last
    if last and (known or first) and (known is None or last > known):
        first = known + dt.timedelta(days=1) if known else first
        if known:
            states = spark.read.schema(history.STATES).parquet(committed_attempt(spark, f"{target}/states/until={known}"))
        else:
            states = history.register_states(chg.REQUESTS, reg.conform_requests(t.work_requests)).unionByName(
                history.register_states(chg.INCIDENTS, reg.conform_incidents(t.incidents)))
        spans = reduce(DataFrame.unionByName, [history.intervals(spec, states, changes, day) for spec in (chg.REQUESTS, chg.INCIDENTS)])
        spans = write_result(spans, f"{target}/intervals/until={last}")
        write_once(spans.filter(F.col("hasta").isNull()).select("registro", "doc_id", "estado"), f"{target}/states/until={last}")
        write_once(history.daily_figures(spans, first, last), f"{target}/series/until={last}")
        stored = _stored_days(spark, target)
    return spark.read.schema(SERIES).parquet(*stored.values()) if stored else spark.createDataFrame([], SERIES)


def run_owner_backlog_trend(spark: SparkSession, base: str) -> DataFrame:
    """Open requests per owner at each month's end."""
    t = Tables(spark, base)
    changes = t.register_changes.filter(F.col("register") == chg.REQUESTS.name)
    month = F.trunc("received_at", "MM")
    first, last = changes.agg(F.min(month), F.max(month)).first()
    if first is None:
        return spark.createDataFrame([], "responsable string, mes string, abiertos bigint, cambio bigint")
    states = history.register_states(chg.REQUESTS, reg.conform_requests(t.work_requests))
    return history.owner_backlog(history.intervals(chg.REQUESTS, states, changes, month), first, last)

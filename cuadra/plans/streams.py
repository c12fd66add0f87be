"""Streaming jobs run to completion over the stored tables.

Each reads its table as a file stream, checkpoints progress under the
shared checkpoint folder and, with an available-now trigger, processes
everything present and stops; the returned DataFrame is the final result
read back from the written versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.session import new_run_dir
from cuadra.sources import registers as reg
from cuadra.sources.tables import Tables
from cuadra.streaming.changes import read_change_feed_state, start_change_feed_stream
from cuadra.streaming.intake import read_intake_counts, start_incident_intake_stream
from cuadra.streaming.landing import read_landing_counts, start_landing_count_stream
from cuadra.streaming.versions import table_glob


def run_landing_count_stream(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "landing-stream")
    q = start_landing_count_stream(spark, table_glob(base, "landed_rows"), f"{root}/out",
                                   f"{root}/checkpoint")
    q.awaitTermination()
    return read_landing_counts(spark, f"{root}/out")


def run_incident_intake_stream(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "intake-stream")
    stored = Tables(spark, base).incidents.select("doc_id")
    q = start_incident_intake_stream(spark, table_glob(base, "register_changes"), stored,
                                     f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_intake_counts(spark, f"{root}/out")


def run_change_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "change-stream")
    t = Tables(spark, base)
    initial = {"incidencias": reg.conform_incidents(t.incidents),
               "pedimentos": reg.conform_requests(t.work_requests),
               "reglas": reg.conform_rules(t.quality_rules),
               "usuarios": reg.conform_users(t.gov_users)}
    q = start_change_feed_stream(spark, table_glob(base, "register_changes"), initial,
                                 f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_change_feed_state(spark, f"{root}/out")

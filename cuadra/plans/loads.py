"""Jobs over the landed rows that correct a load or judge it before it is used.

Jobs that write take a ``target`` folder; without one they write below the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators import loads
from cuadra.operators.metrics import open_incident
from cuadra.session import new_run_dir
from cuadra.sources.registers import conform_incidents
from cuadra.sources.sinks import write_result
from cuadra.sources.tables import Tables


def purge_repeated_loads(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the landing table without the rows that a second load brought in again
    (``landed_rows``) and those rows apart (``purged_rows``); return the recount of each
    table that had repeated rows. What the source sent twice in one load stays."""
    t, target = Tables(spark, base), target or new_run_dir(spark, "purge")
    counts = write_result(loads.copy_counts(t.landed_rows, t.landed_row_batches), f"{target}/copy_counts")
    clean, purged = loads.split_copies(t.landed_rows, counts)
    write_result(clean, f"{target}/landed_rows")
    write_result(purged, f"{target}/purged_rows")
    return loads.purge_summary(counts)


def reconcile_values(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Compare loaded columns with their source lines: counts per table and column are
    returned, values that differ and broken lines are written."""
    rows, target = Tables(spark, base).landed_rows, target or new_run_dir(spark, "values")
    write_result(loads.differing_values(rows), f"{target}/differing_values")
    write_result(loads.broken_lines(rows), f"{target}/broken_lines")
    return loads.value_reconciliation(rows)


def build_policy_master(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write one current record per policy, and the values that contradict each other."""
    rows, target = Tables(spark, base).landed_rows, target or new_run_dir(spark, "policies")
    master = write_result(loads.policy_master(rows), f"{target}/policy_master")
    write_result(loads.policy_contradictions(rows, master), f"{target}/contradictions")
    return master


def run_landed_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return loads.landed_column_profile(Tables(spark, base).landed_rows)


def run_premium_at_risk(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loads.premium_at_risk(t.landed_rows, conform_incidents(t.incidents).filter(open_incident()))

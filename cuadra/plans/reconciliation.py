"""Reconciliation jobs: manifest in, control table and reports out.

Each ``run_*`` function takes a session and the folder holding the stored
tables and returns the job's result as a DataFrame. The whole-job functions
(``monthly_reconciliation``, ``reconciliation_backfill``,
``discrepancy_report_job``) also publish what they compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import schema_of_period
from cuadra.operators import control as ctl
from cuadra.operators import landing, reconcile
from cuadra.plans import defaults
from cuadra.session import job_dir, new_run_dir
from cuadra.sources import catalog
from cuadra.sources.control_table import publish_periods, read_control_table
from cuadra.sources.manifest import manifest_scan, read_manifest_files
from cuadra.sources.sinks import path_exists, publish_snapshot, write_once
from cuadra.sources.tables import Tables


def _scan(t: Tables, period: str | None = None) -> DataFrame:
    scan = manifest_scan(t.manifest_lines)
    return scan if period is None else scan.filter(F.col("periodo") == period)


def _row_counts(t: Tables, esquemas: list[str] | None = None) -> DataFrame:
    tables, rows = t.landed_tables, t.landed_rows
    if esquemas is not None:
        tables = tables.filter(F.col("esquema").isin(esquemas))
        rows = rows.filter(F.col("esquema").isin(esquemas))
    return catalog.table_row_counts(tables, rows)


def run_manifest_scan(spark: SparkSession, base: str) -> DataFrame:
    return _scan(Tables(spark, base))


def run_manifest_parse(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.manifest_parse(_scan(Tables(spark, base)))


def run_manifest_rejects(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.manifest_rejects(_scan(Tables(spark, base)))


def run_period_table_scan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.period_table_scan(t.landed_tables, t.landed_rows)


def run_table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return _row_counts(Tables(spark, base))


def run_reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_counts(reconcile.manifest_parse(_scan(t)), _row_counts(t))


def run_control_status(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.control_status(Tables(spark, base).control_totals)


def run_control_constraints(spark: SparkSession, base: str) -> DataFrame:
    return ctl.control_constraints(run_reconcile_counts(spark, base))


def control_upsert_job(spark: SparkSession, base: str, run_id: str, as_of, target: str) -> DataFrame:
    """Merge the reconciliation of all manifest lines into the control table at
    ``target`` (the stored ``control_totals`` if nothing was published there) and
    publish the periods with changes in one step. Returns the whole table."""
    changes = run_reconcile_counts(spark, base)
    stored = read_control_table(spark, target)
    there = not stored.isEmpty()
    if not there:
        stored = ctl.stored_control(Tables(spark, base).control_totals)
    changed = changes.select(F.col("esquema").alias("changed")).distinct()
    touched = F.col("esquema").eqNullSafe(F.col("changed"))
    publish_periods(ctl.control_upsert(stored, changes, run_id, as_of).join(changed, touched, "left_semi"), target)
    published = read_control_table(spark, target)
    return published if there else published.unionByName(stored.join(changed, touched, "left_anti"))


def run_control_upsert(spark: SparkSession, base: str, run_id: str = defaults.RUN_ID, as_of: str = defaults.AS_OF,
                       target: str | None = None) -> DataFrame:
    return control_upsert_job(spark, base, run_id, as_of, target or new_run_dir(spark, "control"))


def run_control_summary(spark: SparkSession, base: str) -> DataFrame:
    return ctl.control_summary(Tables(spark, base).control_totals)


def run_discrepancy_ranking(spark: SparkSession, base: str) -> DataFrame:
    return ctl.discrepancy_ranking(Tables(spark, base).control_totals)


def run_report_lines(spark: SparkSession, base: str) -> DataFrame:
    return ctl.report_lines(ctl.discrepancy_ranking(Tables(spark, base).control_totals))


def run_discrepancy_alerts(spark: SparkSession, base: str) -> DataFrame:
    return ctl.discrepancy_alerts(Tables(spark, base).control_totals)


def run_control_drift(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ctl.control_drift(t.control_totals, _row_counts(t))


def run_period_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ctl.period_labels(t.landed_tables, t.control_totals)


def run_unlisted_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    scan = manifest_scan(t.manifest_lines)
    periods = t.manifest_lines.select(
        F.nullif(F.regexp_extract("file_name", r"cifras_(\d{6})", 1), F.lit("")).alias("periodo"))
    return reconcile.unlisted_tables(_row_counts(t), reconcile.manifest_parse(scan), periods)


def run_duplicate_load_detection(spark: SparkSession, base: str) -> DataFrame:
    return landing.duplicate_load_detection(Tables(spark, base).landed_rows)


def run_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return landing.late_arrivals(Tables(spark, base).landed_rows)


def run_period_over_period_volume(spark: SparkSession, base: str) -> DataFrame:
    return landing.period_over_period_volume(_row_counts(Tables(spark, base)))


def run_approx_distinct_policies(spark: SparkSession, base: str) -> DataFrame:
    return landing.approx_distinct_policies(Tables(spark, base).landed_rows)


def run_premium_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return landing.premium_quantiles(Tables(spark, base).landed_rows)


def run_top_policies(spark: SparkSession, base: str) -> DataFrame:
    return landing.top_policies(Tables(spark, base).landed_rows)


# ---------------------------------------------------------------- whole jobs

def reconcile_periods(t: Tables, periods: list[str]) -> dict:
    """Parse and count the given periods: candidate control rows per manifest
    line, rejected lines and constraint refusals, all lazy."""
    # The part of the name that holds the period reaches the Parquet scan
    # as a pushed filter; the exact period test follows.
    by_name = F.lit(False)
    for p in periods:
        by_name = by_name | F.col("file_name").contains(f"cifras_{p}")
    scan = manifest_scan(t.manifest_lines.filter(by_name)).filter(F.col("periodo").isin(periods))
    counts = _row_counts(t, [f"insumos_{p}" for p in periods])
    candidates = reconcile.reconcile_counts(reconcile.manifest_parse(scan), counts)
    return {"candidates": candidates, "rejects": reconcile.manifest_rejects(scan),
            "refusals": ctl.control_constraints(candidates)}


def merge_periods(candidates: DataFrame, stored: DataFrame, periods: list[str], run_id: str, as_of) -> DataFrame:
    """The control rows of ``periods`` after ``candidates``. The last line of each
    key decides; a key whose last line breaks a per-row constraint is not stored
    (its stored row, if any, stays)."""
    here = F.col("esquema").isin([f"insumos_{p}" for p in periods])
    latest = ctl.latest_per_key(candidates.filter(here).withColumn("_bad", ctl.row_violation()), ctl.CONTROL_KEY, "line_id")
    return ctl.control_upsert(stored.filter(here), latest.filter(~F.col("_bad")).drop("_bad"), run_id, as_of, latest=True)


def reconcile_files_job(spark: SparkSession, tables: str, manifests: str, period: str) -> dict:
    """Reconcile a period from its real inputs: manifest CSV files (``manifests``, a
    folder or pattern) and one stored table per source table below
    ``<tables>/insumos_<period>/``.

    Files of other periods are passed over. Of a repeated key the line furthest down
    counts, in the file whose name sorts last. Returns ``reconciled``, a row per key,
    and ``rejects``, the lines that gave none, with their file and the reason."""
    esquema = f"insumos_{period}"
    lines = read_manifest_files(spark, [manifests])
    scan = manifest_scan(lines).filter(F.col("periodo") == period)
    counts = catalog.separate_table_counts(spark, tables, esquema)
    candidates = reconcile.reconcile_counts(reconcile.manifest_parse(scan), counts)
    rejects = reconcile.manifest_rejects(scan).join(scan.select("line_id", "file_name", "line_no"), "line_id")
    return {"reconciled": ctl.latest_per_key(candidates, ctl.CONTROL_KEY, "line_id").select(
                *ctl.CONTROL_KEY, "unloaded", "copied", "diferencia", "estatus", "observaciones"),
            "rejects": rejects.select("file_name", "line_no", "line", "reject_reason")}


def reconcile_period_files(spark: SparkSession, tables: str, manifests: str, period: str = defaults.PERIOD) -> DataFrame:
    """The reconciled rows of ``reconcile_files_job``."""
    return reconcile_files_job(spark, tables, manifests, period)["reconciled"]


def _stored_rows(spark: SparkSession, base: str, target: str, merge_into_target: bool) -> DataFrame:
    """The rows to merge into: those at ``target`` if wanted and there are any."""
    if merge_into_target and path_exists(spark, target):
        return read_control_table(spark, target)
    return ctl.stored_control(Tables(spark, base).control_totals)


def monthly_reconciliation_job(spark: SparkSession, base: str, period: str, run_id: str,
                               as_of, target: str, merge_into_target: bool = False) -> dict:
    """Reconcile one period and publish it in the control table at ``target`` in
    one step; other periods are untouched.

    By default the stored rows come from the tables folder; with
    ``merge_into_target`` the control table at ``target`` is the stored
    table (the usual deployment). Rerunning with the same inputs publishes
    the same rows again."""
    if not (len(period) == 6 and period.isdigit()):
        raise ValueError("period must be six digits (yyyyMM)")
    out = reconcile_periods(Tables(spark, base), [period])
    stored = _stored_rows(spark, base, target, merge_into_target)
    publish_periods(merge_periods(out["candidates"], stored, [period], run_id, as_of), target)
    out["published"] = read_control_table(spark, target).filter(F.col("esquema") == f"insumos_{period}")
    return out


def monthly_reconciliation(spark: SparkSession, base: str, period: str = defaults.PERIOD,
                           run_id: str = defaults.RUN_ID, as_of: str = defaults.AS_OF,
                           target: str | None = None) -> DataFrame:
    """The control rows of one period after its reconciliation. A ``target``
    that exists is the control table into which the period is merged."""
    return monthly_reconciliation_job(spark, base, period, run_id, as_of, target or new_run_dir(spark, "control"),
                                      merge_into_target=target is not None)["published"]


def reconciliation_backfill_job(spark: SparkSession, base: str, run_id: str, as_of, target: str,
                                periods_per_batch: int | None = None,
                                merge_into_target: bool = False) -> dict:
    """Reconcile every period that has manifest lines and publish them.

    All periods are parsed and counted in one pass, whose result is kept for the
    run id, so that a run restarted after a stop goes on from there. Then the
    periods are published in one step, or ``periods_per_batch`` at a time; finished
    ones are recorded per run id and skipped by a restarted run.
    ``merge_into_target`` as in ``monthly_reconciliation_job``. Returns the whole
    control table."""
    t = Tables(spark, base)
    periods = sorted(r["periodo"] for r in
                     manifest_scan(t.manifest_lines).select("periodo").distinct()
                     .filter(F.col("periodo").isNotNull()).collect())
    work = job_dir(spark, "backfill-progress", f"{target}|{run_id}")
    done: set[str] = set()
    if path_exists(spark, f"{work}/done"):
        done = {r["periodo"] for r in spark.read.schema("periodo string").parquet(f"{work}/done").collect()}
    todo = [p for p in periods if p not in done]
    if todo:
        counted = reconcile_periods(t, periods)["candidates"]
        counted = spark.read.schema(counted.schema).parquet(write_once(counted, f"{work}/counts"))
    size = periods_per_batch or max(1, len(todo))
    for i in range(0, len(todo), size):
        batch = todo[i:i + size]
        stored = _stored_rows(spark, base, target, merge_into_target)
        publish_periods(merge_periods(counted, stored, batch, run_id, as_of), target)
        spark.createDataFrame([(p,) for p in batch], "periodo string").write.mode("append").parquet(f"{work}/done")
    published = read_control_table(spark, target)
    if merge_into_target:
        result = published
    else:
        untouched = (ctl.stored_control(t.control_totals)
                     .join(published.select("esquema").distinct(), "esquema", "left_anti"))
        result = published.unionByName(untouched.select(*ctl.CONTROL_COLUMNS))
    all_rejects = reconcile.manifest_rejects(manifest_scan(t.manifest_lines))
    return {"control": result, "rejects": all_rejects}


def reconciliation_backfill(spark: SparkSession, base: str, run_id: str = defaults.RUN_ID,
                            as_of: str = defaults.AS_OF, target: str | None = None) -> DataFrame:
    """The control table after every period's reconciliation; ``target`` as in
    ``monthly_reconciliation``."""
    return reconciliation_backfill_job(spark, base, run_id, as_of, target or new_run_dir(spark, "control"),
                                       merge_into_target=target is not None)["control"]


def discrepancy_report_job(spark: SparkSession, base: str, target: str,
                           version: str = defaults.RUN_ID) -> DataFrame:
    """Publish the alerts of one report run as version ``version`` under
    ``target``: one record per period with discrepancies and none for the
    others. Each run is a complete set, so a period whose discrepancies were
    fixed since an earlier run simply has no record in the new version."""
    report = ctl.discrepancy_report(Tables(spark, base).control_totals)
    path = publish_snapshot(report, target, version)
    return spark.read.schema(report.schema).parquet(path)


def discrepancy_report(spark: SparkSession, base: str) -> DataFrame:
    return discrepancy_report_job(spark, base, new_run_dir(spark, "alerts"))


def run_control_history(spark: SparkSession, base: str) -> DataFrame:
    return ctl.control_history(Tables(spark, base).control_runs)


def run_stale_pending_controls(spark: SparkSession, base: str) -> DataFrame:
    return ctl.stale_pending_controls(Tables(spark, base).control_totals, defaults.AS_OF)


def control_table_write_job(spark: SparkSession, base: str, period: str, as_of, target: str) -> DataFrame:
    """Create the period's control rows (defaults for listed tables, stored
    rows kept) and publish them in the control table at ``target``. Rows
    that the target already has stay as they are, so preparing a reconciled
    period again changes nothing; without new rows nothing is written."""
    t = Tables(spark, base)
    rows = ctl.prepare_period_control(reconcile.manifest_parse(_scan(t, period)),
                                      ctl.stored_control(t.control_totals), period, as_of)
    there = read_control_table(spark, target).filter(F.col("esquema") == f"insumos_{period}")
    missing = rows.join(there, ctl.CONTROL_KEY, "left_anti").select(*ctl.CONTROL_COLUMNS)
    if not missing.isEmpty():
        publish_periods(there.unionByName(missing), target)
    return read_control_table(spark, target).filter(F.col("esquema") == f"insumos_{period}")


def run_prepare_period_control(spark: SparkSession, base: str, period: str = defaults.PERIOD,
                               as_of: str = defaults.AS_OF, target: str | None = None) -> DataFrame:
    return control_table_write_job(spark, base, period, as_of, target or new_run_dir(spark, "control"))


def control_table_write(spark: SparkSession, base: str) -> DataFrame:
    return control_table_write_job(spark, base, defaults.PERIOD, defaults.AS_OF, new_run_dir(spark, "control"))

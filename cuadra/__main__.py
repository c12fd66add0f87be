"""Run one job from the command line.

    python -m cuadra JOB TABLES_FOLDER [--out PATH] [--format parquet|csv] [--show N]
                     [--period YYYYMM] [--run-id ID] [--as-of TIME] [--target PATH]
    python -m cuadra reconcile_period_files SEPARATE_TABLES --manifests PATH --period YYYYMM

TABLES_FOLDER holds the stored tables as ``<table>.parquet``. With ``--out``
the job's whole result is written to a new folder; otherwise ``--show``
rows are printed. The options of the second line choose the run of the jobs that
take them, such as monthly_reconciliation; others refuse them.
"""

from __future__ import annotations

import argparse
import inspect

from cuadra.plans import catalog
from cuadra.plans.reconciliation import reconcile_period_files
from cuadra.session import build_session

JOBS = {**catalog.JOBS, "reconcile_period_files": reconcile_period_files}
RUN_OPTIONS = ["period", "run_id", "as_of", "target", "manifests"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cuadra", description="Run one cuadra job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    for option in RUN_OPTIONS:
        parser.add_argument(f"--{option.replace('_', '-')}")
    args = parser.parse_args(argv)
    chosen = {o: getattr(args, o) for o in RUN_OPTIONS if getattr(args, o) is not None}
    unknown = chosen.keys() - inspect.signature(JOBS[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.job == "reconcile_period_files" and not args.manifests:
        parser.error("reconcile_period_files needs --manifests")
    spark = build_session()
    df = JOBS[args.job](spark, args.tables, **chosen)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

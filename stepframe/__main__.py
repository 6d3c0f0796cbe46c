"""Command line: list the ready-made jobs, or run one over a folder of tables.

    python -m stepframe list
    python -m stepframe run <job> --tables <folder> [--out <folder> --format parquet|csv|json] [--show N]
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["dataset_steps", "charts_profiles", "snapshot_jobs", "runs_lineage", "ingest_jobs", "functions_jobs", "state_jobs", "report_jobs"]


def jobs() -> dict:
    """Job name -> function taking (spark, folder of tables)."""
    out = {}
    for m in JOB_MODULES:
        mod = importlib.import_module(f"stepframe.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stepframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result to this folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m stepframe list'", file=sys.stderr)
        return 2
    from .session import build_session

    spark = build_session(args.master) if args.master else build_session()
    df = table[args.job](spark, args.tables)
    if args.out:
        writer = df.write.mode("overwrite")
        getattr(writer.option("header", True) if args.format == "csv" else writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

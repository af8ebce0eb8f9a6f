"""Command line: list the ready-to-run jobs or run one over a folder of tables.

    python -m pingscope list
    python -m pingscope run fleet_status_board /data/monitoring --show 20
    python -m pingscope run window_metrics /data/monitoring --out /lake/minute_metrics

With ``spark-submit``, pass this module's file; the session's own master and
settings are used.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("metrics_jobs", "views", "endpoints", "ingest", "streams", "models")


def jobs() -> dict:
    """Every job ``(spark, folder) -> DataFrame`` of the plan modules."""
    found = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"pingscope.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pingscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m pingscope list'", file=sys.stderr)
        return 2
    from pingscope.session import build_session
    spark = build_session(master=args.master)
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

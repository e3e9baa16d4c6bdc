"""Command-line runner: compute reports over a folder of tables and write them as Parquet.

    python -m pulsegrid --tables /data/monitoring --out /data/reports \\
        --as-of 2024-04-01T00:00:00 metrics_summary rate_limit_decisions

``--list`` prints the available reports.  Each report is written to
``<out>/<report>`` (a report that is already there is an error: take a new folder for each run).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

MODULES = [
    "pulsegrid.operators.metrics", "pulsegrid.operators.runs", "pulsegrid.operators.notes", "pulsegrid.operators.dbstats",
    "pulsegrid.operators.logs", "pulsegrid.operators.alerts", "pulsegrid.operators.health", "pulsegrid.operators.traffic",
    "pulsegrid.operators.ingest", "pulsegrid.operators.rules", "pulsegrid.operators.dashboard", "pulsegrid.plans.monitoring",
    "pulsegrid.plans.traffic_check", "pulsegrid.plans.reports",
]


def reports() -> dict[str, object]:
    """Report name -> function ``(spark, base[, as_of])`` found in the operator and plan modules."""
    out = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr, fn in vars(mod).items():
            if attr.endswith("_report") and callable(fn):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base"]:
                    out[attr[: -len("_report")]] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="pulsegrid", description=__doc__.splitlines()[0])
    ap.add_argument("--tables", help="folder holding <table>.parquet")
    ap.add_argument("--out", help="folder to write the reports to")
    ap.add_argument("--as-of", help="evaluation time (UTC, ISO 8601) for reports that take one")
    ap.add_argument("--list", action="store_true", help="list the reports and exit")
    ap.add_argument("names", nargs="*", help="reports to run (default: all)")
    args = ap.parse_args(argv)
    available = reports()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.tables or not args.out:
        ap.error("--tables and --out are required")
    unknown = [n for n in args.names if n not in available]
    if unknown:
        ap.error(f"unknown reports: {', '.join(unknown)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("pulsegrid").getOrCreate()
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
    for name in args.names or sorted(available):
        fn = available[name]
        kw = {"as_of": as_of} if as_of is not None and "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.tables, **kw).write.parquet(f"{args.out.rstrip('/')}/{name}")
        print(f"wrote {name}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())

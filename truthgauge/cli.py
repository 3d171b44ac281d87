"""Command line: run one report over a folder of tables.

    python -m truthgauge <report> <tables folder> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the report is written as
parquet. ``python -m truthgauge --list`` lists the reports.
"""

from __future__ import annotations

import argparse
import sys

from .plans import accuracy, actuals, audit, critics, generation, jobs, price_reports, releases, reviews, tables
from .streaming import ingest as streams

MODULES = [price_reports, releases, reviews, critics, accuracy, actuals, audit, generation, tables, streams]
JOBS = {name: getattr(jobs, name) for name in (
    "ingest_price_responses", "ingest_review_responses", "load_actuals", "audit_run_quality", "migrate_audit_table")}
JOBS |= {"upsert_prices": jobs.upsert_prices, "publish_kpi_views": jobs.publish_kpi_views,
        "kpi_report_job": jobs.kpi_report_job, "review_evaluation_job": jobs.review_evaluation_job}


def reports() -> dict:
    """Every function (spark, base) -> DataFrame of the report modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
            if required == 2 and code.co_varnames[:2] == ("spark", "base"):
                found[name] = fn
    found.update(JOBS)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="truthgauge", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", help="Spark master; spark-submit's setting or local[*] by default")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(available))
        return 0
    if args.report not in available or not args.base:
        parser.error(f"unknown report {args.report!r} or missing tables folder")
    from .session import build_session
    from pyspark import SparkConf
    master = args.master or SparkConf().get("spark.master", None) or "local[*]"
    spark = build_session(master=master)
    df = available[args.report](spark, args.base)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

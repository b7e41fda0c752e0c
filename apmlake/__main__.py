"""Command line: list the jobs, or run one over a folder of stored tables.

    python -m apmlake list
    python -m apmlake run license_usage_report /data/extract --show 20
    python -m apmlake run snapshot_report /data/extract --out /data/reports/snapshots --format csv
"""

from __future__ import annotations

import argparse
import inspect

from apmlake.plans import jobs


def job_table() -> dict:
    """Public jobs of ``apmlake.plans.jobs``: functions taking (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation) == "DataFrame":
            found[name.removesuffix("_job")] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="apmlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding {table}.parquet datasets")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    table = job_table()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    from apmlake.session import build_session
    from apmlake.sources.report_writer import write_table

    spark = build_session(args.master)
    result = table[args.job](spark, args.root)
    if args.out:
        result = write_table(result, args.out, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()

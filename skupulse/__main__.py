"""Command line: ``python -m skupulse <command> FOLDER``.

Commands:

- ``refresh FOLDER``: build and store all five tables, print row counts.
- ``resume FOLDER``: finish an interrupted refresh.
- ``report NAME FOLDER [--csv PATH]``: print a report, or write it as a
  CSV extract with a header line.
- ``reports``: list the report names.

``--year YEAR`` before the command chooses another analysis year than 2010.

FOLDER holds ``invoice_lines``, ``admin_codes`` and ``price_bands`` as
Parquet. Stored tables go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from skupulse.config import YEAR_KEY
from skupulse.plans import exports, jobs, stages


def report_jobs() -> dict:
    """Every report job of ``skupulse.plans.jobs`` by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skupulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "resume"):
        sub.add_parser(command).add_argument("folder")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("folder")
    report.add_argument("--csv", help="write the report here instead of printing it")
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    sub.add_parser("reports")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--year", type=int, help="analysis year (2010 if not given)")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(sorted(report_jobs())))
        return

    from skupulse.session import build_session
    spark = build_session(args.master)
    if args.year:
        spark.conf.set(YEAR_KEY, str(args.year))
    if args.command == "refresh":
        stages.full_refresh(spark, args.folder).show(truncate=False)
    elif args.command == "resume":
        stages.restart_full_refresh(spark, args.folder).show(truncate=False)
    else:
        available = report_jobs()
        if args.name not in available:
            parser.error(f"unknown report {args.name!r}; see 'python -m skupulse reports'")
        df = available[args.name](spark, args.folder)
        if args.csv:
            exports.write_csv(df, args.csv)
        else:
            df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

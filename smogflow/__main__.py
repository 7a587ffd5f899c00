"""Command line: list the queries, or run one and write its result.

    python -m smogflow list
    python -m smogflow run max_pm10_alerts --tables /data/air --output /out/alerts

With spark-submit, ship the package (``--py-files smogflow.zip``) and run this
file.  The result is written as parquet (or ``--format csv|json|noop``); the
session comes from the submit settings, plus smogflow's defaults where unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from smogflow.plans import jobs, messages, quality, readings, restart, streams

_MODULES = (readings, quality, streams, messages, jobs, restart)


def available_queries() -> dict:
    """Every plan function of (spark, folder), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty
                for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "noop"])
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from smogflow.session import build_session

    spark = build_session(app_name=f"smogflow-{args.query}")
    result = queries[args.query](spark, args.tables)
    writer = result.write.format(args.format)
    if args.format != "noop":
        writer = writer.mode("errorifexists").option("path", args.output)
    writer.save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

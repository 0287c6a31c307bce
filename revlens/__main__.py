"""Command line: run one job over a tables folder and publish its result as Parquet.

    python -m revlens full_top_words /data/exports /data/out/full_top_words
    python -m revlens run_full_report /data/exports /data/out/full-report
    python -m revlens --list

A ``run_*`` job publishes its own outputs (report text, side outputs, tables) under the folder.

The output folder must not exist. The session comes from ``spark-submit`` (or
a local one with the recommended settings when run directly).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revlens.plans import (analytics, classifier, exports, feed, history, prepared, recommend, reports, rivals,
                           spam, streams, trends)

MODULES = (reports, exports, history, prepared, analytics, trends, rivals, feed, spam, classifier, recommend,
           streams)


def publishers() -> dict:
    """Every ``run_*`` job of the plan modules taking ``(spark, tables_dir, out_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("run_") or fn.__module__ != module.__name__:
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir", "out_dir"]:
                found[name] = fn
    return found


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns = str(fn.__annotations__.get("return", ""))
            if [p.name for p in required] == ["spark", "tables_dir"] and returns.endswith("DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    publishing = publishers()
    if args.list or not args.job:
        print("\n".join(sorted(available) + sorted(publishing)))
        return 0
    if args.job not in available and args.job not in publishing:
        parser.error("give a job from --list, a tables folder and an output folder")
    if not args.tables_dir or not args.out_dir:
        parser.error("give a tables folder and an output folder")
    from revlens.session import build_session

    spark = build_session()
    if args.job in publishing:
        publishing[args.job](spark, args.tables_dir, args.out_dir)
    else:
        available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one named job from the command line.

    spark-submit --py-files caretally.zip -m caretally list
    spark-submit ... -m caretally monthly_covid_trend s3://bucket/reports --show 20
    python -m caretally refresh_tables /data/reports --save /data/out/refresh_summary

Job names are those of the ``run_<name>`` functions of the plan and
streaming modules; each reads the input tables of the given data folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = [
    "caretally.plans.cleaning", "caretally.plans.summaries", "caretally.plans.audits",
    "caretally.plans.capacity", "caretally.plans.covid_trends", "caretally.plans.reporting",
    "caretally.plans.resubmissions", "caretally.plans.flows", "caretally.plans.models",
    "caretally.plans.dashboard", "caretally.plans.hospitals",
    "caretally.streaming.jobs",
]


def jobs() -> dict:
    """Job name -> function (spark, data_dir) -> DataFrame, found by the ``run_`` prefix."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == name:
                found[attr[len("run_"):]] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the transformation it runs."""
    module = sys.modules[fn.__module__]
    plain = name[len("stream_"):] + "_stream" if name.startswith("stream_") else name
    for f in (fn, getattr(module, name, None), getattr(module, plain, None)):
        doc = (getattr(f, "__doc__", None) or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caretally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--save", help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.job == "list":
        for name in sorted(catalogue):
            print(f"{name:45s} {describe(name, catalogue[name])}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; try 'list'")
    from caretally.session import build_session

    spark = build_session(f"caretally-{args.job}")
    result = catalogue[args.job](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

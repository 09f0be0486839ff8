"""Run one job from the command line (or through ``spark-submit``).

    python -m shopfloor JOB ROOT [--out FOLDER] [--show N]

JOB is one of the names listed by ``python -m shopfloor --list``; ROOT is the
folder holding the shop's tables.  Jobs that store results write under
``--out`` (or a new folder under the shared checkpoint folder).  The first N
result rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopfloor.plans import (activity, analyses, approx, baskets, blocks, bridge, cleaning, compaction,
                             corrections, cube, customers, dashboard, forecast, history, increments,
                             inventory, lifetime, outliers, refresh, reorder, spelling, staging,
                             versions, warehouse)
from shopfloor.session import build_session
from shopfloor.streaming import alerts, upsert
from shopfloor.streaming import jobs as streams

MODULES = [cleaning, warehouse, increments, forecast, analyses, dashboard, staging, blocks, approx, inventory,
           customers, history, activity, lifetime, outliers, spelling, corrections, baskets, cube, refresh,
           reorder, bridge, versions, compaction, streams, upsert, alerts]


def available_jobs() -> dict[str, object]:
    """Every ``*_job`` function of the job modules, by name without the suffix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[:-len("_job")]] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of a job, or of the function it wraps."""
    doc = inspect.getdoc(fn)
    if not doc:
        module = sys.modules[fn.__module__]
        inner = getattr(module, name, None)
        doc = inspect.getdoc(inner) if callable(inner) else ""
    return (doc or "").split("\n")[0]


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="shopfloor", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("root", nargs="?", help="folder holding the shop's tables")
    parser.add_argument("--out", help="output folder for jobs that store results")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:30s} {describe(name, jobs[name])}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    spark = build_session(app_name=f"shopfloor-{args.job}")
    result = fn(spark, args.root, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

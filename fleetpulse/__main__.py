"""Command line: list the jobs, or run one over a folder of fleet tables.

    python -m fleetpulse list
    python -m fleetpulse run telemetry_hourly /data/fleet --show 20
    python -m fleetpulse run failure_kpis /data/fleet --write /data/out/failure_kpis

Every job is a ``run_<name>(spark, source_dir)`` function of a module in
``fleetpulse.plans``; the stream and incremental jobs are started from their
own modules in ``fleetpulse.streaming``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from fleetpulse.plans.quality import assert_checks_pass, assert_no_violations

PLAN_MODULES = (
    "alerts",
    "fill_quality",
    "machine_ids",
    "survival",
    "fluid_effect",
    "star_schema",
    "outages",
    "failure_modes",
    "remaining_life",
    "profiling",
    "quality",
    "telemetry",
    "reliability",
    "maintenance",
    "health",
    "findings",
    "ingest",
    "refresh",
)


#: Jobs whose result can fail a run, and what decides it.
STRICT_JOBS = {"quality_audit": assert_no_violations, "post_load_checks": assert_checks_pass}
#: Jobs that check their input themselves when they run strictly.
STRICT_IMPORTS = ("import_csv_exports",)


def jobs() -> dict[str, Callable]:
    """Every batch job by name."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"fleetpulse.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder with one Parquet dataset (or CSV export, for an import) per fleet table")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--write", help="write the result as Parquet to this new folder instead of printing")
    run.add_argument("--strict", action="store_true", help="exit with 1 if an audit, check or import finds a fault")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            module = inspect.getmodule(fn)
            described = getattr(module, name, None) if callable(getattr(module, name, None)) else None
            doc = inspect.getdoc(described) or inspect.getdoc(fn) or module.__doc__ or ""
            print(f"{name:36s} {doc.splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m fleetpulse list'", file=sys.stderr)
        return 2

    if args.strict and args.job not in (*STRICT_JOBS, *STRICT_IMPORTS):
        print(f"--strict goes with {', '.join((*STRICT_JOBS, *STRICT_IMPORTS))}", file=sys.stderr)
        return 2

    from .session import build_session

    spark = build_session(f"fleetpulse-{args.job}")
    job = available[args.job]
    try:
        if args.strict and args.job in STRICT_IMPORTS:
            result = job(spark, args.source_dir, strict=True)
        else:
            result = job(spark, args.source_dir)
        if args.strict and args.job in STRICT_JOBS:
            STRICT_JOBS[args.job](result)
    except ValueError as fault:
        print(fault, file=sys.stderr)
        return 1
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one fleetlens job from the command line.

    python -m fleetlens JOB DATA_DIR [--start DATE] [--end DATE] [--out PATH]
                        [--format parquet|csv|json] [--master local[8]]

Without ``--out`` the first rows are printed; with it the whole result is
written (Parquet by default).  ``python -m fleetlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetlens.config import build_session
from fleetlens.plans import (alert_replay, alerts, current, fleet, history, intake, maintenance, panel, refresh, registrations,
                             registry, reports)

JOB_MODULES = (panel, reports, alerts, alert_replay, intake, fleet, history, registrations, registry, current, refresh, maintenance)


def jobs() -> dict:
    """Every job function of the plans: public functions taking (spark, data_dir, ...)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    fn = available[args.job]
    kwargs = {k: v for k, v in (("start", args.start), ("end", args.end))
              if v is not None and k in inspect.signature(fn).parameters}
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

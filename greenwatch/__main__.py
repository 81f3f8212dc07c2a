"""Command line: run the nightly monitor or show one job's result.

    python -m greenwatch nightly DATA_DIR [--year 2026] [--out ROOT]
    python -m greenwatch show JOB DATA_DIR [--year 2026] [--rows 20]
"""

from __future__ import annotations

import argparse
import inspect

from greenwatch.plans import catalog, observations, outlook, outputs, seasonal
from greenwatch.session import OUTPUT_ROOT_CONF, build_session

MODULES = (observations, seasonal, catalog, outputs, outlook)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="greenwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="run the whole monitor and write every output")
    nightly.add_argument("data_dir")
    show = sub.add_parser("show", help="print the first rows of one job")
    show.add_argument("job")
    show.add_argument("data_dir")
    show.add_argument("--rows", type=int, default=20)
    for p in (nightly, show):
        p.add_argument("--year", type=int, default=None, help="current year (default: the run date's year)")
        p.add_argument("--out", default=None, help="output root (default: under the warehouse directory)")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    conf = {OUTPUT_ROOT_CONF: args.out} if args.out else {}
    spark = build_session(args.master, conf=conf)
    if args.command == "nightly":
        weekly = outputs.monitor_nightly_run(spark, args.data_dir, current_year=args.year)
        print(f"weekly comparison rows: {weekly.count()}")
        return
    job = find_job(args.job)
    kwargs = {"current_year": args.year} if "current_year" in inspect.signature(job).parameters else {}
    job(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m launchframe quick_reuse /data/launch_tables            # show the first rows
    python -m launchframe quick_reuse /data/launch_tables --out /data/results/quick_reuse --format parquet
    python -m launchframe --list

A job name is any ``<name>_job`` function of the plan modules.
"""

from __future__ import annotations

import argparse
import sys

from launchframe.plans import analysis, facts, feed, load, open_fields, pipeline, repair, reports, reuse, runs, star, tables
from launchframe.session import build_session

MODULES = [tables, open_fields, analysis, reuse, reports, facts, star, feed, load, runs, repair, pipeline]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[:-4]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="launchframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, e.g. quick_reuse")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            from launchframe.sources.files import write_csv
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

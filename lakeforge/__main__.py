"""Command line: ``python -m lakeforge`` (or ``spark-submit`` this module).

  refresh RAW_ROOT LAKE_ROOT      ingest new CSV files, rebuild silver and gold
  run JOB FOLDER OUT              run one job over raw tables, write Parquet to OUT
  list                            list the jobs ``run`` knows
"""

from __future__ import annotations

import argparse
import sys

from lakeforge.plans.refresh import Lakehouse
from lakeforge.queries import approx, cleaning, gold, jobs, quality, reports
from lakeforge.session import build_session

# Jobs over a folder of raw <table>.parquet files, by name.
JOBS = {}
for _module in (cleaning, gold, reports, quality, approx, jobs):
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        if callable(_fn) and not _name.startswith("_") and getattr(_fn, "__module__", "") \
                == _module.__name__:
            JOBS[_name.removesuffix("_job")] = _fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeforge")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="bronze -> silver -> gold")
    refresh.add_argument("raw_root")
    refresh.add_argument("lake_root")
    run = sub.add_parser("run", help="run one job over raw tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("out")
    sub.add_parser("list", help="list jobs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    if args.command == "refresh":
        for table, rows in Lakehouse(spark, args.lake_root).refresh(args.raw_root).items():
            print(f"{table}\t{rows}")
    else:
        JOBS[args.job](spark, args.folder).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

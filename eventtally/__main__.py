"""Run one job from the command line.

    python -m eventtally command_share /data/topics --out /data/out/command_share
    python -m eventtally top_words /data/topics --show 20
    python -m eventtally --list

The job reads the ``<name>.parquet`` tables of the given folder.  With
``--out`` the result is written as Parquet (replacing that folder); with
``--show`` the first rows are printed.  The Spark master and settings come
from ``spark-submit`` or the environment as usual; ``--master`` overrides.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventtally.plans import jobs
from eventtally.streaming import apps, products

# Jobs by name: every public function of (spark, tables_dir) in the plans and
# the streaming runs over stored tables.
JOBS = {
    name: fn
    for module in (jobs, apps, products)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventtally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job name and a tables folder are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"eventtally-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

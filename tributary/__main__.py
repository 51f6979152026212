"""Run one job from ``tributary.plans`` on a folder of tables.

    python -m tributary list
    python -m tributary weblogs.top_clients /data/tables [--out /data/results/top_clients] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. On a cluster, submit the same module with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tributary.plans as plans
from tributary.session import create_session


def available_jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tributary.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[f"{info.name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function from tributary.plans, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--partitions", type=int, help="shuffle partitions (default: the session's own setting)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data folder; try 'list' ({len(jobs)} jobs)")
    spark = create_session(args.master, shuffle_partitions=args.partitions)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

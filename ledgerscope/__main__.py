"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m ledgerscope list
    python -m ledgerscope run daily_transactions --base /data/ledger --out /data/results/daily_transactions

A job is any ``<name>_job(spark, base)`` function of ``ledgerscope.plans`` or
``ledgerscope.streaming``; its result is written as Parquet to ``--out`` (replaced).  Settings
such as ``spark.checkpoint.dir`` come from ``--conf key=value`` or from the cluster's defaults.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

JOB_PACKAGES = ("ledgerscope.plans", "ledgerscope.streaming")


def find_jobs() -> dict[str, Callable]:
    """Job name -> function, for every ``*_job`` function in the job packages."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            for attr in dir(module):
                fn = getattr(module, attr)
                if attr.endswith("_job") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                    jobs[attr[:-len("_job")]] = fn
    return jobs


def run(spark, name: str, base: str, out: str) -> int:
    """Run job ``name`` over ``base``, replace ``out`` with its result, return the row count written."""
    jobs = find_jobs()
    if name not in jobs:
        raise SystemExit(f"unknown job {name!r}; run 'python -m ledgerscope list'")
    jobs[name](spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).count()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    one = sub.add_parser("run", help="run one job and write its result as Parquet")
    one.add_argument("job")
    one.add_argument("--base", required=True, help="folder holding <table>.parquet")
    one.add_argument("--out", required=True, help="folder the result is written to (replaced)")
    one.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    one.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(find_jobs()):
            print(name)
        return
    from ledgerscope.session import build_session
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"ledgerscope-{args.job}", conf)
    try:
        print(f"{args.job}: {run(spark, args.job, args.base, args.out)} rows -> {args.out}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

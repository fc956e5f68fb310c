"""Run a dimtrail job from the command line and write its result as Parquet.

    python -m dimtrail list
    python -m dimtrail run next_type2_table --folder /data/customers --out /data/out/scd2

``run`` takes any job of ``dimtrail.plans.loads``, ``replay`` or ``inspect`` (functions of
``(spark, folder)``), evaluates it on the tables in ``--folder`` and writes the result to
``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect as pyinspect
import sys

from dimtrail.plans import inspect, loads, replay


def jobs() -> dict:
    out = {}
    for mod in (loads, replay, inspect):
        for name, fn in vars(mod).items():
            if (pyinspect.isfunction(fn) and fn.__module__ == mod.__name__
                    and not name.startswith("_")
                    and list(pyinspect.signature(fn).parameters)[:2] == ["spark", "folder"]):
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dimtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--folder", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="where to write the result (must not exist)")
    run.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m dimtrail list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from dimtrail.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"dimtrail-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m cabflow monthly_zone_revenue /data/raw --show 20

Runs ``run_<job>(spark, data_dir)`` from ``cabflow.jobs``, then shows the
first rows, or counts the rows when ``--show 0`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import cabflow.jobs


def find_job(name: str):
    """The ``run_<name>`` function of the job modules."""
    for info in pkgutil.iter_modules(cabflow.jobs.__path__):
        if info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"cabflow.jobs.{info.name}")
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m cabflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. monthly_zone_revenue")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show; 0 only counts")
    args = parser.parse_args()

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cabflow-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.data_dir)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())


if __name__ == "__main__":
    main()

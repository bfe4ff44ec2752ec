"""Run one job over a folder of input tables: ``python -m cinerank JOB DATA_DIR [--out DIR] [--show N]``.

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, ``spark.checkpoint.dir``, AQE) apply.  ``--out`` names the folder
for written tables; ``--show`` prints that many result rows, otherwise the result
is only counted.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinerank.plans import bulk_load, crawl, deliveries, recommend, requests, tables, training

JOB_MODULES = (bulk_load, crawl, deliveries, recommend, requests, tables, training)


def available_jobs() -> dict:
    """Public functions of the plan modules whose first two parameters are (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m cinerank", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="folder for written tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinerank-{args.job}").getOrCreate()
    fn = jobs[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()

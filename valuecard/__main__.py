"""Run one job from the command line.

    python -m valuecard JOB --input FOLDER [--output FOLDER] [--show N]
                        [--state S] [--ownership O] [--type T] [--q TEXT]
                        [--published TABLE]

JOB is any function of :mod:`valuecard.plans.catalog`; FOLDER holds
``<table>.parquet`` for the five raw tables. With ``--output`` the job's result is written
there as Parquet (publishing jobs also write their own tables under it); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from valuecard.plans import catalog
from valuecard.session import recommended_conf
from valuecard.sinks.files import write_parquet


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and name != "dashboard_refresh_slice"
    }


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="valuecard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--state", default="")
    parser.add_argument("--ownership", default="")
    parser.add_argument("--type", dest="hospital_type", default="")
    parser.add_argument("--q", default="")
    parser.add_argument("--published", help="the output folder of a build, whose master dashboard filters read instead of the feeds")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName(f"valuecard-{args.job}")
        for key, value in recommended_conf(8).items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("state", "ownership", "hospital_type", "q", "published") if k in params}
    if "out_dir" in params and args.output:
        kwargs["out_dir"] = args.output
    result = fn(spark, args.input, **kwargs)
    if args.output and "out_dir" not in params:
        write_parquet(result, args.output.rstrip("/") + f"/{args.job}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m propensa --list
    python -m propensa build_customer_profiles /data/marketplace --out /warehouse/propensa/profiles
    spark-submit --py-files propensa.zip propensa/__main__.py campaign_summary /data/marketplace

The job reads the raw tables in ``tables_dir``. Its result is written as a
new version under ``--out`` (Parquet), or shown on the console when
``--out`` is not given. Jobs that keep their own tables (the profile store,
fitted state, weights, logs) put them under ``spark.propensa.storeDir`` or
the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import sys
from inspect import isfunction

from pyspark.sql import DataFrame

from propensa.plans import features, ingest, insights, model, profiles, scoring

JOBS = {
    name: fn
    for module in (ingest, profiles, features, model, scoring, insights)
    for name, fn in vars(module).items()
    if isfunction(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir") and fn.__code__.co_varnames[2 : fn.__code__.co_argcount] in ((), ("people",))
    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="propensa", description="Run one credit-propensity job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of raw tables, one <table>.parquet each")
    parser.add_argument("--people", type=int, help="score only the first so many profiles by id (scoring and campaign jobs)")
    parser.add_argument("--out", help="write the result as a new version under this folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")

    limited = {} if args.people is None else {"people": args.people}
    if limited and JOBS[args.job].__code__.co_argcount == 2:
        parser.error(f"{args.job} doesn't take --people")

    from pyspark.sql import SparkSession

    from propensa.session import apply_recommended_conf, ship_package
    from propensa.sources.versions import new_version

    spark = SparkSession.builder.appName(f"propensa-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    ship_package(spark)
    result = JOBS[args.job](spark, args.tables_dir, **limited)
    if args.out:
        path = new_version(args.out)
        result.write.parquet(path)
        print(path)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

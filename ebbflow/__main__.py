"""Command line: ``python -m ebbflow JOB DATA_DIR [--arg NAME=VALUE ...] [--show N] [--out PATH]``.

Runs one job over an export folder on the session Spark is configured with
(``spark-submit`` settings, or a local session). ``--arg`` passes a keyword
argument to the job as a string (``--arg start=20210101 --arg end=20210107``)
or, with a ``:int`` suffix on the name, as an integer
(``--arg as_of:int=1609804800000000``). Jobs that publish tables write them
under ``spark.checkpoint.dir``; ``--out`` also writes the job's result as
Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ebbflow.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="ebbflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--arg", action="append", default=[], help="job keyword argument NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ebbflow-{args.job}").getOrCreate()
    kwargs = {}
    for item in args.arg:
        name, _, value = item.partition("=")
        if name.endswith(":int"):
            kwargs[name[: -len(":int")]] = int(value)
        else:
            kwargs[name] = value
    result = JOBS[args.job](spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

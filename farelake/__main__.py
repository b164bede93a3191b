"""Run one named job over a folder of input tables.

    python -m farelake --list
    python -m farelake hot_flights_report /data/fares --show 20
    python -m farelake build_trip_table /data/fares --out /data/out/trips

Master, partitions and all other settings are those of the session that Spark
is configured to give, for example through spark-submit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farelake.plans.catalog import jobs
from farelake.sources.store import temporary_tables


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run, list or write one job."""
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding fare_legs.parquet, fare_trips.parquet, ...")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this path (fails if it exists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        for name, fn in catalog.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in catalog or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.getOrCreate()
    with temporary_tables(spark):
        df = catalog[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

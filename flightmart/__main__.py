"""Run one job from the command line: ``python -m flightmart JOB TABLES_DIR [--rows N] [--out DIR]``.

Prints the first rows of the result, or writes the whole result as Parquet
to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from flightmart import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightmart", description="Run a flightmart job over a folder of tables.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir", help="folder holding departures.parquet, export_lines.parquet, ...")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flightmart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files termsift.zip termsift/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m termsift top_terms_per_category /data/tables /data/out/top_terms

JOB is the name of a job function in ``termsift.plans`` (``reviews``, ``files``,
``incremental``, ``approx``, ``models``, ``changes``, ``patterns`` or ``activity``). OUTPUT_DIR must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from termsift.plans import activity, approx, changes, files, incremental, models, patterns, reviews

MODULES = (reviews, files, incremental, approx, models, changes, patterns, activity)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="termsift", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"termsift-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main(sys.argv[1:])

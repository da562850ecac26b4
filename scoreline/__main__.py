"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files scoreline.zip scoreline/__main__.py user_scores /data/quiz /out/user_scores
    python -m scoreline cdc_to_leaderboard /data/quiz /out/board --local

The job name is any function of ``scoreline.jobs`` taking ``(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

JOB_MODULES = ("scoring", "cdc", "pipeline", "serving", "notices", "seed", "quality")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"scoreline.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scoreline")
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding the landed tables and dumps")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--local", action="store_true", help="use a local session instead of the submitted one")
    args = parser.parse_args(argv)
    if args.local:
        from scoreline.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.getOrCreate()
    find_job(args.job)(spark, args.base_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

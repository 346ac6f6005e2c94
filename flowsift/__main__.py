"""Run one flowsift job from the command line.

    python -m flowsift flows.training_class_counts /data/flows
    python -m flowsift training.retrain_bundle /data/flows --out /data/reports/validation

The job is named as ``<module>.<function>`` inside ``flowsift.plans``; it runs on the data folder
and its result is shown (``--show N`` rows) or written as Parquet to ``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m flowsift", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function inside flowsift.plans, e.g. flows.training_class_counts")
    parser.add_argument("data_dir", help="folder holding flow_records.parquet, packet_frames.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as module.function, e.g. flows.training_class_counts")
    module = importlib.import_module(f"flowsift.plans.{module_name}")
    job = getattr(module, func_name, None)
    if not callable(job):
        parser.error(f"no job {func_name!r} in flowsift.plans.{module_name}")

    spark = SparkSession.builder.appName(f"flowsift {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

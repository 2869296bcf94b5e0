"""Run one job from the command line and write its result.

    python -m gwasframe plans.divergence:divergence_by_chromosome DATA_DIR OUT_DIR [--format csv|parquet]

The job is named as ``module:function`` inside the package; it is called
with the session and ``DATA_DIR`` (and ``output_dir`` when it accepts one,
so jobs that write their own outputs put them under ``OUT_DIR``).  The
returned DataFrame is written to ``OUT_DIR/result``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gwasframe")
    parser.add_argument("job", help="module:function inside gwasframe, e.g. plans.loci:distance_clumping")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"gwasframe.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"gwasframe {args.job}").getOrCreate()
    kwargs = {"output_dir": args.out_dir} if "output_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **kwargs)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(f"{args.out_dir}/result")
    else:
        writer.parquet(f"{args.out_dir}/result")


if __name__ == "__main__":
    main()

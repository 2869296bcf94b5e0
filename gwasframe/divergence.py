"""The whole CSA-versus-EUR divergence job on two trait files.

    python -m gwasframe.divergence LEAD_FILE OTHER_FILE OUT_DIR

Each input is a file, folder or glob of delimited text (gzip or not) or a
Parquet table. LEAD_FILE is a quantitative trait, whose significant variants
are scored; OTHER_FILE is a case/control trait. Both headers are checked
before anything is written; variant scores, the chromosome summary and the
row counts replace what earlier runs left in OUT_DIR.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gwasframe.plans.divergence import run_divergence


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gwasframe.divergence")
    parser.add_argument("lead_file")
    parser.add_argument("other_file")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gwasframe divergence").getOrCreate()
    outcome = run_divergence(spark, args.lead_file, args.other_file, args.out_dir)
    for stage, rows in outcome["stage_counts"].items():
        print(f"{stage}: {rows} rows")


if __name__ == "__main__":
    main()

"""The files each writing job leaves behind, and that a rerun replaces them."""

import os

from pyspark.sql import functions as F

from gwasframe.plans import association as A
from gwasframe.plans import ingest as I
from gwasframe.schema import layout_columns
from tests.helpers import assert_same_rows


def _csv(spark, path):
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def test_extracts_are_written_per_trait_and_replaced(spark, sf_dir, out_dir):
    for _ in range(2):
        result = A.association_extract_neglog(spark, sf_dir, out_dir)
    for trait in ("triglyceride", "diabetes"):
        written = _csv(spark, f"{out_dir}/extract_neglog_{trait}")
        assert written.columns == ["chr", "pos", "variant_id", "neglog10_pval_EUR", "neglog10_pval_CSA"]
        assert written.count() == result.where(F.col("trait") == trait).count()


def test_top_hits_are_one_ordered_file_per_trait_and_population(spark, sf_dir, out_dir):
    result = A.top_hits_per_chr_neglog(spark, sf_dir, out_dir)
    for trait in ("triglyceride", "diabetes"):
        for pop in ("EUR", "CSA"):
            folder = f"{out_dir}/top_hits_neglog/trait={trait}/population={pop}"
            files = [f for f in os.listdir(folder) if f.endswith(".csv")]
            assert len(files) == 1
            with open(os.path.join(folder, files[0])) as fh:
                header, *rows = [line.rstrip("\n").split(",") for line in fh]
            keys = [(int(r[header.index("chr_index")]), int(r[header.index("rank")])) for r in rows]
            assert keys == sorted(keys)
            assert len(rows) == result.where((F.col("trait") == trait) & (F.col("population") == pop)).count()


def test_manhattan_points_are_written(spark, sf_dir, out_dir):
    result = A.manhattan_points_neglog(spark, sf_dir, out_dir)
    assert _csv(spark, f"{out_dir}/manhattan_neglog").count() == result.count()


def test_ingest_writes_typed_rows_per_layout_and_quarantine(spark, sf_dir, out_dir):
    rows = I.ingest_sumstats_files(spark, sf_dir, out_dir)
    total = 0
    for kind in ("quantitative", "case_control"):
        typed = spark.read.parquet(f"{out_dir}/typed/{kind}")
        assert set(layout_columns(kind)) <= set(typed.columns)
        total += typed.count()
    assert total == rows.count()
    bad = []
    for kind in ("quantitative", "case_control"):
        folder = f"{out_dir}/quarantine/{kind}"
        if any(name.startswith("file_name=") for name in os.listdir(folder)):
            bad += spark.read.parquet(folder).select("file_name", "line_no", "line", "reason").collect()
    assert_same_rows(bad, I.quarantine_bad_lines(spark, sf_dir).collect())

import os
import shutil

import pytest
from pyspark.sql import functions as F

from gwasframe.plans import divergence as D
from gwasframe.schema import layout_columns
from gwasframe.sources.results import read_result, write_report, write_result
from gwasframe.sources.tables import LayoutError, read_sumstats
from tests.helpers import assert_same_rows, compare_with_sql


def _as_tsv(df, path, rename=None):
    cols = [F.col(c).alias(rename.get(c, c)) if rename else F.col(c) for c in df.columns]
    (df.select(*cols).coalesce(2).write.mode("overwrite").option("sep", "\t").option("header", True)
       .option("nullValue", "NA").option("compression", "gzip").csv(path))
    return path


@pytest.mark.parametrize("table,kind", [("quant_sumstats", "quantitative"),
                                        ("casecontrol_sumstats", "case_control")])
def test_gzip_tsv_round_trip(spark, data_root, out_dir, table, kind):
    src = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    folder = _as_tsv(src, os.path.join(out_dir, table))
    first = sorted(f for f in os.listdir(folder) if f.endswith(".csv.gz"))[0]
    back = read_sumstats(spark, os.path.join(folder, first), kind)
    assert back.columns == layout_columns(kind)
    whole = read_sumstats(spark, os.path.join(folder, "*.csv.gz"), kind)
    assert_same_rows(whole.collect(), src.collect())


def test_wrong_header_is_rejected(spark, data_root, out_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/quant_sumstats.parquet")
    # A renamed column that no query reads still rejects the file.
    folder = _as_tsv(src, os.path.join(out_dir, "renamed"), rename={"af_MID": "AF_MID"})
    with pytest.raises(LayoutError):
        read_sumstats(spark, os.path.join(folder, "*.csv.gz"), "quantitative")
    with pytest.raises(LayoutError):
        read_sumstats(spark, f"{data_root}/sf0.001/quant_sumstats.parquet", "case_control")


def test_block_gzip_name_is_rejected(spark, data_root, out_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/quant_sumstats.parquet")
    folder = _as_tsv(src, os.path.join(out_dir, "bgz"))
    part = sorted(f for f in os.listdir(folder) if f.endswith(".csv.gz"))[0]
    bgz = os.path.join(out_dir, "trait.tsv.bgz")
    shutil.copy(os.path.join(folder, part), bgz)
    with pytest.raises(LayoutError):
        read_sumstats(spark, bgz, "quantitative")


def test_missing_values_read_as_null(spark, out_dir):
    # Made-up two-row file: NA in a double and in a flag.
    cols = layout_columns("quantitative")
    row = ["1", "100", "A", "G"] + ["NA"] + ["1.0"] * 33 + ["NA"] + ["false"] * 5
    path = os.path.join(out_dir, "tiny.tsv")
    with open(path, "w") as f:
        f.write("\t".join(cols) + "\n" + "\t".join(row) + "\n")
    r = read_sumstats(spark, path, "quantitative").collect()[0]
    assert r.af_meta_hq is None and r.low_confidence_AFR is None and r.low_confidence_AMR is False


def test_result_and_report_sinks(spark, sf_dir, out_dir):
    by_chr = D.divergence_by_chromosome(spark, sf_dir)
    write_result(by_chr, os.path.join(out_dir, "by_chr"))
    back = read_result(spark, os.path.join(out_dir, "by_chr"), D.by_chr_schema())
    assert_same_rows(back.collect(), by_chr.collect())
    write_report(by_chr, os.path.join(out_dir, "ordered"), ["num_variants", "chr"])
    files = [f for f in os.listdir(os.path.join(out_dir, "ordered")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out_dir, "ordered", files[0])) as f:
        counts = [int(line.rstrip("\n").split(",")[-1]) for line in f.readlines()[1:]]
    assert counts == sorted(counts)


def test_divergence_job_on_text_inputs(spark, sf_dir, con, out_dir):
    lead = _as_tsv(spark.read.parquet(f"{sf_dir}/quant_sumstats.parquet"), os.path.join(out_dir, "tg"))
    other = _as_tsv(spark.read.parquet(f"{sf_dir}/casecontrol_sumstats.parquet"), os.path.join(out_dir, "db"))
    res = D.run_divergence(spark, os.path.join(lead, "*.csv.gz"), os.path.join(other, "*.csv.gz"),
                           os.path.join(out_dir, "divergence"))
    compare_with_sql(res["scored"], con, D.DIVERGENCE_VARIANT_SCORES_SQL)
    compare_with_sql(res["by_chr"], con, D.DIVERGENCE_BY_CHROMOSOME_SQL)
    expected = dict(con.execute(D.DIVERGENCE_STAGE_COUNTS_SQL).fetchall())
    assert res["stage_counts"] == expected


def test_undeclared_layout_is_read_by_name_and_else_by_value(spark, data_root, out_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/casecontrol_sumstats.parquet")
    folder = _as_tsv(src, os.path.join(out_dir, "known"))
    assert read_sumstats(spark, os.path.join(folder, "*.csv.gz"), None).schema == \
        read_sumstats(spark, f"{data_root}/sf0.001/casecontrol_sumstats.parquet", "case_control").schema
    odd = _as_tsv(src.select("chr", "pos", "beta_EUR", F.col("low_confidence_EUR").alias("note")),
                  os.path.join(out_dir, "other"))
    df = read_sumstats(spark, os.path.join(odd, "*.csv.gz"), None)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["string", "integer", "double", "boolean"]
    assert df.count() == src.count()


def test_input_file_profile(spark, data_root):
    from gwasframe.plans.profile import input_file_profile
    path = f"{data_root}/sf0.001/quant_sumstats.parquet"
    rows = input_file_profile(spark.read.parquet(path)).collect()
    assert len(rows) == 1 and rows[0].n_rows == spark.read.parquet(path).count()
    assert rows[0].n_bytes == os.path.getsize(path)


def test_one_bad_shard_rejects_the_input(spark, data_root, out_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/quant_sumstats.parquet")
    folder = _as_tsv(src, os.path.join(out_dir, "shards"))
    bad = _as_tsv(src.limit(10), os.path.join(out_dir, "bad"), rename={"se_EUR": "se_eur"})
    part = sorted(f for f in os.listdir(bad) if f.endswith(".csv.gz"))[0]
    shutil.copy(os.path.join(bad, part), os.path.join(folder, "part-99999-bad.csv.gz"))
    with pytest.raises(LayoutError):
        read_sumstats(spark, folder, "quantitative")
    from gwasframe.sources.tables import file_headers
    headers = file_headers(spark, folder)
    assert len(headers) >= 2 and sum("se_eur" in h for h in headers.values()) == 1


def test_text_files_to_snapshot(spark, data_root, out_dir):
    import duckdb

    from gwasframe.plans.variants import TRAIT_SUMSTATS_SNAPSHOT_SQL, read_snapshot, snapshot_from_text
    src = f"{data_root}/sf0.001"
    tg = _as_tsv(spark.read.parquet(f"{src}/quant_sumstats.parquet"), os.path.join(out_dir, "tg_text"))
    db = _as_tsv(spark.read.parquet(f"{src}/casecontrol_sumstats.parquet"), os.path.join(out_dir, "db_text"))
    census = snapshot_from_text(spark, {"triglyceride": tg, "diabetes": db}, os.path.join(out_dir, "snap"))
    small = duckdb.connect()
    for t in ("quant_sumstats", "casecontrol_sumstats"):
        small.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    compare_with_sql(census, small, TRAIT_SUMSTATS_SNAPSHOT_SQL)
    back = read_snapshot(spark, os.path.join(out_dir, "snap", "snapshot", "quant_sumstats"), "triglyceride")
    assert_same_rows(back.drop("trait").select(*src_cols(spark, src)).collect(),
                     spark.read.parquet(f"{src}/quant_sumstats.parquet").collect())


def src_cols(spark, src):
    return spark.read.parquet(f"{src}/quant_sumstats.parquet").columns

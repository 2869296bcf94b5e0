import pytest

from gwasframe.plans import reports as R
from tests.helpers import compare_with_sql

CASES = [
    (R.divergence_long_job, R.DIVERGENCE_LONG_SQL),
    (R.divergence_matrix_job, R.DIVERGENCE_MATRIX_SQL),
    (R.divergence_summary_job, R.DIVERGENCE_SUMMARY_SQL),
    (R.sort_genome_order_job, R.SORT_GENOME_ORDER_SQL),
    (R.heterogeneity_crosscheck_job, R.HETEROGENEITY_CROSSCHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    compare_with_sql(job(spark, sf_dir), con, sql)


def test_summary_is_unweighted_mean_of_chromosome_means(spark):
    long = spark.createDataFrame(
        [("1", 1, "triglyceride", 1.0, 1), ("2", 2, "triglyceride", 3.0, 9)],
        "chr string, chr_index int, trait string, mean_abs_z double, num_variants long")
    row = R.divergence_summary(long).collect()[0]
    assert row.overall_mean_abs_z == 2.0
    assert row.total_variants == 10
    assert row.top_chr == "2" and row.top_mean_abs_z == 3.0


def test_summary_ties_go_to_lower_chromosome(spark):
    long = spark.createDataFrame(
        [("X", 23, "diabetes", 2.0, 1), ("10", 10, "diabetes", 2.0, 1), ("3", 3, "diabetes", None, 4)],
        "chr string, chr_index int, trait string, mean_abs_z double, num_variants long")
    row = R.divergence_summary(long).collect()[0]
    assert row.top_chr == "10"


def test_genome_order_puts_ten_after_nine(spark):
    by_chr = spark.createDataFrame([("10",), ("X",), ("2",), ("1",)], "chr string")
    rows = R.sort_genome_order(by_chr).orderBy("row_order").collect()
    assert [r.chr for r in rows] == ["1", "2", "10", "X"]


def test_crosscheck_constant_column_gives_null_r(spark):
    by_chr = spark.createDataFrame(
        [("1", 1.0, 0.5), ("2", 1.0, 0.7), ("3", None, 0.1)],
        "chr string, mean_db_heterogeneity_hq double, mean_abs_z_diabetes double")
    rows = R.heterogeneity_crosscheck(by_chr).collect()
    assert len(rows) == 3 and all(r.pearson_r is None for r in rows)


def test_divergence_report_writes_every_table(spark, sf_dir, out_dir):
    import os
    report = R.divergence_report(spark, sf_dir, out_dir).collect()
    assert len({r.row for r in report if r.table == "summary"}) == 2
    summary = R.divergence_summary_job(spark, sf_dir).where("trait = 'diabetes'").first()
    values = {(r.table, r.row, r.measure): r.value for r in report}
    assert values["summary", "diabetes", "top_chr"] == summary.top_chr
    assert float(values["bar", f"{summary.top_chr} diabetes", "mean_abs_z"]) == float(
        values["heatmap", "diabetes", f"chr_{summary.top_chr}"])
    assert {r.table for r in report} == {"genome_order", "bar", "heatmap", "crosscheck", "summary"}
    for name in ("genome_order", "bar", "heatmap", "crosscheck", "summary"):
        files = [f for f in os.listdir(f"{out_dir}/divergence_{name}") if f.endswith(".csv")]
        assert len(files) == 1


def test_command_line_runner(spark, sf_dir, out_dir):
    from gwasframe.__main__ import main
    main(["plans.variants:population_coverage_overlap", sf_dir, out_dir])
    back = spark.read.parquet(f"{out_dir}/result")
    assert back.count() == 8


def test_command_line_runner_with_a_writing_job(spark, sf_dir, con, out_dir):
    import os

    from gwasframe.__main__ import main
    from gwasframe.plans import divergence as D
    main(["plans.divergence:divergence_variant_scores", sf_dir, out_dir, "--format", "csv"])
    for name in ("variant_scores", "chromosome_summary", "stage_counts", "result"):
        assert os.path.isdir(os.path.join(out_dir, name)), name
    stages = spark.read.option("header", True).csv(os.path.join(out_dir, "stage_counts")).collect()
    assert {r.stage: int(r.n_rows) for r in stages} == dict(con.execute(D.DIVERGENCE_STAGE_COUNTS_SQL).fetchall())

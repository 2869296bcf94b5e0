"""Plan shape: no Python evaluation, one scan per profiled table, partial top-k before the shuffle."""

import pytest

from gwasframe.plans import association as A
from gwasframe.plans import divergence as D
from gwasframe.plans import profile as P
from gwasframe.plans import statistics as S
from gwasframe.plans import variants as V


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [A.top_hits_per_chr_neglog, A.manhattan_points_pval, D.divergence_by_chromosome,
                                 P.missing_counts, V.significant_counts_by_chr, S.pvalue_quantiles_approx,
                                 S.genomic_inflation_lambda_approx])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_each_table_scanned_once_for_profiles(spark, sf_dir):
    for job in (P.missing_counts, P.value_range, P.mean_allele_frequency, V.low_confidence_rates):
        plan = _plan(job(spark, sf_dir))
        assert plan.count("quant_sumstats.parquet") == 1, job.__name__
        assert plan.count("casecontrol_sumstats.parquet") == 1, job.__name__


def test_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    df = A.top_hits_per_chr_neglog(spark, sf_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_pushes_filters_and_prunes_columns(spark, sf_dir):
    df = A.association_extract_neglog(spark, sf_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<chr:string,pos:int,ref:string,alt:string,neglog10_pval_CSA:double," in plan
    assert "af_AFR" not in plan


def test_exact_ranks_avoid_single_partition_windows(spark, sf_dir):
    plan = _plan(A.qq_points_neglog(spark, sf_dir))
    assert "SinglePartition" not in plan

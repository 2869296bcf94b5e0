import pytest

from gwasframe.plans import association as A

CASES = [
    (A.association_extract_neglog, A.CONFIDENT_EXTRACT_NEGLOG_SQL),
    (A.association_extract_pval, A.CONFIDENT_EXTRACT_PVAL_SQL),
    (A.top_hits_per_chr_neglog, A.TOP_HITS_PER_CHR_NEGLOG_SQL),
    (A.top_hits_per_chr_pval, A.TOP_HITS_PER_CHR_PVAL_SQL),
    (A.top_hits_global_neglog, A.TOP_HITS_GLOBAL_NEGLOG_SQL),
    (A.top_hits_global_pval, A.TOP_HITS_GLOBAL_PVAL_SQL),
    (A.qq_points_neglog, A.QQ_POINTS_NEGLOG_SQL),
    (A.qq_points_pval, A.QQ_POINTS_PVAL_SQL),
    (A.manhattan_points_neglog, A.MANHATTAN_POINTS_NEGLOG_SQL),
    (A.manhattan_points_pval, A.MANHATTAN_POINTS_PVAL_SQL),
    (A.manhattan_axis, A.MANHATTAN_AXIS_SQL),
    (A.manhattan_binned, A.MANHATTAN_BINNED_SQL),
    (A.pvalue_underflow, A.PVALUE_UNDERFLOW_SQL),
    (A.floor_zero_pvalues, A.FLOOR_ZERO_PVALUES_SQL),
    (A.drop_zero_pvalues_job, A.DROP_ZERO_PVALUES_SQL),
    (A.drop_missing_chr_job, A.DROP_MISSING_CHR_SQL),
    (A.top_hits_per_chr_all_populations, A.TOP_HITS_PER_CHR_ALL_POPULATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    from tests.helpers import compare_with_sql
    compare_with_sql(job(spark, sf_dir), con, sql)

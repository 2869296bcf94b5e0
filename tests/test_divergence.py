import pytest

from gwasframe.plans import divergence as D
from tests.helpers import compare_with_sql

CASES = [
    (D.divergence_variant_scores, D.DIVERGENCE_VARIANT_SCORES_SQL),
    (D.divergence_by_chromosome, D.DIVERGENCE_BY_CHROMOSOME_SQL),
    (D.divergence_lead_diabetes, D.DIVERGENCE_LEAD_DIABETES_SQL),
    (D.divergence_stage_counts, D.DIVERGENCE_STAGE_COUNTS_SQL),
    (D.divergent_variants, D.DIVERGENT_VARIANTS_SQL),
    (D.divergence_all_population_pairs, D.DIVERGENCE_ALL_POPULATION_PAIRS_SQL),
    (D.effect_direction_concordance, D.EFFECT_DIRECTION_CONCORDANCE_SQL),
    (D.beta_correlation_by_chr, D.BETA_CORRELATION_BY_CHR_SQL),
    (D.effect_transfer_fit, D.EFFECT_TRANSFER_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    compare_with_sql(job(spark, sf_dir), con, sql)


def test_swapping_the_pair_negates_z(spark, sf_dir):
    tables = D._tables(spark, sf_dir)
    fwd, by_fwd, _ = D.ancestry_divergence(tables, "triglyceride")
    rev, by_rev, _ = D.ancestry_divergence(tables, "triglyceride", pops=("EUR", "CSA"))
    a = sorted((r.variant_id, r.z_triglyceride, r.z_diabetes) for r in fwd.collect())
    b = sorted((r.variant_id, None if r.z_triglyceride is None else -r.z_triglyceride,
                None if r.z_diabetes is None else -r.z_diabetes) for r in rev.collect())
    assert a == b
    assert sorted(by_fwd.collect()) == sorted(by_rev.collect())


def test_other_population_pair_and_thresholds(spark, sf_dir, con):
    tables = D._tables(spark, sf_dir)
    scored, _, parts = D.ancestry_divergence(tables, "triglyceride", threshold=5.0, pops=("AFR", "EUR"),
                                             critical=1.0)
    assert "tg_beta_AFR" in scored.columns and "db_se_AFR" in scored.columns
    n = con.execute("""
        SELECT count(*) FROM quant_sumstats l JOIN casecontrol_sumstats o USING (chr, pos, ref, alt)
        WHERE l.beta_AFR IS NOT NULL AND l.se_AFR IS NOT NULL AND l.beta_EUR IS NOT NULL AND l.se_EUR IS NOT NULL
          AND l.low_confidence_AFR = false AND l.low_confidence_EUR = false
          AND o.beta_AFR IS NOT NULL AND o.se_AFR IS NOT NULL AND o.beta_EUR IS NOT NULL AND o.se_EUR IS NOT NULL
          AND o.low_confidence_AFR = false AND o.low_confidence_EUR = false
          AND l.neglog10_pval_EUR > 5.0 AND NOT isnan(l.neglog10_pval_EUR)""").fetchone()[0]
    assert scored.count() == n
    flags = scored.select("z_triglyceride", "significant_triglyceride").collect()
    assert all(r.significant_triglyceride == (abs(r.z_triglyceride) > 1.0) for r in flags if r.z_triglyceride is not None)

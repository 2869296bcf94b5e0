import pytest

from gwasframe.plans import variants as V
from tests.helpers import compare_with_sql

CASES = [
    (V.trait_variant_overlap, V.TRAIT_VARIANT_OVERLAP_SQL),
    (V.significant_counts_by_chr, V.SIGNIFICANT_COUNTS_BY_CHR_SQL),
    (V.cross_trait_shared_hits, V.CROSS_TRAIT_SHARED_HITS_SQL),
    (V.heterogeneity_significant_counts, V.HETEROGENEITY_SIGNIFICANT_COUNTS_SQL),
    (V.variant_type_counts, V.VARIANT_TYPE_COUNTS_SQL),
    (V.missing_counts_by_chr, V.MISSING_COUNTS_BY_CHR_SQL),
    (V.population_coverage_overlap, V.POPULATION_COVERAGE_OVERLAP_SQL),
    (V.variant_duplicate_report, V.VARIANT_DUPLICATE_REPORT_SQL),
    (V.deduplicate_quant_sumstats, V.DEDUPLICATE_QUANT_SUMSTATS_SQL),
    (V.multi_allelic_sites, V.MULTI_ALLELIC_SITES_SQL),
    (V.allele_frequency_difference, V.ALLELE_FREQUENCY_DIFFERENCE_SQL),
    (V.allele_frequency_spectrum, V.ALLELE_FREQUENCY_SPECTRUM_SQL),
    (V.low_confidence_rates, V.LOW_CONFIDENCE_RATES_SQL),
    (V.trait_sumstats_snapshot, V.TRAIT_SUMSTATS_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    compare_with_sql(job(spark, sf_dir), con, sql)


def test_approx_distinct_is_within_two_percent(spark, any_dir, any_con):
    con = any_con
    rows = {r.trait: r for r in V.approx_distinct_variants(spark, any_dir).collect()}
    for trait, table in (("triglyceride", "quant_sumstats"), ("diabetes", "casecontrol_sumstats")):
        n, exact = con.execute(
            f"SELECT count(*), count(DISTINCT (chr, pos, ref, alt)) FROM {table}").fetchone()
        assert rows[trait].n_rows == n
        assert abs(rows[trait].approx_distinct - exact) <= 0.02 * exact


def test_snapshot_written_files_match_census(spark, sf_dir, con, out_dir):
    census = V.trait_sumstats_snapshot(spark, sf_dir, out_dir)
    from tests.helpers import compare_with_sql as cmp
    cmp(census, con, V.TRAIT_SUMSTATS_SNAPSHOT_SQL)
    back = spark.read.parquet(f"{out_dir}/snapshot/quant_sumstats")
    assert set(back.columns) >= set(spark.read.parquet(f"{sf_dir}/quant_sumstats.parquet").columns)


def test_deduplicate_is_idempotent_and_keeps_conflicts(spark, sf_dir, out_dir):
    once = V.deduplicate_quant_sumstats(spark, sf_dir, out_dir)
    assert once.count() == once.dropDuplicates().count()
    raw = spark.read.parquet(f"{sf_dir}/quant_sumstats.parquet")
    keys_raw = raw.select("chr", "pos", "ref", "alt").distinct().count()
    keys_out = once.select("chr", "pos", "ref", "alt").distinct().count()
    assert keys_raw == keys_out


def test_snapshot_keeps_text_chromosomes(spark, data_root, out_dir):
    import os
    # A made-up folder whose tables hold numeric chromosome labels only.
    src = f"{data_root}/sf0.001"
    folder = os.path.join(out_dir, "numeric")
    for t in ("quant_sumstats", "casecontrol_sumstats"):
        spark.read.parquet(f"{src}/{t}.parquet").where("chr IN ('1', '2')").write.parquet(f"{folder}/{t}.parquet")
    census = V.trait_sumstats_snapshot(spark, folder, os.path.join(out_dir, "snap"))
    assert dict(census.dtypes)["chr"] == "string"
    assert {r.chr for r in census.collect()} == {"1", "2"}

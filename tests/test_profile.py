import pytest

from gwasframe.plans import profile as P
from tests.helpers import compare_with_sql

CASES = [
    (P.file_profile, P.FILE_PROFILE_SQL),
    (P.profile_preview, P.PROFILE_PREVIEW_SQL),
    (P.missing_counts, P.MISSING_COUNTS_SQL),
    (P.allele_pair_counts, P.ALLELE_PAIR_COUNTS_SQL),
    (P.mean_allele_frequency, P.MEAN_ALLELE_FREQUENCY_SQL),
    (P.distinct_chromosomes, P.DISTINCT_CHROMOSOMES_SQL),
    (P.value_range, P.VALUE_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    compare_with_sql(job(spark, sf_dir), con, sql)


def test_profile_report_writes_every_section(spark, sf_dir, out_dir):
    import os
    out = P.profile_report(spark, sf_dir, out_dir)
    rows = {(r.section, r.trait, r.item, r.measure): r.value for r in out.collect()}
    assert {k[0] for k in rows} == {"file_profile", "preview", "missing_counts", "allele_pairs", "allele_frequency"}
    sizes = P.file_profile(spark, sf_dir).first()
    assert str(sizes.n_bytes) in {v for k, v in rows.items() if k[0] == "file_profile" and k[3] == "n_bytes"}
    first = P.profile_preview(spark, sf_dir).where("trait = 'diabetes' AND row_order = 1").first()
    assert rows["preview", "diabetes", "1", "pos"] == str(first.pos)
    for name in ("file_profile", "preview", "missing_counts", "allele_pairs", "allele_frequency"):
        files = [f for f in os.listdir(f"{out_dir}/profile_{name}") if f.endswith(".csv")]
        assert len(files) == 1

from gwasframe.plans import harmonise as H
from tests.helpers import compare_with_sql


def test_join_matches_reference_sql(spark, any_dir, any_con):
    compare_with_sql(H.harmonised_trait_join(spark, any_dir), any_con, H.HARMONISED_TRAIT_JOIN_SQL)


def test_every_way_of_writing_the_alleles(spark):
    """One row made up for each way, with its effect as the other table states it."""
    columns = "chr string, pos int, ref string, alt string, beta_CSA double, se_CSA double, beta_EUR double, se_EUR double"
    ours = [("1", i, "AC", "G", 0.1, 1.0, 0.2, 1.0) for i in range(5)] + [("1", 9, "A", "T", 0.1, 1.0, 0.2, 1.0), (None, 1, "A", "C", 0.1, 1.0, None, 1.0)]
    theirs = [("1", 0, "AC", "G"), ("1", 1, "G", "AC"), ("1", 2, "GT", "C"), ("1", 3, "C", "GT"), ("1", 4, "CA", "G"), ("1", 9, "T", "A"), (None, 1, "A", "C")]
    got = H.harmonise(spark.createDataFrame(ours, columns), spark.createDataFrame([(*t, 0.5, 2.0, None, 2.0) for t in theirs], columns)).collect()
    assert {(r.pos, r.match, r.ambiguous, r.db_beta_CSA) for r in got} == {
        (0, "same", False, 0.5), (1, "swapped", False, -0.5), (2, "complement", False, 0.5),
        (3, "complement_swapped", False, -0.5), (9, "swapped", True, -0.5)}
    assert all(r.db_beta_EUR is None and r.tg_beta_EUR == 0.2 for r in got)

"""Hand-computed cases for the operators and Column functions."""

import math

from pyspark.sql import functions as F

from gwasframe.functions import chr_index, effect_z, is_divergent, neglog_to_p, variant_id
from gwasframe.operators.filters import (
    drop_incomplete,
    filter_confident,
    filter_significant,
    floor_zero_pvalues,
    select_columns,
)
from gwasframe.operators.layout import manhattan_points
from gwasframe.operators.ranking import rank_within_groups, uniform_expected
from gwasframe.plans.association import top_hits_per_chr
from gwasframe.plans.divergence import divergence_by_chr, join_traits
from gwasframe.plans.reports import sort_genome_order


def test_drop_incomplete_and_confident(spark):
    df = spark.createDataFrame(
        [(1, 0.1, None, 0.2, 0.3, False, False), (2, 0.1, 0.2, 0.2, 0.3, False, True),
         (3, 0.1, 0.2, 0.2, 0.3, False, None), (4, 0.1, 0.2, 0.2, 0.3, False, False)],
        "id int, beta_CSA double, se_CSA double, beta_EUR double, se_EUR double, "
        "low_confidence_CSA boolean, low_confidence_EUR boolean")
    assert [r.id for r in drop_incomplete(df).collect()] == [2, 3, 4]
    assert sorted(r.id for r in filter_confident(df).collect()) == [1, 4]


def test_significance_threshold_is_strict_and_skips_nan(spark):
    df = spark.createDataFrame([(7.300,), (7.301,), (7.302,), (None,), (float("nan"),)], "neglog10_pval_EUR double")
    assert [r.neglog10_pval_EUR for r in filter_significant(df).collect()] == [7.302]


def test_floor_zero_pvalues(spark):
    df = spark.createDataFrame([("t", 0.0, 0.5), ("t", 1e-300, 0.0), ("t", 0.5, None)],
                               "trait string, pval_EUR double, pval_CSA double")
    rows = floor_zero_pvalues(df, ("EUR", "CSA"), by=("trait",)).collect()
    assert [r.pval_EUR for r in rows] == [1e-300, 1e-300, 0.5]
    assert [r.pval_CSA for r in rows] == [0.5, 0.5, None]


def test_variant_id_and_chr_index(spark):
    df = spark.createDataFrame([("X", 100, "A", "AT"), ("7", 5, "G", "C"), ("MT", 1, "A", "C"), (None, 9, "A", "C")],
                               "chr string, pos int, ref string, alt string")
    rows = df.select(variant_id().alias("v"), chr_index().alias("i")).collect()
    assert [(r.v, r.i) for r in rows] == [("X:100:A:AT", 23), ("7:5:G:C", 7), ("MT:1:A:C", None), ("9:A:C", None)]


def test_neglog_to_p(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (323.2,), (400.0,)], "x double")
    got = [r.p for r in df.select(neglog_to_p("x").alias("p")).collect()]
    assert got[0] == 1.0 and math.isclose(got[1], 0.01) and 0 < got[2] < 1e-323 and got[3] == 0.0


def test_effect_z_and_divergence_flag(spark):
    df = spark.createDataFrame([(11.0, 3.0, 1.0, 4.0), (1.0, 0.0, 2.0, 0.0), (1.96, 1.0, 0.0, 0.0),
                                (-1.96, 1.0, 0.0, 0.0)], "ba double, sa double, bb double, sb double")
    rows = df.select(effect_z("ba", "sa", "bb", "sb").alias("z")).select(
        "z", is_divergent(F.col("z")).alias("d")).collect()
    assert (rows[0].z, rows[0].d) == (2.0, True)
    assert rows[1].z is None and rows[1].d is None
    assert rows[2].d is False and rows[3].d is False
    swapped = df.select(effect_z("bb", "sb", "ba", "sa").alias("z")).collect()
    assert swapped[0].z == -2.0


def _trait(spark, rows):
    return spark.createDataFrame(rows, "chr string, pos int, ref string, alt string, beta_CSA double, se_CSA double, "
                                       "beta_EUR double, se_EUR double, neglog10_pval_heterogeneity_hq double")


def test_join_is_exact_and_multiplies_repeats(spark):
    lead = _trait(spark, [("1", 5, "A", "G", 1.0, 1.0, 0.0, 1.0, 1.0), ("1", 6, "A", "G", 1.0, 1.0, 0.0, 1.0, 1.0),
                          ("1", 6, "A", "G", 2.0, 1.0, 0.0, 1.0, 1.0), (None, 7, "A", "G", 1.0, 1.0, 0.0, 1.0, 1.0)])
    other = _trait(spark, [("1", 5, "G", "A", 1.0, 1.0, 0.0, 1.0, 1.0), ("1", 6, "A", "G", 1.0, 1.0, 0.0, 1.0, 1.0),
                           (None, 7, "A", "G", 1.0, 1.0, 0.0, 1.0, 1.0)])
    rows = join_traits(lead, other, "triglyceride", "diabetes").collect()
    assert len(rows) == 2 and {r.pos for r in rows} == {6}


def test_chromosome_means(spark):
    scored = spark.createDataFrame(
        [("1", 2.0, 1.0, 1.0, None), ("1", -4.0, None, None, 3.0)],
        "chr string, z_triglyceride double, z_diabetes double, tg_neglog10_pval_heterogeneity_hq double, "
        "db_neglog10_pval_heterogeneity_hq double")
    r = divergence_by_chr(scored).collect()[0]
    assert (r.mean_abs_z_triglyceride, r.mean_abs_z_diabetes, r.mean_tg_heterogeneity_hq, r.num_variants) == \
        (3.0, 1.0, 1.0, 2)


def test_top_hits_take_k_rows_with_position_ties(spark):
    rows = [("t", "EUR", "1", p, f"1:{p}:A:C", 9.0) for p in (60, 50, 40, 30, 20, 10)]
    rows += [("t", "EUR", "2", 5, "2:5:A:C", 8.0), ("t", "EUR", "2", 6, "2:6:A:C", None)]
    scores = spark.createDataFrame(rows, "trait string, population string, chr string, pos int, "
                                         "variant_id string, score double")
    got = top_hits_per_chr(scores, 5, "neglog").collect()
    assert sorted((r.chr, r.rank, r.pos) for r in got) == [
        ("1", 1, 10), ("1", 2, 20), ("1", 3, 30), ("1", 4, 40), ("1", 5, 50), ("2", 1, 5)]


def test_plotting_positions(spark):
    def expected_first(n):
        df = spark.createDataFrame([(1, n)], "rank long, n long")
        return df.select(uniform_expected(F.col("rank"), F.col("n")).alias("e")).collect()[0].e
    assert math.isclose(expected_first(1), -math.log10(0.5))
    assert math.isclose(expected_first(10), -math.log10(0.625 / 10.25))
    assert math.isclose(expected_first(11), -math.log10(0.5 / 11))


def test_exact_ranks_with_ties(spark):
    vals = [("g", v) for v in [3.0, 1.0, 3.0, 2.0, 3.0]] + [("h", 5.0)]
    df = spark.createDataFrame(vals, "g string, v double").repartition(3)
    got = sorted((r.g, r.rank, r.v, r.n) for r in rank_within_groups(df, ["g"], "v", True).collect())
    assert got == [("g", 1, 3.0, 5), ("g", 2, 3.0, 5), ("g", 3, 3.0, 5), ("g", 4, 2.0, 5), ("g", 5, 1.0, 5),
                   ("h", 1, 5.0, 1)]


def test_genome_positions_pass_32_bits(spark):
    rows = [("t", "EUR", c, i, 1_000_000_000, f"{c}:1000000000:A:C") for i, c in ((1, "1"), (2, "2"), (3, "3"))]
    pts = spark.createDataFrame(rows, "trait string, population string, chr string, chr_index int, pos int, "
                                      "variant_id string")
    got = sorted(r.genome_pos for r in manhattan_points(pts, ["trait", "population"]).collect())
    assert got == [1_000_000_000, 2_000_000_000, 3_000_000_000]


def test_genome_order(spark):
    df = spark.createDataFrame([("10",), ("X",), ("2",), ("1",)], "chr string")
    assert [r.chr for r in sort_genome_order(df).orderBy("row_order").collect()] == ["1", "2", "10", "X"]


def test_select_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_columns(df, [3, "a"]).columns == ["c", "a"]


def test_long_runs_are_expanded_in_slices(spark):
    vals = [("g", 1.0)] * 7 + [("g", 2.0)] * 3 + [("h", 4.0)] * 5
    df = spark.createDataFrame(vals, "g string, v double")
    got = sorted((r.g, r.rank, r.v, r.n) for r in rank_within_groups(df, ["g"], "v", True, chunk=2).collect())
    assert got == [("g", i, 2.0, 10) for i in (1, 2, 3)] + [("g", i, 1.0, 10) for i in range(4, 11)] + \
        [("h", i, 4.0, 5) for i in range(1, 6)]


def test_preview_and_value_range_take_columns(spark):
    from gwasframe.plans.profile import preview, value_range_of
    df = spark.createDataFrame(
        [("X", 5, "A", "C", 1.0, 2.0), ("2", 9, "A", "C", None, float("nan")), ("10", 1, "G", "T", 3.0, 4.0),
         (None, 1, "A", "C", 0.5, 0.5)], "chr string, pos int, ref string, alt string, beta double, se double")
    rows = preview(df, 2, columns=("chr", "pos", "beta")).collect()
    assert [(r.row_order, r.chr) for r in rows] == [(1, "2"), (2, "10")] and "se" not in rows[0].asDict()
    ranges = {r.column_name: (r.min_value, r.max_value) for r in value_range_of(df, ["se", "pos"]).collect()}
    assert ranges == {"pos": (1.0, 9.0), "se": (0.5, 4.0)}

"""Rows that are easy to lose: NaN effects, traits without results, odd line ends."""

from pyspark.sql import functions as F

from gwasframe.operators.filters import drop_incomplete
from gwasframe.plans.reports import divergence_matrix
from gwasframe.sources.lines import line_pattern, strip_cr


def test_nan_effect_is_not_missing(spark):
    rows = spark.createDataFrame([(float("nan"), 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)],
                                 "beta_CSA double, se_CSA double, beta_EUR double, se_EUR double")
    assert drop_incomplete(rows).count() == 1


def test_matrix_of_an_empty_summary_has_both_traits(spark):
    empty = spark.createDataFrame([], "chr string, trait string, mean_abs_z double")
    rows = divergence_matrix(empty).collect()
    assert sorted(r.trait for r in rows) == ["diabetes", "triglyceride"]
    assert all(v is None for r in rows for v in r[1:])


def test_a_second_carriage_return_spoils_the_last_field(spark):
    good = "\t".join(["1", "100", "A", "C"] + ["NA"] * 39 + ["true"])
    lines = spark.createDataFrame([(good,), (good + "\r",), (good + "\r\r",)], "line string")
    ok = lines.select(strip_cr(F.col("line")).rlike(line_pattern("quantitative")).alias("ok"))
    assert [r.ok for r in ok.collect()] == [True, True, False]

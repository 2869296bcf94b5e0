"""Corrected statistics against plain procedures on rows made up for the tests, and against reference SQL."""

import math
import random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from gwasframe.operators import ranking
from gwasframe.plans import adjustment as A
from tests.helpers import compare_with_sql


def test_qvalues_match_reference_sql(spark, any_dir, any_con):
    compare_with_sql(A.fdr_qvalues(spark, any_dir), any_con, A.FDR_QVALUES_SQL)


def test_jackknife_matches_reference_sql(spark, any_dir, any_con):
    compare_with_sql(A.divergence_jackknife(spark, any_dir), any_con, A.DIVERGENCE_JACKKNIFE_SQL)


def test_qvalues_match_plain_procedure(spark):
    """With ties, values whose p is no double, and one value in a third of all rows."""
    rng = random.Random(2)
    rows = [(rng.choice("ab"), "EUR", rng.choice([0.0, 0.5, 400.0, round(rng.expovariate(1), 1)])) for _ in range(500)]
    got = A.qvalues(spark.createDataFrame(rows, "trait string, population string, neglog10_pval double")).collect()
    expected = {}
    for trait in "ab":
        scores = sorted((x for t, _, x in rows if t == trait), reverse=True)
        best = -math.inf
        for j in range(len(scores), 0, -1):
            best = max(best, scores[j - 1] + math.log10(j / len(scores)))
            expected.setdefault((trait, scores[j - 1]), max(0.0, best))
    assert len(got) == len(rows)
    assert all(r.neglog10_qval == pytest.approx(expected[r.trait, r.neglog10_pval], abs=1e-9) for r in got)
    assert all(0 <= r.neglog10_qval <= r.neglog10_pval for r in got)


def test_running_max_crosses_partitions(spark):
    rows = [(i % 2, float(i), float((i * 37) % 101)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, at double, value double").repartition(7)
    got = {(r.g, r["at"]): r.most for r in ranking.running_max(df, ["g"], "at", "value", "most").collect()}
    assert got == {(g, at): max(v for h, a, v in rows if h == g and a <= at) for g, at, _ in rows}


def test_selected_mean_solves_the_expectation(spark):
    """The solution put back into the expected value, integrated numerically, gives z again."""
    zs = [5.3, 5.4513, 5.6, 6.0, -7.5, 9.0, 40.0]
    got = [r.m for r in spark.createDataFrame([(z,) for z in zs], "z double").select(A.selected_mean(F.col("z")).alias("m")).collect()]
    cut, step = A.SELECTION_Z, 1e-4
    for z, m in zip(zs, got):
        assert 0 <= m / z <= 1
        density = NormalDist(m, 1).pdf
        sides = [(s * (cut + (k + 0.5) * step), density(s * (cut + (k + 0.5) * step))) for s in (-1, 1)
                 for k in range(int((abs(m) + 9) / step))]
        assert sum(x * p for x, p in sides) / sum(p for _, p in sides) == pytest.approx(z, abs=1e-6)
    assert got[-1] == pytest.approx(40.0, abs=1e-9)


def test_leads_take_their_strongest_usable_row(spark, sf_dir):
    columns = "chr string, pos int, ref string, alt string, low_confidence_EUR boolean, neglog10_pval_EUR double, beta_EUR double, se_EUR double"
    rows = [("1", 5, "A", "C", False, 9.0, 0.6, 0.1), ("1", 5, "A", "C", False, 9.0, 0.7, 0.1), ("1", 5, "A", "C", True, 99.0, 5.0, 0.1),
            ("1", 9, "A", "C", False, 30.0, 1.0, 0.0), ("2", 5, "A", "C", False, 12.0, -0.7, 0.1)]
    leads = spark.createDataFrame([("t", "1:5:A:C"), ("t", "1:9:A:C"), ("t", "2:5:A:C")], "trait string, variant_id string")
    got = {r.variant_id: r for r in A.correct_leads(leads, {"t": spark.createDataFrame(rows, columns)}).collect()}
    assert set(got) == {"1:5:A:C", "2:5:A:C"} and got["1:5:A:C"].beta_EUR == 0.7
    assert got["2:5:A:C"].corrected_beta_EUR == pytest.approx(-got["1:5:A:C"].corrected_beta_EUR)
    every = A.winners_curse_correction(spark, sf_dir).collect()
    assert every and all(0 <= r.corrected_beta_EUR / r.beta_EUR <= 1 for r in every)


def test_jackknife_by_hand(spark):
    rows = [("t", "1", 10, 1.0), ("t", "1", 999_999, -3.0), ("t", "1", 1_000_000, 5.0), ("t", "1", 2_500_000, None),
            ("t", "2", 1, -2.0), ("t", "3", 1, float("nan"))]
    got = {r.chr: r for r in A.jackknife(spark.createDataFrame(rows, "trait string, chr string, pos int, z double")).collect()}
    assert set(got) == {"1", "2"} and got["2"].standard_error is None
    assert (got["1"].n_variants, got["1"].n_blocks, got["1"].mean_abs_z) == (3, 2, 3.0)
    assert got["1"].standard_error == pytest.approx(math.sqrt(0.5 * (1.5**2 + 1.5**2)))

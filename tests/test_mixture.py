"""Shares of effect classes recovered from effects made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwasframe.plans import mixture as M

COLUMNS = ", ".join(f"{m}_{p} {kind}" for p in ("EUR", "CSA") for m, kind in (("low_confidence", "boolean"), ("beta", "double"), ("se", "double")))


def effects(shares, n, variance, seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        kind = rng.choices(M.CLASSES, shares)[0]
        true = rng.gauss(0, variance**0.5)
        se = rng.uniform(0.01, 0.05), rng.uniform(0.02, 0.1)
        sides = (true if kind in ("common", "EUR_only") else 0.0), (true if kind in ("common", "CSA_only") else 0.0)
        rows.append([x for t, s in zip(sides, se) for x in (False, t + rng.gauss(0, s), s)])
    return rows


def plain_fit(f):
    """Expectation maximisation, run until it stands still."""
    shares = np.full(4, 0.25)
    for _ in range(20_000):
        parts = f * shares
        shares = (parts / parts.sum(1, keepdims=True)).mean(0)
    return shares


def test_shares_are_recovered_and_match_plain_fit(spark):
    rows = effects((0.6, 0.25, 0.15, 0.0), 4000, 0.04)
    df = spark.createDataFrame(rows + [[None, 9.0, 0.1] * 2, [False, float("nan"), 0.1] * 2, [False, 1.0, 0.0] * 2], COLUMNS)
    got = {r.effect_class: r for r in M.effect_mixture(df, "t", 0.04).collect()}
    f = np.array(M.likelihoods(M.finite_effects(df), 0.04).collect())
    assert got["none"].n_variants == len(f) == 4000
    for c, true, fitted in zip(M.CLASSES, (0.6, 0.25, 0.15, 0.0), plain_fit(f)):
        assert got[c].share == pytest.approx(fitted, abs=4e-4) and got[c].share == pytest.approx(true, abs=0.03)


def test_exchanged_populations_and_strong_effects(spark):
    rows = effects((0.5, 0.2, 0.2, 0.1), 1000, 0.04, seed=2) + [[False, 500.0, 0.01, False, 0.0, 0.01]]
    one, other = ({r.effect_class: r.share for r in M.effect_mixture(spark.createDataFrame(x, COLUMNS), "t", 0.04).collect()}
                  for x in (rows, [r[3:] + r[:3] for r in rows]))
    assert one == pytest.approx({"none": other["none"], "common": other["common"], "EUR_only": other["CSA_only"],
                                 "CSA_only": other["EUR_only"]}, abs=2e-4)
    assert sum(one.values()) == pytest.approx(1, abs=3e-4)


def test_one_strong_effect_among_many_rows(spark):
    """Only one class explains the made-up last row, and hardly any other row needs that class."""
    rows = effects((0.7, 0.3, 0.0, 0.0), 3000, 0.04, seed=3)
    strong = [False, 1.0, 0.02, False, 0.0, 0.02]
    df = spark.createDataFrame(rows, COLUMNS).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("n")
    got = {r.effect_class: r for r in M.effect_mixture(df.union(spark.createDataFrame([strong], COLUMNS)), "t", 0.04).collect()}
    f = np.array(M.likelihoods(M.finite_effects(spark.createDataFrame(rows, COLUMNS)), 0.04).collect())
    assert got["none"].n_variants == 120_001
    for c, fitted in zip(M.CLASSES, plain_fit(f)):
        assert got[c].share == pytest.approx(fitted, abs=5e-4)


def test_no_usable_rows(spark, sf_dir):
    assert M.effect_mixture(spark.createDataFrame([], COLUMNS), "t", 0.04).count() == 0
    assert M.ancestry_effect_mixture(spark, sf_dir).count() == 8

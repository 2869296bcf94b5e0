"""Which share of variants has an effect in both populations, in one, or in none."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_scored
from gwasframe.operators.reshape import union_all
from gwasframe.session import ensure_checkpoint_dir
from gwasframe.sources.tables import read_trait

CLASSES = ("none", "common", "EUR_only", "CSA_only")
# Variance of the true effects of each trait's variants that have one.
EFFECT_VARIANCE = {"triglyceride": 0.0225, "diabetes": 0.04}
# The fit ends when no share moves further than this, or after so many rounds.
TOLERANCE, ROUNDS = 1e-6, 100


def finite_effects(df: DataFrame, pops=("CSA", "EUR")) -> DataFrame:
    """Confident rows with a finite effect and a finite, positive error in all ``pops``."""
    rows = df.where(is_confident(*(f"low_confidence_{p}" for p in pops)))
    for p in pops:
        rows = rows.where(is_scored(f"beta_{p}") & is_scored(f"se_{p}") & (F.abs(f"beta_{p}") < float("inf"))
                          & (F.col(f"se_{p}") > 0) & (F.col(f"se_{p}") < float("inf")))
    return rows


def likelihoods(df: DataFrame, variance: float) -> DataFrame:
    """A column for each class: how likely a row's pair of effects is, relative to its likeliest class."""
    eur, csa = F.col("beta_EUR"), F.col("beta_CSA")
    a, b = F.col("se_EUR") * F.col("se_EUR"), F.col("se_CSA") * F.col("se_CSA")

    def apart(var_eur: Column, var_csa: Column) -> Column:
        return -(eur * eur / var_eur + csa * csa / var_csa + F.log(var_eur) + F.log(var_csa)) / 2

    determinant = variance * (a + b) + a * b
    # Of two effects that share a part: written without differences of large numbers.
    common = -((variance * (eur - csa) * (eur - csa) + b * eur * eur + a * csa * csa) / determinant + F.log(determinant)) / 2
    logs = df.select(apart(a, b).alias("none"), common.alias("common"), apart(a + variance, b).alias("EUR_only"),
                     apart(a, b + variance).alias("CSA_only"))
    most = F.greatest(*CLASSES)
    return logs.select(*(F.exp(F.col(c) - most).alias(c) for c in CLASSES))


def _step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The shares, none negative, at which the local parabola of the log likelihood is highest."""
    best, at = math.inf, None
    target = 2 * gradient - 1
    for size in range(1, len(gradient) + 1):
        for some in map(list, combinations(range(len(gradient)), size)):
            shares = np.zeros(len(gradient))
            shares[some] = np.linalg.lstsq(curvature[np.ix_(some, some)], target[some], rcond=None)[0]
            height = shares @ curvature @ shares / 2 - target @ shares
            if shares.min() >= 0 and height < best:
                best, at = height, shares
    return at


def fit_shares(rows: DataFrame) -> tuple[np.ndarray, int]:
    """The shares of ``CLASSES`` that make the ``likelihoods`` largest, and the number of rows.

    Each round is one aggregate over the rows: the log likelihood with its first and
    second derivatives. A step that would lower the likelihood is halved, so it never falls.
    A share nears zero by nine tenths a round but stays above it: a row that only its class
    can explain would otherwise have boundless derivatives.
    """
    def measure(shares: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
        mixed = sum(F.col(c) * float(s) for c, s in zip(CLASSES, shares))
        ratio = [F.col(c) / F.col("mixed") for c in CLASSES]
        r = rows.withColumn("mixed", mixed).agg(
            F.count("*"), F.avg(F.log("mixed")), *(F.avg(x) for x in ratio), *(F.avg(x * y) for x in ratio for y in ratio)).first()
        k = len(CLASSES)
        if not r[0]:
            return 0.0, np.ones(k), np.eye(k), 0
        return r[1] - shares.sum(), np.array(r[2:2 + k]), np.array(r[2 + k:]).reshape(k, k), r[0]

    shares = np.full(len(CLASSES), 1 / len(CLASSES))
    height, gradient, curvature, n = measure(shares)
    for _ in range(ROUNDS if n else 0):
        best = _step(gradient, curvature)
        step = (best - shares) * (1.0 if best.min() > 0 else 0.9)
        while np.abs(step).max() > TOLERANCE:
            found = measure(shares + step)
            if found[0] >= height:
                break
            step = step / 2
        else:
            break
        shares, (height, gradient, curvature, _) = shares + step, found
    return shares / shares.sum(), n


def effect_mixture(df: DataFrame, trait: str, variance: float) -> DataFrame:
    """One row per class of effects with its ``share``, rounded to 4 decimals; none for a table without usable rows."""
    ensure_checkpoint_dir(df.sparkSession)
    shares, n = fit_shares(likelihoods(finite_effects(df), variance).checkpoint())
    rows = [(trait, c, round(float(s), 4), n) for c, s in zip(CLASSES, shares) if n]
    return df.sparkSession.createDataFrame(rows, "trait string, effect_class string, share double, n_variants long")


def ancestry_effect_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of variants with no effect, the same in EUR and CSA, or one in only one of them."""
    return union_all(effect_mixture(read_trait(spark, data_dir, t), t, v) for t, v in EFFECT_VARIANCE.items())

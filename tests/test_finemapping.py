"""Fine-mapping, colocalisation and replication against direct calculations on made-up variants."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from gwasframe.functions.normal import normal_cdf
from gwasframe.plans import finemapping as M

LEADS = [("1", 1_000_000, "1:1000000:A:G")]
COLUMNS = "chr string, pos int, ref string, alt string, beta_EUR double, se_EUR double, low_confidence_EUR boolean"


def _variants(effects):
    return [("1", 900_000 + i, "A", "G", beta, se, False) for i, (beta, se) in enumerate(effects)]


def _leads(spark):
    return spark.createDataFrame(LEADS, "chr string, pos int, variant_id string")


def _score(beta, se, w):
    r = w / (w + se * se)
    return (math.log(1 - r) + r * (beta / se) ** 2) / 2


def test_normal_distribution(spark):
    xs = [-9.0, -6.9, -1.96, -0.5, 0.0, 0.3, 1.0, 4.0, 6.99, 7.5, 40.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_cdf(F.col("x")).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(NormalDist().cdf(r.x), abs=1e-11)


def test_credible_set_holds_the_fewest_variants(spark):
    effects = [(0.30, 0.05), (0.29, 0.05), (0.25, 0.05), (0.05, 0.05), (-0.28, 0.05)]
    rows = _variants(effects) + _variants(effects)[:1]  # one variant twice
    rows += [("1", 1_500_001, "A", "G", 9.0, 0.05, False), ("2", 1_000_000, "A", "G", 9.0, 0.05, False),
             ("1", 1_000_001, "A", "G", math.nan, 0.05, False), ("1", 1_000_002, "A", "G", 9.0, 0.0, False),
             ("1", 1_000_003, "A", "G", 9.0, 0.05, None)]  # too far, other chromosome, unusable
    scores = M.locus_scores(spark.createDataFrame(rows, COLUMNS), _leads(spark), 0.0225)
    got = M.credible_set(scores).orderBy("rank").collect()
    weights = {900_000 + i: math.exp(_score(b, s, 0.0225)) for i, (b, s) in enumerate(effects)}
    total, held, expected = sum(weights.values()), 0.0, []
    for pos in sorted(weights, key=lambda p: -weights[p]):
        if held < 0.95:
            expected.append((pos, weights[pos] / total))
            held += weights[pos] / total
    assert [r.pos for r in got] == [p for p, _ in expected]
    assert [r.posterior for r in got] == pytest.approx([w for _, w in expected])
    assert {r.n_variants for r in got} == {5}


@pytest.mark.parametrize("first,second", [
    ([(0.3, 0.05), (0.1, 0.05)], [(0.02, 0.05), (0.3, 0.05)]),
    ([(0.3, 0.05), (0.1, 0.05)], [(0.3, 0.05), (0.0, 0.05)]),
    ([(0.3, 0.05)], [(0.3, 0.05)]),
])
def test_colocalisation_matches_the_formula(spark, first, second):
    leads = _leads(spark)
    got = M.colocalise(leads, *(M.locus_scores(spark.createDataFrame(_variants(e), COLUMNS), leads, w)
                                for e, w in ((first, 0.0225), (second, 0.04)))).first()
    t, d = [_score(*e, 0.0225) for e in first], [_score(*e, 0.04) for e in second]
    apart = sum(math.exp(x + y) for i, x in enumerate(t) for j, y in enumerate(d) if i != j)
    weights = [1, 1e-4 * sum(map(math.exp, t)), 1e-4 * sum(map(math.exp, d)), 1e-8 * apart,
               1e-5 * sum(math.exp(x + y) for x, y in zip(t, d))]
    assert list(got)[4:] == pytest.approx([w / sum(weights) for w in weights], abs=1e-6)


def test_colocalisation_of_strong_and_absent_signals(spark):
    leads = _leads(spark)
    strong = M.locus_scores(spark.createDataFrame(_variants([(9.0, 0.001), (8.0, 0.001)]), COLUMNS), leads, 0.04)
    assert M.colocalise(leads, strong, strong).first().pp_shared == 1.0
    assert list(M.colocalise(leads, strong, strong.limit(0)).first())[3:] == [0, 1.0, 0.0, 0.0, 0.0, 0.0]


def test_replication_counts(spark):
    rows = [("1", 1_000_000, "A", "G", 0.3, 0.05, False, 0.2, 0.05, False, 9.0),
            ("1", 1_000_000, "A", "G", 0.9, 0.05, False, -0.2, 0.05, False, 8.0)]  # the weaker repeat doesn't count
    df = spark.createDataFrame(rows, COLUMNS + ", beta_CSA double, se_CSA double, low_confidence_CSA boolean, "
                                               "neglog10_pval_EUR double")
    leads = spark.createDataFrame([*LEADS, ("2", 5, "2:5:A:G")], "chr string, pos int, variant_id string")
    got = M.replication(df, leads).first()
    assert (got.n_leads, got.n_tested, got.observed) == (2, 1, 1)
    assert got.expected == pytest.approx(NormalDist().cdf(0.3 / 0.05 - 1.96))
    assert M.replication(df, leads.limit(0)).first().ratio is None

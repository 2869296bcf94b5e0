import bisect
import math
from statistics import NormalDist

from gwasframe.plans import association as A
from gwasframe.plans import statistics as S


def _values(con, sql_where_groups):
    rows = con.execute(f"SELECT trait, population, x FROM ({S._ALL_SCORES_SQL}) s").fetchall()
    out = {}
    for t, p, x in rows:
        out.setdefault((t, p), []).append(x)
    return {k: sorted(v) for k, v in out.items()}


def _rank_span(sorted_vals, v):
    """1-based ascending ranks that value v occupies (or would occupy)."""
    lo = bisect.bisect_left(sorted_vals, v) + 1
    hi = bisect.bisect_right(sorted_vals, v)
    return lo, max(lo, hi)


def test_lambda_matches_sql_median(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    expected = {(t, p): (n, m) for t, p, n, m in con.execute(S.MEDIAN_PVALUE_SQL).fetchall()}
    rows = S.genomic_inflation_lambda(spark, sf_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        n, m = expected[(r.trait, r.population)]
        assert r.n == n
        assert math.isclose(r.median_p, m, rel_tol=1e-9)
        z = NormalDist().inv_cdf(1 - m / 2)
        assert math.isclose(r["lambda"], z * z / 0.4549364, rel_tol=1e-9)


def test_lambda_approx_within_tolerance(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    values = _values(con, None)
    df = S.genomic_inflation_approx(S.all_population_scores(spark, sf_dir))
    rows = df.collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = values[(r.trait, r.population)]
        n = len(xs)
        assert r.n == n
        ps = sorted(10.0 ** -x for x in xs)
        lo, hi = _rank_span(ps, r.median_p)
        target = (n + 1) / 2
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.001 * n + 1e-9 or (
            lo <= target <= hi)
        z = NormalDist().inv_cdf(1 - r.median_p / 2)
        assert math.isclose(r["lambda"], z * z / 0.4549364, rel_tol=1e-6)


def test_quantiles_approx_within_tolerance(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    values = _values(con, None)
    df = S.approx_quantiles(S.all_population_scores(spark, sf_dir), ["trait", "population"], "x",
                            S.QUANTILE_PROBS)
    rows = df.collect()
    assert len(rows) == 4 * len(values)
    for r in rows:
        xs = values[(r.trait, r.population)]
        n = len(xs)
        assert r.n == n
        target = math.ceil(r.q * n)
        lo, hi = _rank_span(xs, r.value)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_thinned_qq_within_tolerance(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    scores = A.population_scores(A._with_trait(A.trait_extracts(spark, sf_dir, "neglog")))
    rows = S.thinned_qq(scores, 1000).collect()
    ext = con.execute(f"SELECT trait, population, score FROM ({A._SCORES_NEGLOG_SQL}) s "
                      "WHERE score IS NOT NULL AND NOT isnan(score)").fetchall()
    values = {}
    for t, p, x in ext:
        values.setdefault((t, p), []).append(x)
    by_group = {}
    for r in rows:
        by_group.setdefault((r.trait, r.population), []).append(r)
    assert set(by_group) == set(values)
    for key, rs in by_group.items():
        desc = sorted(values[key], reverse=True)
        n = len(desc)
        assert sorted(r.j for r in rs) == list(range(1, min(1000, n) + 1))
        asc = sorted(desc)
        for r in rs:
            assert r.rank == math.ceil(r.j * n / 1000)
            a = 0.375 if n <= 10 else 0.5
            assert math.isclose(r.expected, -math.log10((r.rank - a) / (n + 1 - 2 * a)), rel_tol=1e-12)
            lo, hi = _rank_span(asc, r.observed)
            # descending rank d corresponds to ascending rank n - d + 1
            d_lo, d_hi = n - hi + 1, n - lo + 1
            assert d_lo - 0.001 * n <= r.rank <= d_hi + 0.001 * n


def test_normal_quantile_matches_python(spark):
    from gwasframe.functions.normal import with_normal_quantile
    ps = [1e-300, 1e-20, 1e-9, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.574, 0.7, 0.975, 0.999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = {r.p: r.z for r in with_normal_quantile(df, "p", "z").collect()}
    for p in ps:
        assert math.isclose(got[p], NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-15)
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double")
    assert all(r.z is None for r in with_normal_quantile(edge, "p", "z").collect())


def test_sketch_is_exact_for_small_groups_and_close_for_large_ones(spark):
    from pyspark.sql import functions as F
    rows = spark.range(10).select(F.lit("small").alias("g"), F.col("id").cast("double").alias("x")).union(
        spark.range(1_000_000).select(F.lit("large"), F.pmod(F.col("id") * 7919, F.lit(1_000_000)).cast("double")))
    got = {(r.g, r.q): r.value for r in S.approx_quantiles(rows, ["g"], "x", [0.05, 0.5, 0.99]).collect()}
    assert [got["small", q] for q in (0.05, 0.5, 0.99)] == [0, 4, 9]
    for q in (0.05, 0.5, 0.99):
        assert abs(got["large", q] - (q * 1_000_000 - 1)) <= 100


def test_lambda_of_a_tiny_median(spark):
    row = S.with_lambda(spark.createDataFrame([(1e-17,)], "median_p double")).first()
    z = NormalDist().inv_cdf(0.5e-17)
    assert math.isclose(row["lambda"], z * z / 0.4549364, rel_tol=1e-9)

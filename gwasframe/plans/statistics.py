"""Distribution summaries of association p-values.

* ``genomic_inflation_lambda`` needs the exact median, taken from the exact
  ranking in ``operators.ranking`` (a global sort, never one group in one
  task).
* The approximate jobs answer from one quantile sketch per group: one pass,
  fixed memory, the same way at every size.  Groups smaller than the sketch
  come out exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import is_scored, neglog_to_p
from gwasframe.functions.normal import with_normal_quantile
from gwasframe.operators.ranking import rank_runs, uniform_expected
from gwasframe.operators.reshape import melt_populations, union_all
from gwasframe.plans.association import population_scores, trait_extracts
from gwasframe.schema import TRAITS, populations_of
from gwasframe.sources.tables import read_trait

# Median of a chi-square with one degree of freedom, the denominator of lambda.
CHI2_1DF_MEDIAN = 0.4549364
# Values a sketch keeps; in trials the median was about 10 ranks off among 3 million.
SKETCH_SIZE = 65_535
# Far below one rank of any group that the sketch holds whole.
ROUNDING = 1e-9


def with_lambda(df: DataFrame, median: str = "median_p") -> DataFrame:
    """Add ``lambda`` = z^2 / 0.4549364, z the standard normal quantile of 1 - m/2.

    The quantile of m/2 is its negative and stays exact for tiny medians.
    A median of 0 (every middle p underflowed) gives an infinite lambda.
    """
    m = F.col(median)
    staged = with_normal_quantile(df.withColumn("_t", m / F.lit(2.0)), "_t", "_z")
    lam = (F.when(m.isNull() | F.isnan(m), F.lit(None).cast("double"))
           .when(m <= F.lit(0.0), F.lit(float("inf")))
           .otherwise(F.col("_z") * F.col("_z") / F.lit(CHI2_1DF_MEDIAN)))
    return staged.withColumn("lambda", lam).drop("_t", "_z")


def all_population_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trait, population, x) for every stored population's non-NaN -log10 p."""
    parts = []
    for trait in TRAITS:
        df = read_trait(spark, data_dir, trait)
        pops = populations_of(df.columns)
        long = melt_populations(df.select(*[f"neglog10_pval_{p}" for p in pops]), pops,
                                {"x": "neglog10_pval_{pop}"})
        parts.append(long.where(is_scored("x")).select(F.lit(trait).alias("trait"), "population", "x"))
    return union_all(parts)


def exact_median(values: DataFrame, group_cols, value_col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values when n is even), with n.

    The runs of equal values holding the two middle ranks are found without
    expanding any run into rows, in one pass over the runs.
    """
    runs = rank_runs(values, group_cols, value_col, descending=False)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    last = F.col("first_rank") + F.col("_c") - F.lit(1)
    has_lo = (F.col("first_rank") <= lo) & (last >= lo)
    has_hi = (F.col("first_rank") <= hi) & (last >= hi)
    middle = runs.where(has_lo | has_hi).groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.max(F.when(has_lo, F.col(value_col))).alias("_lo"),
        F.max(F.when(has_hi, F.col(value_col))).alias("_hi"))
    return middle.select(*group_cols, "n", ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median"))


def genomic_inflation(values: DataFrame) -> DataFrame:
    """lambda per trait and population from the exact median p."""
    p = values.select("trait", "population", neglog_to_p("x").alias("p"))
    med = exact_median(p, ["trait", "population"], "p")
    return with_lambda(med.select("trait", "population", F.col("n").cast("long").alias("n"),
                                  F.col("median").alias("median_p")))


def genomic_inflation_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genomic inflation factor per trait and population from the median p-value."""
    return genomic_inflation(all_population_scores(spark, data_dir))


def _sketched(values: DataFrame, group_cols, value_col: str) -> DataFrame:
    """Per group its size ``n`` and a quantile sketch of the values, in one pass."""
    return values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value_col, F.lit(SKETCH_SIZE)).alias("_sketch"))


def _at(fractions) -> Column:
    """The sketched values at these fractions of the ascending order."""
    return F.kll_sketch_get_quantile_double("_sketch", F.array(*[F.lit(float(q)) for q in fractions]))


def approx_quantiles(values: DataFrame, group_cols, value_col: str, probs) -> DataFrame:
    """Per group and probability q: a value whose ascending rank is near max(1, ceil(q * n))."""
    group_cols = list(group_cols)
    qs = F.array(*[F.lit(float(q)) for q in probs])
    # The small shift keeps q * n from rounding up past a whole rank.
    values_at = _at(max(0.0, q - ROUNDING) for q in probs)
    return _sketched(values, group_cols, value_col).select(
        *group_cols, "n", F.inline(F.arrays_zip(qs.alias("q"), values_at.alias("value")))).select(
        *group_cols, "q", "n", "value")


def genomic_inflation_approx(values: DataFrame) -> DataFrame:
    """lambda from an approximate median p (the sketch's 0.5 quantile)."""
    p = values.select("trait", "population", neglog_to_p("x").alias("p"))
    med = approx_quantiles(p, ["trait", "population"], "p", [0.5])
    return with_lambda(med.select("trait", "population", F.col("n").cast("long").alias("n"),
                                  F.col("value").alias("median_p")))


def genomic_inflation_lambda_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate genomic inflation factor per trait and population."""
    return genomic_inflation_approx(all_population_scores(spark, data_dir))


QUANTILE_PROBS = (0.5, 0.9, 0.99, 0.999)


def pvalue_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of -log10 p per trait and population."""
    q = approx_quantiles(all_population_scores(spark, data_dir), ["trait", "population"], "x", QUANTILE_PROBS)
    return q.select("trait", "population", "q", F.col("n").cast("long").alias("n"), "value")


def thinned_qq(scores: DataFrame, points: int = 1000) -> DataFrame:
    """A Q-Q curve of at most ``points`` rows per trait and population.

    Point j (1..min(points, n)) sits at descending rank ceil(j * n / points);
    its expected value is exact, its observed value comes from the sketch.
    """
    groups = ["trait", "population"]
    sketched = _sketched(scores.where(is_scored("score")), groups, "score")
    n = F.col("n")
    # Descending rank ceil(j * n / points) is the first value above the fraction 1 - j / points.
    observed = _at(1 - j / points + ROUNDING for j in range(1, points + 1))
    rows = (sketched.select(*groups, "n", F.posexplode(observed).alias("j", "observed"))
            .withColumn("j", F.col("j") + 1).where(F.col("j") <= n)
            .withColumn("rank", F.ceil(F.col("j") * n / F.lit(points)).cast("long")))
    return rows.select(*groups, "j", "rank", uniform_expected(F.col("rank"), n).alias("expected"), "observed")


def qq_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1000-point Q-Q curve per trait and population (EUR and CSA)."""
    from gwasframe.plans.association import _with_trait
    return thinned_qq(population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog"))))


# Reference SQL (DuckDB dialect).  DuckDB has no normal quantile function, so
# lambda has no SQL statement; its test computes it from the SQL median.

_ALL_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, neglog10_pval_{p} AS x FROM {tbl} "
    f"WHERE neglog10_pval_{p} IS NOT NULL AND NOT isnan(neglog10_pval_{p})"
    for t, tbl, pops in (("triglyceride", "quant_sumstats", ("AFR", "AMR", "CSA", "EAS", "EUR", "MID")),
                         ("diabetes", "casecontrol_sumstats", ("AFR", "CSA", "EAS", "EUR", "MID")))
    for p in pops)

MEDIAN_PVALUE_SQL = f"""
SELECT trait, population, count(*) AS n, median(pow(10.0, -x)) AS median_p FROM ({_ALL_SCORES_SQL}) s GROUP BY ALL
"""

"""What lies behind each independent locus: likely causal variants, shared causes, replication.

A locus is everything within 500 kb of a clumping lead. Leads of a trait are
more than that apart, so a variant belongs to two loci at most, and a locus
holds no more variants than its million positions allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_significant, variant_id
from gwasframe.functions.normal import normal_cdf
from gwasframe.operators.loci import DEFAULT_WINDOW, bucket, neighbourhood
from gwasframe.operators.reshape import union_all
from gwasframe.plans.loci import all_candidates, clump, significant_candidates
from gwasframe.schema import DIVERGENCE_CRITICAL_Z, KEY_COLUMNS, TRAITS
from gwasframe.sources.tables import read_trait

# Prior variance of a causal variant's effect.
PRIOR_VARIANCE = {"triglyceride": 0.0225, "diabetes": 0.04}
COVERAGE = 0.95
# Prior probabilities that a variant causes one trait, and that it causes both.
PRIOR_ONE, PRIOR_BOTH = 1e-4, 1e-5


def is_finite(column: str) -> Column:
    return F.abs(column) < F.lit(float("inf"))  # NaN sorts above infinity


def log_bayes_factor(prior_variance: float, beta: str = "beta_EUR", se: str = "se_EUR") -> Column:
    """Log odds of the data under a causal variant against none (normal effects, known error)."""
    z, w = F.col(beta) / F.col(se), F.lit(prior_variance)
    return (z * z / (1 + F.col(se) * F.col(se) / w) - F.log1p(w / F.col(se) / F.col(se))) / 2


def locus_scores(df: DataFrame, leads: DataFrame, prior_variance: float, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(lead_variant_id, chr, pos, ref, alt, score)``: the distinct variants around each lead.

    The leads, at most one per ``window`` base pairs, are broadcast; a
    repeated variant keeps its largest score.
    """
    usable = df.where(is_confident("low_confidence_EUR") & is_finite("beta_EUR") & is_finite("se_EUR")
                      & (F.col("se_EUR") > 0))
    around = leads.select("chr", F.col("variant_id").alias("lead_variant_id"), F.col("pos").alias("_lead"),
                          F.explode(neighbourhood("pos", window)).alias("_bucket"))
    near = usable.withColumn("_bucket", bucket("pos", window)).join(F.broadcast(around), ["chr", "_bucket"]).where(
        F.abs(F.col("pos").cast("long") - F.col("_lead")) <= window)
    return near.groupBy("lead_variant_id", *KEY_COLUMNS).agg(F.max(log_bayes_factor(prior_variance)).alias("score"))


def credible_set(scores: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Per lead the fewest variants that hold the causal one with probability ``coverage``."""
    locus = Window.partitionBy("lead_variant_id")
    ranked = locus.orderBy(F.desc("score"), "pos", "variant_id")
    weighted = scores.withColumn("variant_id", variant_id()).withColumn(
        "_weight", F.exp(F.col("score") - F.max("score").over(locus)))
    placed = weighted.select(
        "lead_variant_id", F.row_number().over(ranked).alias("rank"), "variant_id", "chr", "pos",
        (F.col("_weight") / F.sum("_weight").over(locus)).alias("posterior"),
        F.count(F.lit(1)).over(locus).alias("n_variants"))
    before = Window.partitionBy("lead_variant_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("_before", F.coalesce(F.sum("posterior").over(before), F.lit(0.0))).where(
        F.col("_before") < coverage).drop("_before")


def credible_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% credible sets of every independent EUR locus of both traits."""
    leads = clump(all_candidates(spark, data_dir))

    def of_trait(trait: str) -> DataFrame:
        scores = locus_scores(read_trait(spark, data_dir, trait), leads.where(F.col("trait") == trait),
                              PRIOR_VARIANCE[trait])
        return credible_set(scores).select(F.lit(trait).alias("trait"), "*")

    return union_all(of_trait(t) for t in TRAITS)


def colocalise(leads: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Per lead, how probable it is that two traits have no, one, two distinct or one shared cause.

    ``first`` and ``second`` are ``locus_scores`` of the traits around the
    same leads. Sums are taken relative to each trait's largest score, so
    that strong signals don't overflow.
    """
    key = ["lead_variant_id", *KEY_COLUMNS]
    locus = Window.partitionBy("lead_variant_id")
    both = first.withColumnRenamed("score", "t").join(second.withColumnRenamed("score", "d"), key).select(
        "lead_variant_id", "t", "d", F.max("t").over(locus).alias("mt"), F.max("d").over(locus).alias("md"))
    t, d = F.col("t") - F.col("mt"), F.col("d") - F.col("md")
    sums = both.groupBy("lead_variant_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("mt").alias("mt"), F.max("md").alias("md"),
        F.sum(F.exp(t)).alias("st"), F.sum(F.exp(d)).alias("sd"), F.sum(F.exp(t + d)).alias("sb"))
    top = F.greatest(F.lit(0.0), "mt", "md", F.col("mt") + F.col("md"))
    pairs = F.when(F.col("n") > 1, F.greatest(F.col("st") * F.col("sd") - F.col("sb"), F.lit(0.0))).otherwise(0.0)
    weights = {
        "none": F.exp(-top),
        "triglyceride": PRIOR_ONE * F.col("st") * F.exp(F.col("mt") - top),
        "diabetes": PRIOR_ONE * F.col("sd") * F.exp(F.col("md") - top),
        "distinct": PRIOR_ONE**2 * pairs * F.exp(F.col("mt") + F.col("md") - top),
        "shared": PRIOR_BOTH * F.col("sb") * F.exp(F.col("mt") + F.col("md") - top),
    }
    found = sums.select("lead_variant_id", "n", *(w.alias(name) for name, w in weights.items()))
    total = sum((F.col(name) for name in weights), F.lit(0.0))
    of_lead = leads.select(F.col("variant_id").alias("lead_variant_id"), "chr", "pos").join(
        found, "lead_variant_id", "left")
    return of_lead.select(
        "lead_variant_id", "chr", "pos", F.coalesce("n", F.lit(0)).cast("long").alias("n_variants"),
        *(F.coalesce(F.round(F.col(name) / total, 6), F.lit(float(name == "none"))).alias(f"pp_{name}")
          for name in weights))


def trait_colocalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether triglycerides and type 2 diabetes share a causal variant at each triglyceride locus."""
    tables = {t: read_trait(spark, data_dir, t) for t in TRAITS}
    leads = clump(significant_candidates(tables["triglyceride"], "triglyceride"))
    return colocalise(leads, *(locus_scores(tables[t], leads, PRIOR_VARIANCE[t]) for t in TRAITS))


def replication(df: DataFrame, leads: DataFrame, critical: float = DIVERGENCE_CRITICAL_Z) -> DataFrame:
    """One row: leads, those testable in CSA, and expected and observed replications.

    A lead is expected to replicate with the power that CSA's standard error
    gives the EUR effect.
    """
    tested = df.where(is_confident("low_confidence_EUR") & is_confident("low_confidence_CSA")
                      & is_significant("neglog10_pval_EUR") & is_finite("beta_EUR") & is_finite("beta_CSA")
                      & is_finite("se_CSA") & (F.col("se_CSA") > 0))
    order = ("neglog10_pval_EUR", "beta_EUR", "beta_CSA", "se_CSA")
    best = (tested.withColumn("variant_id", variant_id())
            .join(F.broadcast(leads.select("chr", "pos", "variant_id")), ["chr", "pos", "variant_id"])
            .groupBy("variant_id").agg(F.max(F.struct(*order)).alias("row")).select("row.*"))
    same_sign = F.signum("beta_EUR") * F.signum("beta_CSA") > 0
    counts = best.agg(
        F.count(F.lit(1)).alias("n_tested"),
        F.coalesce(F.sum(normal_cdf(F.abs("beta_EUR") / F.col("se_CSA") - critical)), F.lit(0.0)).alias("expected"),
        F.count_if((F.abs("beta_CSA") / F.col("se_CSA") > critical) & same_sign).alias("observed"))
    return leads.agg(F.count(F.lit(1)).alias("n_leads")).crossJoin(counts).withColumn(  # one row each
        "ratio", F.when(F.col("n_tested") > 0, F.col("observed") / F.col("expected")))


def replication_in_csa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected replications in CSA of each trait's EUR leads."""
    leads = clump(all_candidates(spark, data_dir))
    return union_all(replication(read_trait(spark, data_dir, t), leads.where(F.col("trait") == t)).select(
        F.lit(t).alias("trait"), "*") for t in TRAITS)

"""Independent loci: greedy distance clumping and merged significant regions.

Candidates are the confident EUR genome-wide significant variants of a
trait on a recognised chromosome, one row per variant (repeats keep their
largest score).  Both jobs work within a trait and chromosome with a
500 kb window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import chr_index, effect_z, is_confident, is_significant, variant_id
from gwasframe.operators.loci import (
    DEFAULT_WINDOW,
    bucket,
    greedy_clump,
    merge_regions,
    neighbourhood,
    priority_key,
    with_reachable,
)
from gwasframe.operators.reshape import union_all
from gwasframe.plans.divergence import ancestry_divergence, divergence_variant_scores
from gwasframe.schema import KEY_COLUMNS, TRAITS
from gwasframe.sources.tables import read_trait


def significant_candidates(df: DataFrame, trait: str) -> DataFrame:
    """One row per significant variant: trait, chr, chr_index, pos, variant_id, score."""
    rows = df.where(chr_index().isNotNull() & is_confident("low_confidence_EUR")
                    & is_significant("neglog10_pval_EUR"))
    per_variant = rows.groupBy(*KEY_COLUMNS).agg(F.max("neglog10_pval_EUR").alias("score"))
    return per_variant.select(F.lit(trait).alias("trait"), "chr", chr_index().alias("chr_index"), "pos",
                              variant_id().alias("variant_id"), "score")


def all_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(significant_candidates(read_trait(spark, data_dir, t), t) for t in TRAITS)


def clump(cands: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    leads = greedy_clump(cands, ("trait", "chr"), window)
    return leads.select("trait", "chr", "pos", "variant_id", F.col("score").alias("neglog10_pval_EUR"),
                        F.col("n_clumped").cast("long").alias("n_clumped"))


def distance_clumping(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Independent lead variants per trait by greedy 500 kb clumping of EUR hits."""
    return clump(all_candidates(spark, data_dir), window)


def regions(cands: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    labelled = merge_regions(cands, ("trait", "chr"), window)
    key = F.struct(-F.col("score"), F.col("pos"), F.col("variant_id"))
    return labelled.groupBy("trait", "chr", "region_start").agg(
        F.min("pos").alias("start"), F.max("pos").alias("end"), F.count(F.lit(1)).alias("n_variants"),
        F.min_by("variant_id", key).alias("lead_variant_id"), F.max("score").alias("max_neglog10_pval")
    ).drop("region_start")


def significant_loci_regions(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """EUR genome-wide significant variants merged into regions (gaps up to 500 kb)."""
    return regions(all_candidates(spark, data_dir), window)


def lead_divergence(leads: DataFrame, scored: DataFrame) -> DataFrame:
    """Divergence z at each lead variant present in the variant scores.

    Scores sharing a variant id are reduced to the row with the largest
    z_triglyceride (NULL last), then the largest z_diabetes; the leads are
    at least one window apart, so their number is bounded by genome length
    and they are broadcast.
    """
    order = F.struct(F.col("z_triglyceride").isNotNull(), F.col("z_triglyceride"),
                     F.col("z_diabetes").isNotNull(), F.col("z_diabetes"))
    best = scored.groupBy("variant_id").agg(
        F.max_by(F.struct("z_triglyceride", "z_diabetes"), order).alias("_z"))
    out = best.join(F.broadcast(leads), "variant_id")
    return out.select("variant_id", "chr", "pos", "neglog10_pval_EUR", "n_clumped",
                      F.col("_z.z_triglyceride").alias("z_triglyceride"), F.col("_z.z_diabetes").alias("z_diabetes"))


def lead_variant_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSA-versus-EUR divergence z at the triglyceride clumping leads."""
    leads = clump(significant_candidates(read_trait(spark, data_dir, "triglyceride"), "triglyceride"))
    return lead_divergence(leads.drop("trait"), divergence_variant_scores(spark, data_dir))


def lead_pairs(tg_leads: DataFrame, db_leads: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Pairs of triglyceride and diabetes leads on one chromosome within ``window``.

    Leads of one trait are more than ``window`` apart, so a lead meets at
    most three leads of the other trait.  The match is an equi-join on the
    chromosome and a ``window``-wide bucket (each diabetes lead is offered to
    its own and both neighbouring buckets), then an exact distance filter.
    """
    left = tg_leads.select("chr", F.col("pos").alias("tg_pos"), F.col("variant_id").alias("tg_variant_id"),
                           F.col("neglog10_pval_EUR").alias("tg_neglog10_pval_EUR"), bucket("pos", window).alias("_b"))
    right = db_leads.select("chr", F.col("pos").alias("db_pos"), F.col("variant_id").alias("db_variant_id"),
                            F.col("neglog10_pval_EUR").alias("db_neglog10_pval_EUR"),
                            F.explode(neighbourhood("pos", window)).alias("_b"))
    pairs = left.join(right, ["chr", "_b"]).drop("_b")
    dist = F.abs(F.col("tg_pos").cast("long") - F.col("db_pos").cast("long"))
    return pairs.where(dist <= F.lit(window)).withColumn("distance", dist)


def shared_lead_loci(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Independent lead variants of the two traits lying within 500 kb of each other.

    Both traits are clumped as in ``distance_clumping``; each returned row
    pairs a triglyceride lead with a diabetes lead on the same chromosome.
    """
    leads = clump(all_candidates(spark, data_dir), window)
    pairs = lead_pairs(leads.where(F.col("trait") == "triglyceride"), leads.where(F.col("trait") == "diabetes"),
                       window)
    return pairs.select("chr", "tg_variant_id", "tg_pos", "tg_neglog10_pval_EUR", "db_variant_id", "db_pos",
                        "db_neglog10_pval_EUR", "distance")


def credit_to_leads(rows: DataFrame, leads: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Attach to each row the strongest lead on its chromosome within ``window``.

    ``rows`` needs ``chr`` and ``pos``; ``leads`` needs ``chr``, ``pos``,
    ``variant_id`` and ``neglog10_pval_EUR``.  Leads are more than
    ``window`` apart, so few are in reach of a row; rows with none are
    dropped.  Adds ``lead_variant_id`` and ``lead_pos``.
    """
    points = leads.withColumnRenamed("neglog10_pval_EUR", "score").select("chr", priority_key().alias("_key"))
    near = with_reachable(rows, points, ["chr"], window).where("_near IS NOT NULL")
    lead = F.array_min("_near")
    return near.select(*rows.columns, lead["v"].alias("lead_variant_id"), lead["p"].alias("lead_pos"))


def divergence_by_locus(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Mean |z| of CSA-versus-EUR divergence per independent triglyceride locus.

    The variants scored by the divergence job are credited to the strongest
    triglyceride clumping lead within 500 kb; one row per lead with any
    scored variant: the lead, the number of scored variants and the mean
    absolute z of each trait (NULL z skipped).
    """
    leads = clump(significant_candidates(read_trait(spark, data_dir, "triglyceride"), "triglyceride"), window)
    tables = {t: read_trait(spark, data_dir, t) for t in TRAITS}
    _, _, parts = ancestry_divergence(tables, "triglyceride")
    joined = parts["joined"]
    scored = joined.select(
        "chr", "pos",
        effect_z("tg_beta_CSA", "tg_se_CSA", "tg_beta_EUR", "tg_se_EUR").alias("z_triglyceride"),
        effect_z("db_beta_CSA", "db_se_CSA", "db_beta_EUR", "db_se_EUR").alias("z_diabetes"))
    credited = credit_to_leads(scored, leads, window)
    return credited.groupBy("chr", "lead_variant_id", "lead_pos").agg(
        F.count(F.lit(1)).alias("num_variants"),
        F.avg(F.abs("z_triglyceride")).alias("mean_abs_z_triglyceride"),
        F.avg(F.abs("z_diabetes")).alias("mean_abs_z_diabetes"))


# Reference SQL (DuckDB dialect) for the regions; clumping is checked against
# a direct implementation of the greedy loop in the tests.

_CANDIDATES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS trait, chr, pos, concat_ws(':', chr, CAST(pos AS VARCHAR), ref, alt) AS variant_id, max(neglog10_pval_EUR) AS score
FROM {tbl}
WHERE chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X')
  AND low_confidence_EUR = false AND neglog10_pval_EUR > 7.301 AND NOT isnan(neglog10_pval_EUR)
GROUP BY chr, pos, ref, alt""" for t, tbl in (("triglyceride", "quant_sumstats"), ("diabetes", "casecontrol_sumstats")))

SIGNIFICANT_LOCI_REGIONS_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
g AS (SELECT *, CASE WHEN lag(pos) OVER (PARTITION BY trait, chr ORDER BY pos) IS NULL
                       OR pos - lag(pos) OVER (PARTITION BY trait, chr ORDER BY pos) > 500000 THEN 1 ELSE 0 END AS s
      FROM c),
r AS (SELECT *, sum(s) OVER (PARTITION BY trait, chr ORDER BY pos ROWS UNBOUNDED PRECEDING) AS region FROM g)
SELECT trait, chr, min(pos) AS start, max(pos) AS "end", count(*) AS n_variants,
       arg_min(variant_id, (-score, pos, variant_id)) AS lead_variant_id, max(score) AS max_neglog10_pval
FROM r GROUP BY trait, chr, region
"""

CANDIDATES_SQL = _CANDIDATES_SQL

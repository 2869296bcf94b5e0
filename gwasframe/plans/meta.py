"""Re-deriving the published meta-analysis from the per-population effects.

The published ``beta_meta_hq`` pools the populations that pass quality
control (the trait's ``pops_pass_qc`` in the manifest) by inverse-variance
weighting.  This job recomputes that pooled effect and its standard error
from the per-population columns and flags variants where the published
value is further from the recomputed one than the rounding of the inputs
explains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import variant_id
from gwasframe.operators.reshape import union_all
from gwasframe.schema import TRAIT_PHENOCODE, TRAITS, populations_of
from gwasframe.sources.tables import read_table, read_trait

# Allowed gap between published and recomputed effect, in standard errors.
DEFAULT_TOLERANCE_SE = 0.05


def inverse_variance_check(df: DataFrame, pass_qc: DataFrame, tolerance_se: float = DEFAULT_TOLERANCE_SE) -> DataFrame:
    """Recomputed inverse-variance meta effect beside the published one.

    ``pass_qc`` is the trait's one manifest row, with the array ``pops_pass_qc``.  A
    population contributes when it passes QC and has a beta and a positive
    se.  ``disagrees`` is NULL when either side cannot be computed.
    """
    pops = populations_of(df.columns)
    # The trait's manifest row (trait codes are unique): attach it to every
    # variant with a broadcast.
    qc = pass_qc.select("pops_pass_qc").withColumn("_k", F.lit(0))
    rows = df.withColumn("_k", F.lit(0)).join(F.broadcast(qc), "_k").drop("_k")
    sw, swb, n = F.lit(0.0), F.lit(0.0), F.lit(0)
    for p in pops:
        b, s = F.col(f"beta_{p}"), F.col(f"se_{p}")
        use = F.array_contains("pops_pass_qc", p) & b.isNotNull() & (s > 0) & ~F.isnan(b) & ~F.isnan(s)
        w = F.when(use, F.lit(1.0) / (s * s)).otherwise(F.lit(0.0))
        sw, swb = sw + w, swb + F.when(use, w * b).otherwise(F.lit(0.0))
        n = n + F.when(use, 1).otherwise(0)
    beta_ivw = F.when(sw > 0, swb / sw)
    se_ivw = F.when(sw > 0, F.sqrt(F.lit(1.0) / sw))
    out = rows.select("chr", "pos", variant_id().alias("variant_id"), n.alias("n_pops_used"),
                      "beta_meta_hq", beta_ivw.alias("beta_ivw"), "se_meta_hq", se_ivw.alias("se_ivw"))
    diff = F.col("beta_meta_hq") - F.col("beta_ivw")
    scale = F.greatest(F.col("se_meta_hq"), F.col("se_ivw"))
    return (out.withColumn("diff", diff)
               .withColumn("disagrees", F.when(scale > 0, F.abs(diff) > F.lit(tolerance_se) * scale)))


def inverse_variance_meta_check(spark: SparkSession, data_dir: str,
                                tolerance_se: float = DEFAULT_TOLERANCE_SE) -> DataFrame:
    """Per trait and variant: published versus recomputed pooled effect, and a disagreement flag."""
    manifest = read_table(spark, data_dir, "phenotypes")
    parts = []
    for trait in TRAITS:
        qc = manifest.where(F.col("phenocode") == F.lit(TRAIT_PHENOCODE[trait]))
        checked = inverse_variance_check(read_trait(spark, data_dir, trait), qc, tolerance_se)
        parts.append(checked.select(F.lit(trait).alias("trait"), "*"))
    return union_all(parts)

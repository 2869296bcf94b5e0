"""Statistics corrected for how the variants were tested, picked or correlated.

* ``fdr_qvalues``: associations that stand out among all tests of a population.
* ``winners_curse_correction``: lead effects, which look too large because large ones were picked.
* ``divergence_jackknife``: errors of chromosome means whose variants are correlated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_scored, is_significant, variant_id
from gwasframe.functions.normal import tail_ratio
from gwasframe.operators.joins import broadcast_if_small
from gwasframe.operators.ranking import rank_runs, running_max
from gwasframe.operators.reshape import melt_populations, union_all
from gwasframe.plans.divergence import DIVERGENCE_VARIANT_SCORES_SQL, divergence_variant_scores
from gwasframe.plans.loci import distance_clumping
from gwasframe.schema import KEY_COLUMNS, TRAITS, populations_of
from gwasframe.sources.tables import read_trait

# |z| at the genome-wide significance threshold.
SELECTION_Z = 5.451298
# Halvings of the interval that holds a corrected effect.
HALVINGS = 60
# Base pairs within which variants are taken as correlated.
BLOCK_BASES = 1_000_000


def qvalues(tests: DataFrame, group_cols=("trait", "population"), score_col: str = "neglog10_pval",
            out_col: str = "neglog10_qval") -> DataFrame:
    """Add Benjamini-Hochberg q-values on the -log10 scale, each group corrected for itself.

    ``score_col`` must not be null or NaN. A value's q is the smallest
    p * n / rank of it and all weaker values, where equal values share their last rank. The
    logarithms are added, so q stays exact where p itself is too small for a
    double. Only distinct values are sorted, and they return to the rows by a broadcast if they are few.
    """
    groups = list(group_cols)
    runs = rank_runs(tests, groups, score_col, descending=True)
    last = F.col("first_rank") + F.col("_c") - 1
    own = runs.select(*groups, score_col, (F.col(score_col) + F.log10(last / F.col("n"))).alias("_own"))
    best = running_max(own, groups, score_col, "_own", "_best")
    found = best.select(*groups, score_col, F.greatest("_best", F.lit(0.0)).alias(out_col))
    return tests.join(broadcast_if_small(found), [*groups, score_col]).select(*tests.columns, out_col)


def fdr_qvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-discovery q-value of every confident association, per trait and population."""
    parts = []
    for trait in TRAITS:
        df = read_trait(spark, data_dir, trait)
        long = melt_populations(df, populations_of(df.columns), {"neglog10_pval": "neglog10_pval_{pop}",
                                                                "flag": "low_confidence_{pop}"}, keep=KEY_COLUMNS)
        parts.append(long.where(is_confident("flag") & is_scored("neglog10_pval")).select(
            F.lit(trait).alias("trait"), "population", *KEY_COLUMNS, "neglog10_pval"))
    return qvalues(union_all(parts))


def selected_mean(z: Column, cut: float = SELECTION_Z) -> Column:
    """The mean m for which a normal variable with deviation 1 has expected value ``z`` outside -cut to cut.

    The expected value rises with m and is never nearer to 0 than m, so m
    lies between 0 and z and is found by halving.
    """
    size = F.abs(z)

    def expected(m: Column) -> Column:
        far = F.exp(-2 * cut * m)  # density at the far cut over that at the near one
        return m + (1 - far) / (tail_ratio(cut - m) + far * tail_ratio(cut + m))

    def halve(s: Column, _: Column) -> Column:
        middle = (s["low"] + s["high"]) / 2
        beyond = expected(middle) > size
        return F.struct(F.when(beyond, s["low"]).otherwise(middle).alias("low"),
                        F.when(beyond, middle).otherwise(s["high"]).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), size.alias("high"))
    return F.signum(z) * F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda s: (s["low"] + s["high"]) / 2)


def correct_leads(leads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """EUR effects of ``leads`` (trait, variant_id) beside what they are expected to be without the selection.

    A lead takes its effect from its strongest usable row: confident,
    significant, and with a finite effect and error. Leads without one are left out.
    """
    def finite(c: str) -> Column:
        return is_scored(c) & (F.abs(c) < float("inf"))

    rows = union_all(
        df.where(is_confident("low_confidence_EUR") & is_significant("neglog10_pval_EUR")
                 & finite("beta_EUR") & finite("se_EUR") & (F.col("se_EUR") > 0))
        .select(F.lit(trait).alias("trait"), variant_id().alias("variant_id"), "chr", "pos",
                F.struct("neglog10_pval_EUR", "beta_EUR", "se_EUR").alias("row")) for trait, df in tables.items())
    # Leads lie at least a window apart, so the genome's length bounds them.
    best = (rows.join(F.broadcast(leads.select("trait", "variant_id").distinct()), ["trait", "variant_id"])
            .groupBy("trait", "variant_id", "chr", "pos").agg(F.max("row").alias("row")))
    beta, se = F.col("row.beta_EUR"), F.col("row.se_EUR")
    z = beta / se
    kept = F.when(z == 0, 0.0).otherwise(selected_mean(z) / z)  # a share, so that rounding never enlarges the effect
    return best.select("trait", "variant_id", "chr", "pos", beta.alias("beta_EUR"), se.alias("se_EUR"),
                       (beta * kept).alias("corrected_beta_EUR"))


def winners_curse_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR effects of the clumping leads, corrected for having been picked because they were large."""
    return correct_leads(distance_clumping(spark, data_dir), {t: read_trait(spark, data_dir, t) for t in TRAITS})


def jackknife(scores: DataFrame, block_bases: int = BLOCK_BASES) -> DataFrame:
    """Mean of |z| per trait and chromosome with its standard error, leaving out one block of positions at a time.

    ``scores`` has ``trait``, ``chr``, ``pos`` and ``z``; rows without a z are
    left out. The rows are read once, into a sum for every block; the means without a
    block follow from these sums. The error is null where there is only one block.
    """
    blocks = (scores.where(is_scored("z")).groupBy("trait", "chr", F.floor(F.col("pos") / block_bases).alias("block"))
              .agg(F.count("*").alias("n"), F.sum(F.abs("z")).alias("total")))
    whole = Window.partitionBy("trait", "chr")
    n, total = F.sum("n").over(whole), F.sum("total").over(whole)
    without = blocks.withColumns({"all_n": n, "all_total": total}).withColumn(
        "mean", F.when(F.col("all_n") > F.col("n"), (F.col("all_total") - F.col("total")) / (F.col("all_n") - F.col("n"))))
    blocks_less_one = F.count("*") - 1
    return without.groupBy("trait", "chr").agg(
        F.sum("n").alias("n_variants"), F.count("*").alias("n_blocks"), (F.sum("total") / F.sum("n")).alias("mean_abs_z"),
        F.when(blocks_less_one > 0, F.sqrt(blocks_less_one * F.var_pop("mean"))).alias("standard_error"))


def divergence_jackknife(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error of each chromosome's mean absolute CSA-versus-EUR z, by blocks of 1 Mb."""
    pos = F.element_at(F.split("variant_id", ":"), -3).cast("int").alias("pos")
    scores = divergence_variant_scores(spark, data_dir).select("chr", pos, *(f"z_{t}" for t in TRAITS))
    return jackknife(melt_populations(scores, list(TRAITS), {"z": "z_{pop}"}, keep=["chr", "pos"], pop_column="trait"))


_TESTS_SQL = " UNION ALL ".join(
    f"SELECT '{trait}' AS trait, '{p}' AS population, chr, pos, ref, alt, neglog10_pval_{p} AS neglog10_pval FROM {table} "
    f"WHERE low_confidence_{p} = false AND neglog10_pval_{p} IS NOT NULL AND NOT isnan(neglog10_pval_{p})"
    for trait, table, pops in (("triglyceride", "quant_sumstats", ("AFR", "AMR", "CSA", "EAS", "EUR", "MID")),
                               ("diabetes", "casecontrol_sumstats", ("AFR", "CSA", "EAS", "EUR", "MID")))
    for p in pops)

FDR_QVALUES_SQL = f"""
SELECT trait, population, chr, pos, ref, alt, neglog10_pval,
       greatest(0, max(neglog10_pval + log10(place / n)) OVER (PARTITION BY trait, population ORDER BY neglog10_pval)) AS neglog10_qval
FROM (SELECT *, count(*) OVER (PARTITION BY trait, population) AS n,
             count(*) OVER (PARTITION BY trait, population ORDER BY neglog10_pval DESC) AS place FROM ({_TESTS_SQL}) t) ranked
"""

DIVERGENCE_JACKKNIFE_SQL = f"""
WITH z AS (SELECT 'triglyceride' AS trait, chr, variant_id, abs(z_triglyceride) AS z FROM ({DIVERGENCE_VARIANT_SCORES_SQL}) s
           UNION ALL SELECT 'diabetes', chr, variant_id, abs(z_diabetes) FROM ({DIVERGENCE_VARIANT_SCORES_SQL}) s),
v AS (SELECT trait, chr, CAST(split_part(variant_id, ':', 2) AS INT) // {BLOCK_BASES} AS block, z FROM z WHERE z IS NOT NULL AND NOT isnan(z)),
b AS (SELECT DISTINCT trait, chr, block FROM v),
m AS (SELECT b.trait, b.chr, b.block, avg(v.z) AS m FROM b LEFT JOIN v ON v.trait = b.trait AND v.chr = b.chr AND v.block <> b.block
      GROUP BY b.trait, b.chr, b.block),
e AS (SELECT trait, chr, count(*) AS g, CASE WHEN count(*) > 1 THEN sqrt((count(*) - 1) * var_pop(m)) END AS se FROM m GROUP BY trait, chr)
SELECT v.trait, v.chr, count(*) AS n_variants, any_value(g) AS n_blocks, avg(z) AS mean_abs_z, any_value(se) AS standard_error
FROM v JOIN e ON e.trait = v.trait AND e.chr = v.chr GROUP BY v.trait, v.chr
"""

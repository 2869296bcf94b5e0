"""Ancestry divergence: how far CSA and EUR effect sizes differ.

The flagship job cleans two traits, keeps the variants genome-wide
significant in EUR for the *lead* trait, joins them with the other trait on
the exact variant key, and scores each trait's CSA-versus-EUR difference as a
z statistic.  The chromosome summary averages |z| and the published
heterogeneity per chromosome.

Scale notes: cleaning and the significance filter run in the scan stage.
The significant side of the join is written once to the checkpoint folder
and measured; under a size limit it is broadcast, so the other trait's table
streams through the join without a shuffle.  Above the limit the join is a
shuffle join, where adaptive execution splits skewed partitions.  The only
other shuffle is the small per-chromosome aggregate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasframe.functions import effect_z, is_confident, is_divergent, is_significant, variant_id
from gwasframe.operators.filters import clean_pair, filter_significant
from gwasframe.operators.joins import BROADCAST_BYTES, broadcast_if_small
from gwasframe.operators.reshape import union_all
from gwasframe.schema import (
    CASE_CONTROL_POPULATIONS,
    DIVERGENCE_CRITICAL_Z,
    KEY_COLUMNS,
    SIGNIFICANCE_THRESHOLD,
    TRAIT_PREFIX,
    TRAITS,
    populations_of,
)
from gwasframe.sources.results import read_result, write_report, write_result
from gwasframe.sources.tables import read_sumstats, read_trait, trait_path

PAIR = ("CSA", "EUR")


def carried_columns(pops=PAIR) -> list[str]:
    """Columns each trait brings to the join: both populations' beta and se, and the hq heterogeneity."""
    a, b = pops
    return [f"beta_{a}", f"se_{a}", f"beta_{b}", f"se_{b}", "neglog10_pval_heterogeneity_hq"]


_CARRIED = tuple(carried_columns())


def join_columns(df: DataFrame, pops=PAIR) -> DataFrame:
    """The key and carried columns of one trait, all that the join needs."""
    return df.select(*KEY_COLUMNS, *carried_columns(pops))


def join_traits(lead: DataFrame, other: DataFrame, lead_trait: str, other_trait: str, pops=PAIR) -> DataFrame:
    """Inner equi-join of two cleaned traits on the exact variant key.

    No allele swap or strand flip; a NULL key part matches nothing; repeated
    keys multiply rows.  ``chr`` is the lead's.  Each trait's carried
    columns get its short prefix (``tg_``, ``db_``).
    """
    lp, op = TRAIT_PREFIX[lead_trait], TRAIT_PREFIX[other_trait]
    carried = carried_columns(pops)
    left = lead.select(*KEY_COLUMNS, *[F.col(c).alias(f"{lp}_{c}") for c in carried])
    right = other.select(*[F.col(k).alias(f"_o_{k}") for k in KEY_COLUMNS],
                         *[F.col(c).alias(f"{op}_{c}") for c in carried])
    cond = [F.col(k) == F.col(f"_o_{k}") for k in KEY_COLUMNS]
    return left.join(right, cond, "inner").drop(*[f"_o_{k}" for k in KEY_COLUMNS])


def score_divergence(joined: DataFrame, traits=("triglyceride", "diabetes"), pops=PAIR,
                     critical: float = DIVERGENCE_CRITICAL_Z) -> DataFrame:
    """Add, for each trait, the z of the first population's effect minus the second's, and its flag."""
    a, b = pops
    out = joined.select("chr", variant_id().alias("variant_id"),
                        *[f"{TRAIT_PREFIX[t]}_{c}" for t in traits for c in carried_columns(pops)])
    for t in traits:
        p = TRAIT_PREFIX[t]
        out = out.withColumn(f"z_{t}", effect_z(f"{p}_beta_{a}", f"{p}_se_{a}", f"{p}_beta_{b}", f"{p}_se_{b}"))
    for t in traits:
        out = out.withColumn(f"significant_{t}", is_divergent(F.col(f"z_{t}"), critical))
    return out


def divergence_by_chr(scored: DataFrame, traits=("triglyceride", "diabetes"), by=("chr",)) -> DataFrame:
    """Per chromosome (or ``by``): mean |z| and mean heterogeneity per trait, and the row count.

    Means skip NULLs; the significance flags filter nothing.
    """
    aggs = [F.avg(F.abs(F.col(f"z_{t}"))).alias(f"mean_abs_z_{t}") for t in traits]
    aggs += [F.avg(f"{TRAIT_PREFIX[t]}_neglog10_pval_heterogeneity_hq").alias(
        f"mean_{TRAIT_PREFIX[t]}_heterogeneity_hq") for t in traits]
    aggs.append(F.count(F.lit(1)).alias("num_variants"))
    return scored.groupBy(*by).agg(*aggs)


def ancestry_divergence(tables: dict[str, DataFrame], lead_trait: str = "triglyceride",
                        threshold: float = SIGNIFICANCE_THRESHOLD,
                        broadcast_limit: int | None = BROADCAST_BYTES, pops=PAIR,
                        significance_pop: str = "EUR",
                        critical: float = DIVERGENCE_CRITICAL_Z) -> tuple[DataFrame, DataFrame, dict]:
    """The divergence job on already-read tables.

    Returns the variant scores, the chromosome summary and the intermediate
    DataFrames (``clean`` per trait, ``significant``, ``joined``) so callers
    can count or observe them.  ``pops`` is the compared pair (z is the
    first minus the second), ``significance_pop`` and ``threshold`` select
    the lead trait's variants, ``critical`` flags divergent z.  The
    significant side is materialised and broadcast when it has at most
    ``broadcast_limit`` bytes, so the other trait's table is joined without
    being shuffled; ``None`` leaves the join strategy to Spark.
    """
    other_trait = next(t for t in tables if t != lead_trait)
    clean = {t: clean_pair(df, pops) for t, df in tables.items()}
    significant = filter_significant(clean[lead_trait], significance_pop, threshold)
    lead_side = significant
    if broadcast_limit is not None:
        lead_side = broadcast_if_small(join_columns(significant, pops), broadcast_limit)
    joined = join_traits(lead_side, clean[other_trait], lead_trait, other_trait, pops)
    scored = score_divergence(joined, ("triglyceride", "diabetes"), pops, critical)
    return scored, divergence_by_chr(scored), {"clean": clean, "significant": significant, "joined": joined}


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_trait(spark, data_dir, t) for t in TRAITS}


def scored_schema() -> T.StructType:
    fields = [T.StructField("chr", T.StringType()), T.StructField("variant_id", T.StringType())]
    fields += [T.StructField(f"{TRAIT_PREFIX[t]}_{c}", T.DoubleType()) for t in TRAITS for c in _CARRIED]
    fields += [T.StructField(f"z_{t}", T.DoubleType()) for t in TRAITS]
    fields += [T.StructField(f"significant_{t}", T.BooleanType()) for t in TRAITS]
    return T.StructType(fields)


def by_chr_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("chr", T.StringType())]
        + [T.StructField(f"mean_abs_z_{t}", T.DoubleType()) for t in TRAITS]
        + [T.StructField(f"mean_{TRAIT_PREFIX[t]}_heterogeneity_hq", T.DoubleType()) for t in TRAITS]
        + [T.StructField("num_variants", T.LongType())])


def run_divergence(spark: SparkSession, lead_path: str, other_path: str, output_dir: str,
                   lead_trait: str = "triglyceride") -> dict:
    """Read two trait files, score divergence and write every output.

    Both inputs are checked against their declared layouts before any row is
    read.  The significant side is materialised once (and broadcast under
    the size limit), the variant table is written once and the chromosome
    summary is computed from the written copy, so the join runs once.  Row
    counts after cleaning, the significance filter and the join are
    gathered with observations while those steps run and saved as
    ``stage_counts``.
    """
    other_trait = next(t for t in TRAITS if t != lead_trait)
    tables = {lead_trait: read_sumstats(spark, lead_path, TRAITS[lead_trait][1]),
              other_trait: read_sumstats(spark, other_path, TRAITS[other_trait][1])}
    observations = {name: Observation(name) for name in
                    (f"{lead_trait}_clean", f"{other_trait}_clean", f"{lead_trait}_significant", "joined")}
    clean = {t: clean_pair(df, PAIR) for t, df in tables.items()}
    lead_clean = clean[lead_trait].observe(observations[f"{lead_trait}_clean"], F.count(F.lit(1)).alias("n"))
    other_clean = clean[other_trait].observe(observations[f"{other_trait}_clean"], F.count(F.lit(1)).alias("n"))
    lead_sig = filter_significant(lead_clean, "EUR").observe(
        observations[f"{lead_trait}_significant"], F.count(F.lit(1)).alias("n"))
    lead_sig = broadcast_if_small(join_columns(lead_sig))
    joined = join_traits(lead_sig, other_clean, lead_trait, other_trait).observe(
        observations["joined"], F.count(F.lit(1)).alias("n"))
    scored = score_divergence(joined, tuple(TRAITS))
    write_result(scored, f"{output_dir}/variant_scores")
    written = read_result(spark, f"{output_dir}/variant_scores", scored_schema())
    by_chr = divergence_by_chr(written, tuple(TRAITS))
    write_report(by_chr, f"{output_dir}/chromosome_summary", ["chr"])
    counts = {name: obs.get["n"] for name, obs in observations.items()}
    stages = spark.createDataFrame(list(counts.items()), "stage string, n_rows long")
    write_report(stages, f"{output_dir}/stage_counts", ["stage"])
    return {"scored": written, "by_chr": read_result(spark, f"{output_dir}/chromosome_summary", by_chr_schema()),
            "stage_counts": counts}


def divergence_variant_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """CSA-versus-EUR z in both traits at triglyceride-significant variants.

    With ``output_dir`` the whole job runs: layouts checked, the variant and
    chromosome tables and the stage counts written; the written variant
    table is returned.
    """
    if output_dir:
        return run_divergence(spark, trait_path(data_dir, "triglyceride"),
                              trait_path(data_dir, "diabetes"), output_dir)["scored"]
    scored, _, _ = ancestry_divergence(_tables(spark, data_dir), "triglyceride")
    return scored


def divergence_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chromosome summary of the triglyceride-led divergence job."""
    _, by_chr, _ = ancestry_divergence(_tables(spark, data_dir), "triglyceride")
    return by_chr


def divergence_lead_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chromosome summary with type 2 diabetes selecting the variants."""
    _, by_chr, _ = ancestry_divergence(_tables(spark, data_dir), "diabetes")
    return by_chr


def stage_counts(tables: dict[str, DataFrame], lead_trait: str = "triglyceride") -> DataFrame:
    """Rows after cleaning each trait, after the significance filter and after the join.

    One aggregate per table counts cleaning and significance together.
    """
    scored, _, parts = ancestry_divergence(tables, lead_trait)
    clean = parts["clean"]
    other_trait = next(t for t in tables if t != lead_trait)
    lead_counts = clean[lead_trait].agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(is_significant("neglog10_pval_EUR")).alias("significant"))
    rows = [
        lead_counts.select(F.lit(f"{lead_trait}_clean").alias("stage"), F.col("clean").alias("n_rows")),
        clean[other_trait].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(f"{other_trait}_clean").alias("stage"), "n_rows"),
        lead_counts.select(F.lit(f"{lead_trait}_significant").alias("stage"), F.col("significant").alias("n_rows")),
        scored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("joined").alias("stage"), "n_rows"),
    ]
    return union_all(rows)


def divergence_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the divergence job's stages."""
    return stage_counts(_tables(spark, data_dir), "triglyceride")


def divergent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored variants whose CSA and EUR effects differ significantly in either trait."""
    scored = divergence_variant_scores(spark, data_dir)
    tg = F.coalesce(F.col("significant_triglyceride"), F.lit(False))
    db = F.coalesce(F.col("significant_diabetes"), F.lit(False))
    return scored.where(tg | db).select(
        "chr", "variant_id", "z_triglyceride", "z_diabetes",
        F.when(tg & db, "both").when(tg, "triglyceride").otherwise("diabetes").alias("divergent_in"))


def all_population_pairs(df: DataFrame, trait: str) -> DataFrame:
    """Mean |z| of every population pair per chromosome at EUR-significant rows.

    The significance filter runs first, so the pair expansion (one row per
    pair) applies only to the significant rows.
    """
    pops = populations_of(df.columns)
    sig = df.where(F.col("chr").isNotNull() & is_significant("neglog10_pval_EUR"))
    pairs = [(a, b) for i, a in enumerate(pops) for b in pops[i + 1:]]
    structs = ", ".join(
        f"named_struct('pop_a', '{a}', 'pop_b', '{b}', 'beta_a', `beta_{a}`, 'se_a', `se_{a}`, "
        f"'beta_b', `beta_{b}`, 'se_b', `se_{b}`, 'ok', coalesce(NOT `low_confidence_{a}`, false) "
        f"AND coalesce(NOT `low_confidence_{b}`, false))" for a, b in pairs)
    long = sig.selectExpr("chr", f"inline(array({structs}))")
    long = long.where(F.col("ok") & F.col("beta_a").isNotNull() & F.col("se_a").isNotNull()
                      & F.col("beta_b").isNotNull() & F.col("se_b").isNotNull())
    z = effect_z("beta_a", "se_a", "beta_b", "se_b")
    return long.groupBy("pop_a", "pop_b", "chr").agg(
        F.avg(F.abs(z)).alias("mean_abs_z"), F.count(F.lit(1)).alias("num_variants")
    ).select(F.lit(trait).alias("trait"), "pop_a", "pop_b", "chr", "mean_abs_z", "num_variants")


def divergence_all_population_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |z| of effect differences for every population pair, trait and chromosome."""
    return union_all(all_population_pairs(read_trait(spark, data_dir, t), t) for t in TRAITS)


def divergence_of_pairs(tables: dict[str, DataFrame], pairs, lead_trait: str = "triglyceride") -> DataFrame:
    """The chromosome summary for each of the population ``pairs``.

    The traits are joined once for all pairs, at the lead trait's
    EUR-significant variants; a pair then counts the rows that are complete
    and confident for both its populations in both traits.
    """
    pops = sorted({p for pair in pairs for p in pair})
    measures = [f"{m}_{p}" for m in ("beta", "se", "low_confidence") for p in pops]
    measures.append("neglog10_pval_heterogeneity_hq")
    sides = {}
    for trait, df in tables.items():
        rows = filter_significant(df, "EUR") if trait == lead_trait else df
        side = rows.select(*KEY_COLUMNS, *[F.col(m).alias(f"{TRAIT_PREFIX[trait]}_{m}") for m in measures])
        sides[trait] = broadcast_if_small(side) if trait == lead_trait else side
    lead, other = sides.pop(lead_trait), *sides.values()
    joined = lead.join(other, list(KEY_COLUMNS))

    def scores(a: str, b: str) -> Column:
        complete, z = F.lit(True), []
        for trait in tables:
            t = TRAIT_PREFIX[trait]
            effects = [f"{t}_beta_{a}", f"{t}_se_{a}", f"{t}_beta_{b}", f"{t}_se_{b}"]
            complete &= is_confident(f"{t}_low_confidence_{a}", f"{t}_low_confidence_{b}")
            for e in effects:
                complete &= F.col(e).isNotNull()
            z.append(effect_z(*effects).alias(f"z_{trait}"))
        return F.struct(F.lit(a).alias("pop_a"), F.lit(b).alias("pop_b"), complete.alias("complete"), *z)

    heterogeneity = [f"{p}_neglog10_pval_heterogeneity_hq" for p in TRAIT_PREFIX.values()]
    scored = joined.select("chr", *heterogeneity, F.inline(F.array(*[scores(a, b) for a, b in pairs])))
    return divergence_by_chr(scored.where("complete"), by=("pop_a", "pop_b", "chr"))


def divergence_by_chromosome_pair(spark: SparkSession, data_dir: str,
                                  pairs=tuple(combinations(CASE_CONTROL_POPULATIONS, 2))) -> DataFrame:
    """The chromosome summary for chosen population pairs, by default all that both traits have."""
    return divergence_of_pairs(_tables(spark, data_dir), pairs)


def _significant_clean(df: DataFrame, need_chr: bool = True) -> DataFrame:
    rows = filter_significant(clean_pair(df, PAIR), "EUR")
    return rows.where(F.col("chr").isNotNull()) if need_chr else rows


def _per_trait(spark, data_dir, fn) -> DataFrame:
    return union_all(fn(read_trait(spark, data_dir, t)).select(F.lit(t).alias("trait"), "*")
                     for t in TRAITS)


def direction_concordance(df: DataFrame) -> DataFrame:
    """Per chromosome: significant rows and how many have CSA and EUR effects of one sign."""
    same = ((F.col("beta_CSA") > 0) & (F.col("beta_EUR") > 0)) | ((F.col("beta_CSA") < 0) & (F.col("beta_EUR") < 0))
    return _significant_clean(df).groupBy("chr").agg(
        F.count(F.lit(1)).alias("n_variants"), F.count_if(same).alias("n_same_sign")
    ).withColumn("share_same_sign", F.col("n_same_sign") / F.col("n_variants"))


def effect_direction_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often CSA and EUR effects point the same way, per trait and chromosome."""
    return _per_trait(spark, data_dir, direction_concordance)


def pearson(x: str, y: str):
    """Population Pearson correlation; NULL for fewer than 2 rows or a constant side."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when((F.count(F.lit(1)) >= 2) & (den != F.lit(0.0)), F.covar_pop(x, y) / den)


def beta_correlation(df: DataFrame) -> DataFrame:
    """Per chromosome: Pearson r of CSA and EUR effects at significant rows."""
    return _significant_clean(df).groupBy("chr").agg(
        F.count(F.lit(1)).alias("n"), pearson("beta_CSA", "beta_EUR").alias("pearson_r"))


def beta_correlation_by_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of CSA and EUR effect sizes per trait and chromosome."""
    return _per_trait(spark, data_dir, beta_correlation)


def weighted_fit(rows: DataFrame, x: str, y: str, w, by=()) -> DataFrame:
    """Weighted least-squares line ``y ~ intercept + slope * x`` per group.

    Two passes over the rows: weighted means first, then centred sums, which
    stay accurate when x is large relative to its spread.  A group with
    fewer than 2 rows or a constant x gets NULL slope and intercept.
    """
    by = list(by) or ["_all"]
    rows = rows.withColumn("_w", w)
    if "_all" in by:
        rows = rows.withColumn("_all", F.lit(0))
    first = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_w").alias("_sw"),
        (F.sum(F.col("_w") * F.col(x)) / F.sum("_w")).alias("_mx"),
        (F.sum(F.col("_w") * F.col(y)) / F.sum("_w")).alias("_my"),
        F.min(x).alias("_minx"), F.max(x).alias("_maxx"))
    centred = rows.join(F.broadcast(first), by).groupBy(*by).agg(
        F.sum(F.col("_w") * (F.col(x) - F.col("_mx")) * (F.col(y) - F.col("_my"))).alias("_sxy"),
        F.sum(F.col("_w") * (F.col(x) - F.col("_mx")) * (F.col(x) - F.col("_mx"))).alias("_sxx"))
    fit = first.join(centred, by)
    ok = (F.col("n") >= 2) & (F.col("_minx") != F.col("_maxx")) & (F.col("_sxx") != F.lit(0.0))
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    out = fit.select(*by, "n", slope.alias("slope"),
                     F.when(ok, F.col("_my") - F.col("_sxy") / F.col("_sxx") * F.col("_mx")).alias("intercept"))
    return out.drop("_all")


def effect_transfer(df: DataFrame) -> DataFrame:
    rows = _significant_clean(df, need_chr=False).where(F.col("se_CSA") > 0)
    return weighted_fit(rows, "beta_EUR", "beta_CSA", F.lit(1.0) / (F.col("se_CSA") * F.col("se_CSA")))


def effect_transfer_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-variance weighted line of CSA effects on EUR effects, per trait."""
    return _per_trait(spark, data_dir, effect_transfer)


# Reference SQL (DuckDB dialect) for the jobs above.

def _clean_sql(table: str) -> str:
    return (f"SELECT * FROM {table} WHERE beta_CSA IS NOT NULL AND se_CSA IS NOT NULL AND beta_EUR IS NOT NULL "
            f"AND se_EUR IS NOT NULL AND low_confidence_CSA = false AND low_confidence_EUR = false")


_SIG = "neglog10_pval_EUR > 7.301 AND NOT isnan(neglog10_pval_EUR)"


def _z_sql(p: str) -> str:
    return (f"CASE WHEN sqrt({p}_se_CSA*{p}_se_CSA + {p}_se_EUR*{p}_se_EUR) <> 0 THEN "
            f"({p}_beta_CSA - {p}_beta_EUR) / sqrt({p}_se_CSA*{p}_se_CSA + {p}_se_EUR*{p}_se_EUR) END")


def _scores_sql(lead: str, other: str) -> str:
    lp, op = ("tg", "db") if lead == "quant_sumstats" else ("db", "tg")
    cols = ", ".join(f"l.{c} AS {lp}_{c}, o.{c} AS {op}_{c}" for c in _CARRIED)
    return f"""
SELECT chr, variant_id, {', '.join(f'tg_{c}' for c in _CARRIED)}, {', '.join(f'db_{c}' for c in _CARRIED)},
       z_triglyceride, z_diabetes, abs(z_triglyceride) > 1.96 AS significant_triglyceride,
       abs(z_diabetes) > 1.96 AS significant_diabetes
FROM (SELECT *, {_z_sql('tg')} AS z_triglyceride, {_z_sql('db')} AS z_diabetes
      FROM (SELECT l.chr, concat_ws(':', l.chr, CAST(l.pos AS VARCHAR), l.ref, l.alt) AS variant_id, {cols}
            FROM ({_clean_sql(lead)}) l JOIN ({_clean_sql(other)}) o
              ON l.chr = o.chr AND l.pos = o.pos AND l.ref = o.ref AND l.alt = o.alt
            WHERE l.neglog10_pval_EUR > 7.301 AND NOT isnan(l.neglog10_pval_EUR)) j) s
"""


DIVERGENCE_VARIANT_SCORES_SQL = _scores_sql("quant_sumstats", "casecontrol_sumstats")


def _by_chr_sql(scores: str) -> str:
    return f"""
SELECT chr, avg(abs(z_triglyceride)) AS mean_abs_z_triglyceride, avg(abs(z_diabetes)) AS mean_abs_z_diabetes,
       avg(tg_neglog10_pval_heterogeneity_hq) AS mean_tg_heterogeneity_hq,
       avg(db_neglog10_pval_heterogeneity_hq) AS mean_db_heterogeneity_hq, count(*) AS num_variants
FROM ({scores}) s GROUP BY chr
"""


DIVERGENCE_BY_CHROMOSOME_SQL = _by_chr_sql(DIVERGENCE_VARIANT_SCORES_SQL)
DIVERGENCE_LEAD_DIABETES_SQL = _by_chr_sql(_scores_sql("casecontrol_sumstats", "quant_sumstats"))

DIVERGENCE_STAGE_COUNTS_SQL = f"""
SELECT 'triglyceride_clean' AS stage, count(*) AS n_rows FROM ({_clean_sql('quant_sumstats')}) a
UNION ALL SELECT 'diabetes_clean', count(*) FROM ({_clean_sql('casecontrol_sumstats')}) b
UNION ALL SELECT 'triglyceride_significant', count(*) FROM ({_clean_sql('quant_sumstats')}) c WHERE {_SIG}
UNION ALL SELECT 'joined', count(*) FROM ({DIVERGENCE_VARIANT_SCORES_SQL}) d
"""

DIVERGENT_VARIANTS_SQL = f"""
SELECT chr, variant_id, z_triglyceride, z_diabetes,
       CASE WHEN coalesce(significant_triglyceride, false) AND coalesce(significant_diabetes, false) THEN 'both'
            WHEN coalesce(significant_triglyceride, false) THEN 'triglyceride' ELSE 'diabetes' END AS divergent_in
FROM ({DIVERGENCE_VARIANT_SCORES_SQL}) s
WHERE coalesce(significant_triglyceride, false) OR coalesce(significant_diabetes, false)
"""


def _pairs_sql(trait: str, table: str, pops) -> str:
    parts = []
    for i, a in enumerate(pops):
        for b in pops[i + 1:]:
            parts.append(
                f"SELECT '{trait}' AS trait, '{a}' AS pop_a, '{b}' AS pop_b, chr, "
                f"CASE WHEN sqrt(se_{a}*se_{a} + se_{b}*se_{b}) <> 0 THEN "
                f"(beta_{a} - beta_{b}) / sqrt(se_{a}*se_{a} + se_{b}*se_{b}) END AS z FROM {table} "
                f"WHERE chr IS NOT NULL AND {_SIG} AND beta_{a} IS NOT NULL AND se_{a} IS NOT NULL "
                f"AND beta_{b} IS NOT NULL AND se_{b} IS NOT NULL AND low_confidence_{a} = false "
                f"AND low_confidence_{b} = false")
    return " UNION ALL ".join(parts)


DIVERGENCE_ALL_POPULATION_PAIRS_SQL = f"""
SELECT trait, pop_a, pop_b, chr, avg(abs(z)) AS mean_abs_z, count(*) AS num_variants
FROM ({_pairs_sql('triglyceride', 'quant_sumstats', ('AFR', 'AMR', 'CSA', 'EAS', 'EUR', 'MID'))}
      UNION ALL {_pairs_sql('diabetes', 'casecontrol_sumstats', ('AFR', 'CSA', 'EAS', 'EUR', 'MID'))}) p
GROUP BY ALL
"""

_SIG_CLEAN_SQL = (f"SELECT 'triglyceride' AS trait, * FROM ({_clean_sql('quant_sumstats')}) a WHERE {_SIG} "
                  f"UNION ALL BY NAME SELECT 'diabetes' AS trait, * FROM ({_clean_sql('casecontrol_sumstats')}) b "
                  f"WHERE {_SIG}")

EFFECT_DIRECTION_CONCORDANCE_SQL = f"""
SELECT trait, chr, count(*) AS n_variants,
       count(*) FILTER (WHERE (beta_CSA > 0 AND beta_EUR > 0) OR (beta_CSA < 0 AND beta_EUR < 0)) AS n_same_sign,
       count(*) FILTER (WHERE (beta_CSA > 0 AND beta_EUR > 0) OR (beta_CSA < 0 AND beta_EUR < 0)) / count(*)
         AS share_same_sign
FROM ({_SIG_CLEAN_SQL}) s WHERE chr IS NOT NULL GROUP BY ALL
"""

BETA_CORRELATION_BY_CHR_SQL = f"""
SELECT trait, chr, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(beta_CSA) * stddev_pop(beta_EUR) <> 0
            THEN covar_pop(beta_CSA, beta_EUR) / (stddev_pop(beta_CSA) * stddev_pop(beta_EUR)) END AS pearson_r
FROM ({_SIG_CLEAN_SQL}) s WHERE chr IS NOT NULL GROUP BY ALL
"""

EFFECT_TRANSFER_FIT_SQL = f"""
WITH r AS (SELECT trait, beta_EUR AS x, beta_CSA AS y, 1.0 / (se_CSA * se_CSA) AS w
           FROM ({_SIG_CLEAN_SQL}) s WHERE se_CSA > 0),
m AS (SELECT trait, count(*) AS n, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my,
             min(x) AS minx, max(x) AS maxx FROM r GROUP BY trait),
c AS (SELECT trait, sum(w * (x - mx) * (y - my)) AS sxy, sum(w * (x - mx) * (x - mx)) AS sxx
      FROM r JOIN m USING (trait) GROUP BY trait)
SELECT trait, n,
       CASE WHEN n >= 2 AND minx <> maxx AND sxx <> 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND minx <> maxx AND sxx <> 0 THEN my - sxy / sxx * mx END AS intercept
FROM m JOIN c USING (trait)
"""

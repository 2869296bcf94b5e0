"""Variant-level quality and content summaries of the trait tables.

Counting jobs aggregate per chromosome (and population) in one scan; where a
result has one row per population the aggregate is computed wide (one
column per population) and unpivoted afterwards, so each table is read
once and the shuffle carries one partial row per chromosome and task.
Distinct-key jobs aggregate to keys first, so repeated rows never cross the
network more than once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_scored, is_significant, variant_id
from gwasframe.operators.joins import broadcast_if_small
from gwasframe.operators.reshape import melt_populations, union_all
from gwasframe.plans.profile import per_trait, q, unpivot_row
from gwasframe.schema import (
    KEY_COLUMNS,
    TRAIT_PHENOCODE,
    TRAITS,
    frequency_column,
    layout_schema,
    populations_of,
)
from gwasframe.session import new_shared_folder
from gwasframe.sources.results import write_columnar
from gwasframe.sources.tables import read_sumstats, read_table, read_trait


def _kind(trait: str) -> str:
    return TRAITS[trait][1]


def trait_overlap(quant: DataFrame, case_control: DataFrame) -> DataFrame:
    """Per chromosome: distinct variants in both tables or in only one of them.

    Each side is reduced to distinct keys tagged with a bit (1 or 2); one
    aggregate per key ORs the bits, and a second counts per chromosome.
    """
    keys = union_all([
        quant.where(F.col("chr").isNotNull()).select(*KEY_COLUMNS, F.lit(1).alias("_side")),
        case_control.where(F.col("chr").isNotNull()).select(*KEY_COLUMNS, F.lit(2).alias("_side")),
    ])
    per_key = keys.groupBy(*KEY_COLUMNS).agg(F.bit_or("_side").alias("_sides"))
    return per_key.groupBy("chr").agg(
        F.count_if(F.col("_sides") == 3).alias("n_both"),
        F.count_if(F.col("_sides") == 1).alias("n_quant_only"),
        F.count_if(F.col("_sides") == 2).alias("n_casecontrol_only"))


def trait_variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants per chromosome shared by both traits or unique to one."""
    return trait_overlap(read_trait(spark, data_dir, "triglyceride"), read_trait(spark, data_dir, "diabetes"))


def significant_counts(df: DataFrame) -> DataFrame:
    """Per population and chromosome: tested rows and confident significant rows."""
    pops = populations_of(df.columns)
    aggs = []
    for p in pops:
        x = q(f"neglog10_pval_{p}")
        aggs += [F.expr(f"count_if({x} IS NOT NULL AND NOT isnan({x})) AS _t_{p}"),
                 F.expr(f"count_if({x} > 7.301 AND NOT isnan({x}) AND {q('low_confidence_' + p)} = false) AS _s_{p}")]
    wide = df.where(F.col("chr").isNotNull()).groupBy("chr").agg(*aggs)
    items = [(p, (f"_t_{p}", f"_s_{p}")) for p in pops]
    long = unpivot_row(wide, ["chr"], items, ["population", "n_tested", "n_significant"])
    return long.where(F.col("n_tested") > 0).select("population", "chr", "n_tested", "n_significant")


def significant_counts_by_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tested and genome-wide significant rows per trait, population and chromosome."""
    return per_trait(spark, data_dir, lambda df, t: significant_counts(df))


def _eur_hits(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("chr").isNotNull() & is_confident("low_confidence_EUR")
                    & is_significant("neglog10_pval_EUR"))
    return rows.groupBy(*KEY_COLUMNS).agg(F.max("neglog10_pval_EUR").alias("score"))


def shared_hits(quant: DataFrame, case_control: DataFrame) -> DataFrame:
    """Variants significant in EUR for both traits, with each trait's best score."""
    tg = _eur_hits(quant).withColumnRenamed("score", "tg_neglog10_pval_EUR")
    db = _eur_hits(case_control).withColumnRenamed("score", "db_neglog10_pval_EUR")
    joined = tg.join(db, list(KEY_COLUMNS))
    return joined.select("chr", "pos", variant_id().alias("variant_id"), "tg_neglog10_pval_EUR",
                         "db_neglog10_pval_EUR")


def cross_trait_shared_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants genome-wide significant in EUR for both traits at once."""
    return shared_hits(read_trait(spark, data_dir, "triglyceride"), read_trait(spark, data_dir, "diabetes"))


def heterogeneity_counts(df: DataFrame) -> DataFrame:
    """Per chromosome: tested rows and rows with significant heterogeneity."""
    x = "neglog10_pval_heterogeneity_hq"
    out = df.where(F.col("chr").isNotNull()).groupBy("chr").agg(
        F.count_if(is_scored(x)).alias("n_tested"), F.count_if(is_significant(x)).alias("n_heterogeneous"))
    return out.withColumn("share", F.when(F.col("n_tested") > 0, F.col("n_heterogeneous") / F.col("n_tested")))


def heterogeneity_significant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many variants show significant heterogeneity, per trait and chromosome."""
    return per_trait(spark, data_dir, lambda df, t: heterogeneity_counts(df))


def variant_kind():
    """'snv', 'insertion', 'deletion' or 'other' from the allele lengths."""
    lr, la = F.char_length("ref"), F.char_length("alt")
    return (F.when((lr == 1) & (la == 1), "snv").when((lr == 1) & (la > 1), "insertion")
            .when((la == 1) & (lr > 1), "deletion").otherwise("other"))


def variant_types(df: DataFrame) -> DataFrame:
    return df.groupBy("chr", variant_kind().alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def variant_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-base substitutions, insertions, deletions and others per trait and chromosome."""
    return per_trait(spark, data_dir, lambda df, t: variant_types(df))


def missing_beta(df: DataFrame) -> DataFrame:
    pops = populations_of(df.columns)
    wide = df.groupBy("chr").agg(F.count(F.lit(1)).alias("n_rows"),
                                 *[F.expr(f"count_if({q('beta_' + p)} IS NULL) AS _m_{p}") for p in pops])
    items = [(p, (f"_m_{p}",)) for p in pops]
    return unpivot_row(wide, ["chr", "n_rows"], items, ["population", "n_missing_beta"]).select(
        "population", "chr", "n_rows", "n_missing_beta")


def missing_counts_by_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking an effect size, per trait, population and chromosome."""
    return per_trait(spark, data_dir, lambda df, t: missing_beta(df))


def coverage_overlap(df: DataFrame) -> DataFrame:
    """Rows with effects for both CSA and EUR, only one, or neither (all four reported)."""
    csa = "(beta_CSA IS NOT NULL AND se_CSA IS NOT NULL)"
    eur = "(beta_EUR IS NOT NULL AND se_EUR IS NOT NULL)"
    wide = df.selectExpr(f"count_if({csa} AND {eur}) AS both", f"count_if({csa} AND NOT {eur}) AS csa_only",
                         f"count_if(NOT {csa} AND {eur}) AS eur_only", f"count_if(NOT {csa} AND NOT {eur}) AS neither")
    items = [(c, (c,)) for c in ("both", "csa_only", "eur_only", "neither")]
    return unpivot_row(wide, [], items, ["coverage", "n"])


def population_coverage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per trait by which of CSA and EUR have effect sizes."""
    return per_trait(spark, data_dir, lambda df, t: coverage_overlap(df))


def _null_safe_key_match(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in KEY_COLUMNS]


def repeated_keys(df: DataFrame) -> DataFrame:
    """Variant keys (NULL chr included) on more than one row, with their row count.

    Only the four key columns are shuffled, after map-side counting.
    """
    return df.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Variant keys on more than one row, and how many distinct full rows they have.

    Full rows are compared only for repeated keys: those rows are picked by
    a semi join (the key list is broadcast when its measured size is under
    the limit, so the table is not shuffled for it), grouped on every column (two NULLs or two NaN are equal there),
    and counted per key.  Both aggregates combine on the map side, so a key
    repeated on a third of all rows still sends one partial row per task.
    """
    keys = broadcast_if_small(repeated_keys(df))
    rows = df.join(keys, _null_safe_key_match(df, keys), "left_semi")
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*KEY_COLUMNS).agg(F.sum("_copies").alias("n_rows"),
                                                F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_key.withColumn("conflicting", F.col("n_distinct_rows") > 1)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct full row.

    Rows whose variant key occurs once are unique already and pass through
    without a shuffle of their columns; only rows of repeated keys are
    de-duplicated.
    """
    keys = broadcast_if_small(repeated_keys(df).select(*KEY_COLUMNS))
    single = df.join(keys, _null_safe_key_match(df, keys), "left_anti")
    repeated = df.join(keys, _null_safe_key_match(df, keys), "left_semi").dropDuplicates()
    return single.unionByName(repeated)


def variant_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant keys that occur more than once per trait table, and whether their rows agree."""
    return per_trait(spark, data_dir, lambda df, t: duplicate_keys(df))


def deduplicate_quant_sumstats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The quantitative table without exact repeated rows.

    Rows of one variant that disagree all stay.  With ``output_dir`` the
    result is written as Parquet and the written copy is returned.
    """
    out = drop_exact_repeats(read_trait(spark, data_dir, "triglyceride"))
    if output_dir:
        path = f"{output_dir}/quant_sumstats_dedup"
        write_columnar(out, path)
        return spark.read.parquet(path)
    return out


def multi_allelic(df: DataFrame) -> DataFrame:
    """Per chromosome: sites (chr, pos, ref) and those with two or more distinct alt."""
    per_site = (df.where(F.col("chr").isNotNull()).select("chr", "pos", "ref", "alt").distinct()
                  .groupBy("chr", "pos", "ref").agg(F.count(F.lit(1)).alias("_n_alt")))
    return per_site.groupBy("chr").agg(F.count(F.lit(1)).alias("n_sites"),
                                       F.count_if(F.col("_n_alt") >= 2).alias("n_multi_allelic"))


def multi_allelic_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions carrying more than one alternate allele, per trait and chromosome."""
    return per_trait(spark, data_dir, lambda df, t: multi_allelic(df))


def approx_distinct(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct variant keys."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.approx_count_distinct(F.struct(*KEY_COLUMNS), rsd).alias("approx_distinct"))


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct variants per trait table (one pass, fixed memory)."""
    return per_trait(spark, data_dir, lambda df, t: approx_distinct(df))


def frequency_difference(df: DataFrame, trait: str) -> DataFrame:
    """Per chromosome: mean |CSA - EUR| allele frequency (controls for case/control)."""
    template = "af_{p}" if _kind(trait) == "quantitative" else "af_controls_{p}"
    a, b = F.col(template.format(p="CSA")), F.col(template.format(p="EUR"))
    rows = df.where(F.col("chr").isNotNull() & a.isNotNull() & b.isNotNull())
    return rows.groupBy("chr").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(a - b)).alias("mean_abs_diff"))


def allele_frequency_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute CSA-EUR allele frequency difference per trait and chromosome."""
    return per_trait(spark, data_dir, frequency_difference)


MAF_CLASSES = (("ultra_rare", 0.001), ("rare", 0.01), ("low", 0.05), ("common", None))


def frequency_spectrum(df: DataFrame, trait: str) -> DataFrame:
    """Counts of rows by minor allele frequency class for each population."""
    pops = populations_of(df.columns)
    aggs, items = [], []
    for p in pops:
        af = q(frequency_column(_kind(trait), p))
        maf = f"least({af}, 1.0 - {af})"
        lower = None
        for name, upper in MAF_CLASSES:
            cond = [f"{af} IS NOT NULL"]
            if lower is not None:
                cond.append(f"{maf} >= {lower}")
            if upper is not None:
                cond.append(f"{maf} < {upper}")
            aggs.append(f"count_if({' AND '.join(cond)}) AS _{p}_{name}")
            items.append(((p, name), (f"_{p}_{name}",)))
            lower = upper
    wide = df.selectExpr(*aggs)
    return unpivot_row(wide, [], items, ["population", "maf_class", "n"]).where(F.col("n") > 0)


def allele_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants by minor allele frequency class per trait and population."""
    return per_trait(spark, data_dir, frequency_spectrum)


def confidence_rates(df: DataFrame) -> DataFrame:
    pops = populations_of(df.columns)
    aggs = []
    for p in pops:
        f = q(f"low_confidence_{p}")
        aggs += [f"count_if({f}) AS _t_{p}", f"count_if(NOT {f}) AS _f_{p}", f"count_if({f} IS NULL) AS _n_{p}"]
    wide = df.selectExpr(*aggs)
    items = [(p, (f"_t_{p}", f"_f_{p}", f"_n_{p}")) for p in pops]
    long = unpivot_row(wide, [], items, ["population", "n_true", "n_false", "n_null"])
    total = F.col("n_true") + F.col("n_false")
    return long.withColumn("share_true", F.when(total > 0, F.col("n_true") / total))


def low_confidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, unflagged and unflaggable estimates per trait and population."""
    return per_trait(spark, data_dir, lambda df, t: confidence_rates(df))


def single_ancestry(df: DataFrame, trait: str, phenotypes: DataFrame) -> DataFrame:
    """One row per variant and population with an estimate, in the form single-ancestry tools read."""
    pops = populations_of(df.columns)
    measures = {"effect_af": frequency_column(TRAITS[trait][1], "{pop}"), "beta": "beta_{pop}", "se": "se_{pop}",
                "neglog10_pval": "neglog10_pval_{pop}", "low_confidence": "low_confidence_{pop}"}
    long = melt_populations(df, pops, measures, keep=KEY_COLUMNS).where("beta IS NOT NULL AND se IS NOT NULL")
    sizes = melt_populations(phenotypes.where(F.col("phenocode") == TRAIT_PHENOCODE[trait]), pops,
                             {"cases": "n_cases_{pop}", "controls": "n_controls_{pop}"})
    n = (F.col("cases") + F.coalesce("controls", F.lit(0))).cast("long")
    return long.join(F.broadcast(sizes.select("population", n.alias("n_samples"))), "population", "left").select(
        F.lit(trait).alias("trait"), "population", "chr", "pos", F.col("alt").alias("effect_allele"),
        F.col("ref").alias("other_allele"), *measures, "n_samples")


def population_sumstats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary statistics as one table per trait and population, with sample sizes.

    The tables are written to folders by trait and population under
    ``output_dir``, by default a new folder beside the checkpoints, and read
    back from there.
    """
    phenotypes = read_table(spark, data_dir, "phenotypes")
    rows = union_all(single_ancestry(read_trait(spark, data_dir, t), t, phenotypes) for t in TRAITS)
    path = f"{output_dir or new_shared_folder(spark)}/population_sumstats"
    write_columnar(rows, path, partition_by=["trait", "population"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_snapshot(df: DataFrame, trait: str, output_dir: str) -> str:
    """Write one typed trait table as Parquet split by chromosome; returns its folder.

    Rows are gathered by chromosome first so each task writes few files; a
    chromosome larger than the advisory partition size is split over several
    tasks.
    """
    path = f"{output_dir}/snapshot/{TRAITS[trait][0]}"
    write_columnar(df.withColumn("trait", F.lit(trait)).hint("rebalance", "chr"), path, partition_by=["chr"])
    return path


def read_snapshot(spark: SparkSession, path: str, trait: str) -> DataFrame:
    """A written snapshot, read with the declared schema (chromosome labels stay text)."""
    return spark.read.schema(layout_schema(TRAITS[trait][1]).add("trait", "string")).parquet(path)


def snapshot_from_text(spark: SparkSession, paths: dict[str, str], output_dir: str) -> DataFrame:
    """Convert delivered text trait files to the chromosome-split Parquet snapshot.

    ``paths`` maps each trait to its text files (file, folder or glob); every
    file's header is checked against the trait's layout before any row is
    read.  Returns the row census of what was written.
    """
    parts = []
    for trait, path in paths.items():
        written = write_snapshot(read_sumstats(spark, path, TRAITS[trait][1]), trait, output_dir)
        parts.append(read_snapshot(spark, written, trait).groupBy("trait", "chr").agg(
            F.count(F.lit(1)).alias("n_rows")))
    return union_all(parts)


def trait_sumstats_snapshot(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both typed trait tables as Parquet split by chromosome, with a row census.

    Later jobs scan the columnar copy once (with column pruning and
    chromosome partition pruning) instead of parsing text.  They go to
    ``output_dir``, by default a new folder on shared storage, and the
    returned census (trait, chr, n_rows) is computed from the written files.
    """
    folder = output_dir or new_shared_folder(spark)
    parts = []
    for trait in TRAITS:
        written = write_snapshot(read_trait(spark, data_dir, trait), trait, folder)
        parts.append(read_snapshot(spark, written, trait))
    return union_all(p.groupBy("trait", "chr").agg(F.count(F.lit(1)).alias("n_rows")) for p in parts)


# Reference SQL (DuckDB dialect) for the jobs above.

_TABLES = (("triglyceride", "quant_sumstats", ("AFR", "AMR", "CSA", "EAS", "EUR", "MID"), "af_{p}", "af_{p}"),
           ("diabetes", "casecontrol_sumstats", ("AFR", "CSA", "EAS", "EUR", "MID"), "af_cases_{p}",
            "af_controls_{p}"))

TRAIT_VARIANT_OVERLAP_SQL = """
WITH k AS (SELECT chr, pos, ref, alt, bit_or(side) AS sides FROM (
  SELECT DISTINCT chr, pos, ref, alt, 1 AS side FROM quant_sumstats WHERE chr IS NOT NULL
  UNION ALL SELECT DISTINCT chr, pos, ref, alt, 2 FROM casecontrol_sumstats WHERE chr IS NOT NULL) u
  GROUP BY chr, pos, ref, alt)
SELECT chr, count(*) FILTER (WHERE sides = 3) AS n_both, count(*) FILTER (WHERE sides = 1) AS n_quant_only,
       count(*) FILTER (WHERE sides = 2) AS n_casecontrol_only
FROM k GROUP BY chr
"""

SIGNIFICANT_COUNTS_BY_CHR_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, chr, "
    f"count(*) FILTER (WHERE neglog10_pval_{p} IS NOT NULL AND NOT isnan(neglog10_pval_{p})) AS n_tested, "
    f"count(*) FILTER (WHERE neglog10_pval_{p} > 7.301 AND NOT isnan(neglog10_pval_{p}) "
    f"AND low_confidence_{p} = false) AS n_significant FROM {tbl} WHERE chr IS NOT NULL GROUP BY chr"
    for t, tbl, pops, _, _ in _TABLES for p in pops) + ") s WHERE n_tested > 0"

CROSS_TRAIT_SHARED_HITS_SQL = """
WITH tg AS (SELECT chr, pos, ref, alt, max(neglog10_pval_EUR) AS s FROM quant_sumstats
            WHERE chr IS NOT NULL AND low_confidence_EUR = false AND neglog10_pval_EUR > 7.301
              AND NOT isnan(neglog10_pval_EUR) GROUP BY ALL),
     db AS (SELECT chr, pos, ref, alt, max(neglog10_pval_EUR) AS s FROM casecontrol_sumstats
            WHERE chr IS NOT NULL AND low_confidence_EUR = false AND neglog10_pval_EUR > 7.301
              AND NOT isnan(neglog10_pval_EUR) GROUP BY ALL)
SELECT tg.chr, tg.pos, concat_ws(':', tg.chr, CAST(tg.pos AS VARCHAR), tg.ref, tg.alt) AS variant_id,
       tg.s AS tg_neglog10_pval_EUR, db.s AS db_neglog10_pval_EUR
FROM tg JOIN db ON tg.chr = db.chr AND tg.pos = db.pos AND tg.ref = db.ref AND tg.alt = db.alt
"""

HETEROGENEITY_SIGNIFICANT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, count(*) FILTER (WHERE h IS NOT NULL AND NOT isnan(h)) AS n_tested, "
    f"count(*) FILTER (WHERE h > 7.301 AND NOT isnan(h)) AS n_heterogeneous, "
    f"CASE WHEN count(*) FILTER (WHERE h IS NOT NULL AND NOT isnan(h)) > 0 THEN "
    f"count(*) FILTER (WHERE h > 7.301 AND NOT isnan(h)) / count(*) FILTER (WHERE h IS NOT NULL AND NOT isnan(h)) "
    f"END AS share FROM (SELECT chr, neglog10_pval_heterogeneity_hq AS h FROM {tbl}) x WHERE chr IS NOT NULL "
    f"GROUP BY chr" for t, tbl, _, _, _ in _TABLES)

VARIANT_TYPE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, CASE WHEN length(ref) = 1 AND length(alt) = 1 THEN 'snv' "
    f"WHEN length(ref) = 1 AND length(alt) > 1 THEN 'insertion' WHEN length(alt) = 1 AND length(ref) > 1 "
    f"THEN 'deletion' ELSE 'other' END AS kind, count(*) AS n FROM {tbl} GROUP BY ALL"
    for t, tbl, _, _, _ in _TABLES)

MISSING_COUNTS_BY_CHR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, chr, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE beta_{p} IS NULL) AS n_missing_beta FROM {tbl} GROUP BY chr"
    for t, tbl, pops, _, _ in _TABLES for p in pops)

POPULATION_COVERAGE_OVERLAP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, c.coverage, count(x.coverage) AS n FROM "
    f"(VALUES ('both'), ('csa_only'), ('eur_only'), ('neither')) c(coverage) LEFT JOIN "
    f"(SELECT CASE WHEN csa AND eur THEN 'both' WHEN csa THEN 'csa_only' WHEN eur THEN 'eur_only' "
    f"ELSE 'neither' END AS coverage FROM (SELECT beta_CSA IS NOT NULL AND se_CSA IS NOT NULL AS csa, "
    f"beta_EUR IS NOT NULL AND se_EUR IS NOT NULL AS eur FROM {tbl}) y) x USING (coverage) GROUP BY c.coverage"
    for t, tbl, _, _, _ in _TABLES)

VARIANT_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, pos, ref, alt, count(*) AS n_rows, count(DISTINCT r) AS n_distinct_rows, "
    f"count(DISTINCT r) > 1 AS conflicting FROM (SELECT chr, pos, ref, alt, {tbl} AS r FROM {tbl}) x "
    f"GROUP BY chr, pos, ref, alt HAVING count(*) > 1" for t, tbl, _, _, _ in _TABLES)

DEDUPLICATE_QUANT_SUMSTATS_SQL = "SELECT DISTINCT * FROM quant_sumstats"

MULTI_ALLELIC_SITES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, count(*) AS n_sites, count(*) FILTER (WHERE n_alt >= 2) AS n_multi_allelic "
    f"FROM (SELECT chr, pos, ref, count(DISTINCT alt) AS n_alt FROM {tbl} WHERE chr IS NOT NULL "
    f"GROUP BY chr, pos, ref) s GROUP BY chr" for t, tbl, _, _, _ in _TABLES)

ALLELE_FREQUENCY_DIFFERENCE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, count(*) AS n, avg(abs({d.format(p='CSA')} - {d.format(p='EUR')})) AS mean_abs_diff "
    f"FROM {tbl} WHERE chr IS NOT NULL AND {d.format(p='CSA')} IS NOT NULL AND {d.format(p='EUR')} IS NOT NULL "
    f"GROUP BY chr" for t, tbl, _, _, d in _TABLES)

ALLELE_FREQUENCY_SPECTRUM_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, CASE WHEN maf < 0.001 THEN 'ultra_rare' WHEN maf < 0.01 THEN 'rare' "
    f"WHEN maf < 0.05 THEN 'low' ELSE 'common' END AS maf_class, count(*) AS n "
    f"FROM (SELECT least({f.format(p=p)}, 1 - {f.format(p=p)}) AS maf FROM {tbl} WHERE {f.format(p=p)} IS NOT NULL) s "
    f"GROUP BY ALL" for t, tbl, pops, f, _ in _TABLES for p in pops)

LOW_CONFIDENCE_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, count(*) FILTER (WHERE low_confidence_{p}) AS n_true, "
    f"count(*) FILTER (WHERE NOT low_confidence_{p}) AS n_false, count(*) FILTER (WHERE low_confidence_{p} IS NULL) "
    f"AS n_null, CASE WHEN count(low_confidence_{p}) > 0 THEN count(*) FILTER (WHERE low_confidence_{p}) "
    f"/ count(low_confidence_{p}) END AS share_true FROM {tbl}" for t, tbl, pops, _, _ in _TABLES for p in pops)

TRAIT_SUMSTATS_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, count(*) AS n_rows FROM {tbl} GROUP BY chr" for t, tbl, _, _, _ in _TABLES)

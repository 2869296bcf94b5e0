"""Association jobs: extracts, top hits, Q-Q and Manhattan tables.

All of them start from the *confident extract*: for each trait, the rows
whose CSA and EUR low-confidence flags are both false, with the variant id
and the EUR and CSA association statistics.  The extract is narrow (a filter
and a projection in the scan stage); the jobs below add one aggregation or
window on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import chr_index, is_scored, neglog_to_p, p_to_neglog, variant_id
from gwasframe.operators.filters import drop_missing_chr, drop_zero_pvalues, filter_confident
from gwasframe.operators.filters import floor_zero_pvalues as floor_zero_op
from gwasframe.operators.layout import chromosome_axis, manhattan_points
from gwasframe.operators.ranking import rank_within_groups, top_k_per_group, uniform_expected
from gwasframe.operators.reshape import melt_populations, union_all
from gwasframe.schema import TRAITS, populations_of
from gwasframe.session import ensure_checkpoint_dir, new_shared_folder
from gwasframe.sources.results import read_result, write_report, write_result
from gwasframe.sources.tables import read_trait

# Populations reported by the association jobs, in column order.
EXTRACT_POPS = ("EUR", "CSA")


def association_extract(df: DataFrame, pops=EXTRACT_POPS, scale: str = "neglog",
                        confident_pops=("CSA", "EUR")) -> DataFrame:
    """Confident rows with ``chr``, ``pos``, ``variant_id`` and one statistic per population.

    ``scale="neglog"`` copies ``neglog10_pval_{pop}``; ``scale="p"`` gives
    ``pval_{pop} = 10^-x``, which is 0 where x is above about 323.6.
    No other filter: missing statistics and chromosomes stay.
    """
    kept = filter_confident(df, confident_pops)
    if scale == "neglog":
        stats = [F.col(f"neglog10_pval_{p}") for p in pops]
    elif scale == "p":
        stats = [neglog_to_p(f"neglog10_pval_{p}").alias(f"pval_{p}") for p in pops]
    else:
        raise ValueError("scale is 'neglog' or 'p'")
    return kept.select("chr", "pos", variant_id().alias("variant_id"), *stats)


def trait_extracts(spark: SparkSession, data_dir: str, scale: str = "neglog") -> dict[str, DataFrame]:
    return {t: association_extract(read_trait(spark, data_dir, t), scale=scale) for t in TRAITS}


def _with_trait(parts: dict[str, DataFrame]) -> DataFrame:
    return union_all(df.select(F.lit(t).alias("trait"), *df.columns) for t, df in parts.items())


def _extract_job(spark, data_dir, output_dir, scale) -> DataFrame:
    parts = trait_extracts(spark, data_dir, scale)
    if output_dir:
        for trait, df in parts.items():
            write_result(df, f"{output_dir}/extract_{scale}_{trait}")
    return _with_trait(parts)


def association_extract_neglog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Confident variants of both traits with id and -log10 p for EUR and CSA.

    With ``output_dir``, each trait's extract is written as headered CSV.
    """
    return _extract_job(spark, data_dir, output_dir, "neglog")


def association_extract_pval(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The confident extract with raw p-values ``pval_EUR``, ``pval_CSA``."""
    return _extract_job(spark, data_dir, output_dir, "p")


def population_scores(extract: DataFrame, scale: str = "neglog", pops=EXTRACT_POPS) -> DataFrame:
    """Long form of an extract: one row per row and population, with ``score``."""
    template = "neglog10_pval_{pop}" if scale == "neglog" else "pval_{pop}"
    keep = [c for c in ("trait", "chr", "pos", "variant_id") if c in extract.columns]
    return melt_populations(extract, pops, {"score": template}, keep=keep)


def top_hits_per_chr(scores: DataFrame, k: int = 5, scale: str = "neglog") -> DataFrame:
    """The ``k`` strongest rows per trait, population and chromosome.

    On the -log10 scale the largest scores win; on the p scale the smallest
    positive p-values (zeros, which are underflow, are dropped).  Ties go to
    the lower position, then the lower variant id.
    """
    rows = scores.where(F.col("chr").isNotNull() & is_scored("score"))
    if scale == "neglog":
        first = F.col("score").desc()
    else:
        rows = rows.where(F.col("score") != F.lit(0.0))
        first = F.col("score").asc()
    ranked = top_k_per_group(rows, ["trait", "population", "chr"],
                             [first, F.col("pos").asc(), F.col("variant_id").asc()], k)
    return ranked.withColumn("chr_index", chr_index())


def top_hits(scores: DataFrame, k: int = 5, scale: str = "neglog") -> DataFrame:
    """The ``k`` strongest rows of the whole genome per trait and population.

    On the p scale zeros stay and come first.  Ties go to genome order.
    """
    rows = scores.where(is_scored("score")).withColumn("chr_index", chr_index())
    first = F.col("score").desc() if scale == "neglog" else F.col("score").asc()
    return top_k_per_group(rows, ["trait", "population"],
                           [first, F.col("chr_index").asc_nulls_last(), F.col("pos").asc(),
                            F.col("variant_id").asc()], k)


_TOP_CHR_COLUMNS = ["trait", "population", "chr", "chr_index", "rank", "pos", "variant_id"]


def _write_hits(df: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir:
        write_report(df, f"{output_dir}/{name}", ["chr_index", "chr", "rank"],
                     partition_by=["trait", "population"])


def top_hits_per_chr_neglog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five strongest associations per chromosome, trait and population (-log10 scale)."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog")))
    out = top_hits_per_chr(scores, 5, "neglog").select(
        *_TOP_CHR_COLUMNS, F.col("score").alias("neglog10_pval"))
    _write_hits(out, output_dir, "top_hits_neglog")
    return out


def top_hits_per_chr_pval(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five smallest positive p-values per chromosome, trait and population."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "p")), scale="p")
    out = top_hits_per_chr(scores, 5, "p").select(*_TOP_CHR_COLUMNS, F.col("score").alias("pval"))
    _write_hits(out, output_dir, "top_hits_pval")
    return out


def top_hits_global_neglog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five strongest associations of the whole genome per trait and population."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog")))
    return top_hits(scores, 5, "neglog").select(
        "trait", "population", "rank", "chr", "chr_index", "pos", "variant_id",
        F.col("score").alias("neglog10_pval"))


def top_hits_global_pval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten smallest p-values of the whole genome per trait and population."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "p")), scale="p")
    return top_hits(scores, 10, "p").select(
        "trait", "population", "rank", "chr", "chr_index", "pos", "variant_id",
        F.col("score").alias("pval"))


def qq_points(scores: DataFrame, scale: str = "neglog") -> DataFrame:
    """Observed -log10 p in descending order beside its expected value.

    On the p scale only 0 < p < 1 is kept and observed = -log10(p).
    Ranks are exact and computed without a single-task window.
    """
    if scale == "neglog":
        obs = scores.where(is_scored("score")).select("trait", "population", F.col("score").alias("observed"))
    else:
        kept = scores.where(is_scored("score") & (F.col("score") > 0) & (F.col("score") < 1))
        obs = kept.select("trait", "population", p_to_neglog("score").alias("observed"))
    ranked = rank_within_groups(obs, ["trait", "population"], "observed", descending=True)
    return ranked.select("trait", "population", "rank",
                         uniform_expected(F.col("rank"), F.col("n")).alias("expected"), "observed")


def qq_points_neglog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-Q points per trait and population from -log10 p-values."""
    return qq_points(population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog"))), "neglog")


def qq_points_pval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-Q points per trait and population from raw p-values in (0, 1)."""
    return qq_points(population_scores(_with_trait(trait_extracts(spark, data_dir, "p")), scale="p"), "p")


def manhattan_input(scores: DataFrame, scale: str = "neglog") -> DataFrame:
    """Rows that can be placed on a Manhattan plot, with ``neglog10_p``."""
    rows = scores.withColumn("chr_index", chr_index()).where(
        F.col("chr_index").isNotNull() & is_scored("score"))
    if scale == "neglog":
        return rows.withColumn("neglog10_p", F.col("score"))
    return rows.where(F.col("score") > 0).withColumn("neglog10_p", p_to_neglog("score"))


_MANHATTAN_COLUMNS = ["trait", "population", "variant_id", "chr", "genome_pos", "neglog10_p",
                      "band", "highlighted"]


def _manhattan_job(spark, data_dir, output_dir, scale) -> DataFrame:
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, scale)), scale=scale)
    hits = top_hits_per_chr(scores, 5, scale)
    points = manhattan_points(manhattan_input(scores, scale), ["trait", "population"], hits)
    out = points.select(*_MANHATTAN_COLUMNS)
    if output_dir:
        write_result(out, f"{output_dir}/manhattan_{scale}")
    return out


def manhattan_points_neglog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every confident scored variant laid along the genome, -log10 scale."""
    return _manhattan_job(spark, data_dir, output_dir, "neglog")


def manhattan_points_pval(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Manhattan rows from raw p-values, underflowed zeros dropped."""
    return _manhattan_job(spark, data_dir, output_dir, "p")


def manhattan_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and label position of every chromosome on the Manhattan axis."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog")))
    axis = chromosome_axis(manhattan_input(scores, "neglog"), ["trait", "population"])
    return axis.select("trait", "population", "chr", "chr_index", "chr_offset", "tick")


def manhattan_binned(spark: SparkSession, data_dir: str, bin_size: int = 1_000_000) -> DataFrame:
    """Per trait, population, chromosome and window: count and strongest variant.

    One partial/final aggregate; ``min_by`` over (-score, pos) picks the lead
    position without a window.
    """
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "neglog")))
    rows = scores.where(F.col("chr").isNotNull() & is_scored("score"))
    rows = rows.withColumn("bin", F.floor(F.col("pos") / F.lit(bin_size)).cast("int"))
    return rows.groupBy("trait", "population", "chr", "bin").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.max("score").alias("max_neglog10"),
        F.min_by("pos", F.struct(-F.col("score"), F.col("pos"))).alias("lead_pos"))


def pvalue_underflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trait and population: zero p-values and the largest finite -log10 p."""
    scores = population_scores(_with_trait(trait_extracts(spark, data_dir, "p")), scale="p")
    p = F.col("score")
    n_zero = F.count_if(p == F.lit(0.0))
    found = scores.groupBy("trait", "population").agg(
        n_zero.alias("n_zero"),
        F.max(F.when(is_scored(p) & (p > 0), p_to_neglog(p))).alias("max_finite_neglog10"))
    # A trait without a confident row still has its rows.
    groups = spark.createDataFrame([(t, pop) for t in TRAITS for pop in EXTRACT_POPS],
                                   "trait string, population string")
    return groups.join(F.broadcast(found), ["trait", "population"], "left").select(
        "trait", "population", F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
        (F.coalesce("n_zero", F.lit(0)) > 0).alias("any_infinite"), "max_finite_neglog10")


def floor_zero_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The p-value extract with zeros replaced by the column's smallest positive p."""
    return floor_zero_op(association_extract_pval(spark, data_dir), EXTRACT_POPS, by=("trait",))


def drop_zero_pvalues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The p-value extract without rows whose EUR p-value is missing or 0."""
    return drop_zero_pvalues(association_extract_pval(spark, data_dir), "EUR")


def drop_missing_chr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The -log10 extract without rows that have no chromosome."""
    return drop_missing_chr(association_extract_neglog(spark, data_dir))


def top_hits_per_chr_all_populations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five strongest associations per chromosome for every population of each trait.

    Here only the population's own low-confidence flag filters rows.
    """
    parts = []
    for trait in TRAITS:
        df = read_trait(spark, data_dir, trait)
        pops = populations_of(df.columns)
        long = melt_populations(
            df.select("chr", "pos", variant_id().alias("variant_id"),
                      *[f"neglog10_pval_{p}" for p in pops], *[f"low_confidence_{p}" for p in pops]),
            pops, {"score": "neglog10_pval_{pop}", "flag": "low_confidence_{pop}"},
            keep=["chr", "pos", "variant_id"])
        parts.append(long.where(F.coalesce(~F.col("flag"), F.lit(False)))
                     .select(F.lit(trait).alias("trait"), "population", "chr", "pos", "variant_id", "score"))
    out = top_hits_per_chr(union_all(parts), k, "neglog")
    return out.select(*_TOP_CHR_COLUMNS, F.col("score").alias("neglog10_pval"))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what each job above returns.  The tests compare the jobs
# with these.

CONFIDENT_EXTRACT_NEGLOG_SQL = """
SELECT 'triglyceride' AS trait, chr, pos, concat_ws(':', chr, CAST(pos AS VARCHAR), ref, alt) AS variant_id,
       neglog10_pval_EUR, neglog10_pval_CSA
FROM quant_sumstats WHERE low_confidence_CSA = false AND low_confidence_EUR = false
UNION ALL
SELECT 'diabetes', chr, pos, concat_ws(':', chr, CAST(pos AS VARCHAR), ref, alt),
       neglog10_pval_EUR, neglog10_pval_CSA
FROM casecontrol_sumstats WHERE low_confidence_CSA = false AND low_confidence_EUR = false
"""

CONFIDENT_EXTRACT_PVAL_SQL = f"""
SELECT trait, chr, pos, variant_id,
       pow(10.0, -neglog10_pval_EUR) AS pval_EUR, pow(10.0, -neglog10_pval_CSA) AS pval_CSA
FROM ({CONFIDENT_EXTRACT_NEGLOG_SQL}) e
"""

_SCORES_NEGLOG_SQL = f"""
SELECT trait, chr, pos, variant_id, 'EUR' AS population, neglog10_pval_EUR AS score FROM ({CONFIDENT_EXTRACT_NEGLOG_SQL}) e
UNION ALL
SELECT trait, chr, pos, variant_id, 'CSA', neglog10_pval_CSA FROM ({CONFIDENT_EXTRACT_NEGLOG_SQL}) e
"""

_SCORES_PVAL_SQL = f"""
SELECT trait, chr, pos, variant_id, 'EUR' AS population, pval_EUR AS score FROM ({CONFIDENT_EXTRACT_PVAL_SQL}) e
UNION ALL
SELECT trait, chr, pos, variant_id, 'CSA', pval_CSA FROM ({CONFIDENT_EXTRACT_PVAL_SQL}) e
"""

_CHR_INDEX_SQL = """CASE WHEN chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
'17','18','19','20','21','22') THEN CAST(chr AS INTEGER) WHEN chr = 'X' THEN 23 END"""

TOP_HITS_PER_CHR_NEGLOG_SQL = f"""
SELECT trait, population, chr, {_CHR_INDEX_SQL} AS chr_index, CAST(rank AS INTEGER) AS rank, pos, variant_id,
       score AS neglog10_pval
FROM (SELECT *, row_number() OVER (PARTITION BY trait, population, chr ORDER BY score DESC, pos, variant_id) AS rank
      FROM ({_SCORES_NEGLOG_SQL}) s WHERE chr IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)) r
WHERE rank <= 5
"""

TOP_HITS_PER_CHR_PVAL_SQL = f"""
SELECT trait, population, chr, {_CHR_INDEX_SQL} AS chr_index, CAST(rank AS INTEGER) AS rank, pos, variant_id,
       score AS pval
FROM (SELECT *, row_number() OVER (PARTITION BY trait, population, chr ORDER BY score, pos, variant_id) AS rank
      FROM ({_SCORES_PVAL_SQL}) s
      WHERE chr IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND score <> 0) r
WHERE rank <= 5
"""

TOP_HITS_GLOBAL_NEGLOG_SQL = f"""
SELECT trait, population, CAST(rank AS INTEGER) AS rank, chr, chr_index, pos, variant_id, score AS neglog10_pval
FROM (SELECT *, row_number() OVER (PARTITION BY trait, population
                                   ORDER BY score DESC, chr_index ASC NULLS LAST, pos, variant_id) AS rank
      FROM (SELECT *, {_CHR_INDEX_SQL} AS chr_index FROM ({_SCORES_NEGLOG_SQL}) s0) s
      WHERE score IS NOT NULL AND NOT isnan(score)) r
WHERE rank <= 5
"""

TOP_HITS_GLOBAL_PVAL_SQL = f"""
SELECT trait, population, CAST(rank AS INTEGER) AS rank, chr, chr_index, pos, variant_id, score AS pval
FROM (SELECT *, row_number() OVER (PARTITION BY trait, population
                                   ORDER BY score, chr_index ASC NULLS LAST, pos, variant_id) AS rank
      FROM (SELECT *, {_CHR_INDEX_SQL} AS chr_index FROM ({_SCORES_PVAL_SQL}) s0) s
      WHERE score IS NOT NULL AND NOT isnan(score)) r
WHERE rank <= 10
"""

_EXPECTED_SQL = """-log10((rank - CASE WHEN n <= 10 THEN 0.375 ELSE 0.5 END)
                   / (n + 1 - 2 * CASE WHEN n <= 10 THEN 0.375 ELSE 0.5 END))"""

QQ_POINTS_NEGLOG_SQL = f"""
SELECT trait, population, rank, {_EXPECTED_SQL} AS expected, observed
FROM (SELECT trait, population, score AS observed,
             row_number() OVER (PARTITION BY trait, population ORDER BY score DESC) AS rank,
             count(*) OVER (PARTITION BY trait, population) AS n
      FROM ({_SCORES_NEGLOG_SQL}) s WHERE score IS NOT NULL AND NOT isnan(score)) r
"""

QQ_POINTS_PVAL_SQL = f"""
SELECT trait, population, rank, {_EXPECTED_SQL} AS expected, observed
FROM (SELECT trait, population, -log10(score) AS observed,
             row_number() OVER (PARTITION BY trait, population ORDER BY -log10(score) DESC) AS rank,
             count(*) OVER (PARTITION BY trait, population) AS n
      FROM ({_SCORES_PVAL_SQL}) s WHERE score > 0 AND score < 1 AND NOT isnan(score)) r
"""

_MANHATTAN_SQL = """
WITH kept AS (
  SELECT *, {chr_index} AS chr_index FROM ({scores}) s
  WHERE {chr_index} IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) {extra}
), per_chr AS (
  SELECT trait, population, chr, chr_index, CAST(min(pos) AS BIGINT) AS min_pos, CAST(max(pos) AS BIGINT) AS max_pos
  FROM kept GROUP BY ALL
), axis AS (
  SELECT *, CAST(coalesce(sum(max_pos) OVER (PARTITION BY trait, population ORDER BY chr_index
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS chr_offset,
         CAST((row_number() OVER (PARTITION BY trait, population ORDER BY chr_index) - 1) % 2 AS INTEGER) AS band
  FROM per_chr
)
"""

MANHATTAN_AXIS_SQL = _MANHATTAN_SQL.format(chr_index=_CHR_INDEX_SQL, scores=_SCORES_NEGLOG_SQL, extra="") + """
SELECT trait, population, chr, chr_index, chr_offset, chr_offset + (min_pos + max_pos) / 2.0 AS tick FROM axis
"""

MANHATTAN_POINTS_NEGLOG_SQL = _MANHATTAN_SQL.format(
    chr_index=_CHR_INDEX_SQL, scores=_SCORES_NEGLOG_SQL, extra="") + f"""
SELECT k.trait, k.population, k.variant_id, k.chr, a.chr_offset + k.pos AS genome_pos, k.score AS neglog10_p,
       a.band, EXISTS (SELECT 1 FROM ({TOP_HITS_PER_CHR_NEGLOG_SQL}) h
                       WHERE h.trait = k.trait AND h.population = k.population
                         AND h.variant_id = k.variant_id) AS highlighted
FROM kept k JOIN axis a USING (trait, population, chr)
"""

MANHATTAN_POINTS_PVAL_SQL = _MANHATTAN_SQL.format(
    chr_index=_CHR_INDEX_SQL, scores=_SCORES_PVAL_SQL, extra="AND score > 0") + f"""
SELECT k.trait, k.population, k.variant_id, k.chr, a.chr_offset + k.pos AS genome_pos, -log10(k.score) AS neglog10_p,
       a.band, EXISTS (SELECT 1 FROM ({TOP_HITS_PER_CHR_PVAL_SQL}) h
                       WHERE h.trait = k.trait AND h.population = k.population
                         AND h.variant_id = k.variant_id) AS highlighted
FROM kept k JOIN axis a USING (trait, population, chr)
"""

MANHATTAN_BINNED_SQL = f"""
SELECT trait, population, chr, CAST(floor(pos / 1000000) AS INTEGER) AS bin, count(*) AS n_variants,
       max(score) AS max_neglog10, arg_min(pos, (-score, pos)) AS lead_pos
FROM ({_SCORES_NEGLOG_SQL}) s
WHERE chr IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY ALL
"""

PVALUE_UNDERFLOW_SQL = f"""
SELECT trait, population, count(*) FILTER (WHERE score = 0) AS n_zero, count(*) FILTER (WHERE score = 0) > 0 AS any_infinite,
       max(-log10(score)) FILTER (WHERE score > 0 AND NOT isnan(score)) AS max_finite_neglog10
FROM ({_SCORES_PVAL_SQL}) s GROUP BY ALL
"""

FLOOR_ZERO_PVALUES_SQL = f"""
WITH e AS ({CONFIDENT_EXTRACT_PVAL_SQL}),
floors AS (SELECT trait, min(pval_EUR) FILTER (WHERE pval_EUR > 0 AND NOT isnan(pval_EUR)) AS f_eur,
                  min(pval_CSA) FILTER (WHERE pval_CSA > 0 AND NOT isnan(pval_CSA)) AS f_csa FROM e GROUP BY trait)
SELECT e.trait, chr, pos, variant_id,
       CASE WHEN pval_EUR = 0 THEN coalesce(f_eur, pval_EUR) ELSE pval_EUR END AS pval_EUR,
       CASE WHEN pval_CSA = 0 THEN coalesce(f_csa, pval_CSA) ELSE pval_CSA END AS pval_CSA
FROM e JOIN floors USING (trait)
"""

DROP_ZERO_PVALUES_SQL = f"""
SELECT * FROM ({CONFIDENT_EXTRACT_PVAL_SQL}) e WHERE pval_EUR IS NOT NULL AND (pval_EUR <> 0 OR isnan(pval_EUR))
"""

DROP_MISSING_CHR_SQL = f"""
SELECT * FROM ({CONFIDENT_EXTRACT_NEGLOG_SQL}) e WHERE chr IS NOT NULL AND chr <> 'NA'
"""

_ALL_POPS_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{trait}' AS trait, '{p}' AS population, chr, pos, "
    f"concat_ws(':', chr, CAST(pos AS VARCHAR), ref, alt) AS variant_id, neglog10_pval_{p} AS score "
    f"FROM {table} WHERE low_confidence_{p} = false"
    for trait, table, pops in (("triglyceride", "quant_sumstats", ("AFR", "AMR", "CSA", "EAS", "EUR", "MID")),
                               ("diabetes", "casecontrol_sumstats", ("AFR", "CSA", "EAS", "EUR", "MID")))
    for p in pops)

TOP_HITS_PER_CHR_ALL_POPULATIONS_SQL = f"""
SELECT trait, population, chr, {_CHR_INDEX_SQL} AS chr_index, CAST(rank AS INTEGER) AS rank, pos, variant_id,
       score AS neglog10_pval
FROM (SELECT *, row_number() OVER (PARTITION BY trait, population, chr ORDER BY score DESC, pos, variant_id) AS rank
      FROM ({_ALL_POPS_SCORES_SQL}) s WHERE chr IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)) r
WHERE rank <= 5
"""


def _written_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small table as one ordered file per trait and population, and read it back."""
    order = [c for c in ("chr_index", "chr", "rank") if c in df.columns]
    write_report(df, path, order, partition_by=["trait", "population"])
    return read_result(df.sparkSession, path, df.schema)


def _written_rows(df: DataFrame, path: str) -> DataFrame:
    write_result(df, path)
    return read_result(df.sparkSession, path, df.schema)


def association_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top-hit, Manhattan, axis and Q-Q tables per trait and population on both scales.

    Every table is computed once and written for plotting: top hits and axes as one
    ordered file per trait and population, the variant-level Manhattan and
    Q-Q tables as CSV parts. They go to ``output_dir``, by default a new folder on shared
    storage. The trait tables are read once, into the scores that all tables start
    from. The returned DataFrame lists each written table with its
    ``path`` and its row count per trait, population and scale.
    """
    folder = output_dir or new_shared_folder(spark)
    ensure_checkpoint_dir(spark)
    neglog = population_scores(_with_trait(trait_extracts(spark, data_dir))).checkpoint()
    counts = []
    for scale in ("neglog", "p"):
        scores = neglog if scale == "neglog" else neglog.withColumn("score", neglog_to_p("score"))
        hits = _written_report(top_hits_per_chr(scores, 5, scale).select(*_TOP_CHR_COLUMNS, F.col("score").alias("value")),
                               f"{folder}/top_hits_{scale}")
        placed = manhattan_input(scores, scale)
        axis = chromosome_axis(placed, ["trait", "population"]).select(
            "trait", "population", "chr", "chr_index", "chr_offset", "tick")
        points = manhattan_points(placed, ["trait", "population"], hits).select(*_MANHATTAN_COLUMNS)
        written = {"top_hits": hits, "axis": _written_report(axis, f"{folder}/axis_{scale}"),
                   "manhattan": _written_rows(points, f"{folder}/manhattan_{scale}"),
                   "qq": _written_rows(qq_points(scores, scale), f"{folder}/qq_{scale}")}
        counts += [df.groupBy("trait", "population").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table"), F.lit(scale).alias("scale"), "trait", "population", "n_rows",
            F.lit(f"{folder}/{table}_{scale}").alias("path")) for table, df in written.items()]
    return union_all(counts)

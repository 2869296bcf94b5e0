"""Tables behind the divergence charts, built from the chromosome summary.

The chromosome summary has one row per chromosome label, so everything here
works on a table whose size is bounded by the number of chromosomes, not by
the number of variants.  Each operator still takes and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.functions import chr_index
from gwasframe.operators.reshape import union_all
from gwasframe.plans.divergence import (
    DIVERGENCE_BY_CHROMOSOME_SQL,
    by_chr_schema,
    divergence_by_chromosome,
    pearson,
)
from gwasframe.schema import CHROMOSOMES, TRAITS
from gwasframe.session import ensure_checkpoint_dir
from gwasframe.sources.results import read_result, write_report


def divergence_long(by_chr: DataFrame, traits=tuple(TRAITS)) -> DataFrame:
    """One row per chromosome and trait: the bar chart series."""
    structs = [F.struct(F.lit(t).alias("trait"), F.col(f"mean_abs_z_{t}").alias("mean_abs_z")) for t in traits]
    return by_chr.select("chr", chr_index().alias("chr_index"), "num_variants",
                         F.inline(F.array(*structs))).select(
        "chr", "chr_index", "trait", "mean_abs_z", "num_variants")


def divergence_matrix(long: DataFrame) -> DataFrame:
    """One row per trait, one column per chromosome (``chr_1`` .. ``chr_X``).

    A trait without any chromosome has a row of missing values.
    """
    traits = long.sparkSession.createDataFrame([(t,) for t in TRAITS], "trait string")
    wide = long.groupBy("trait").pivot("chr", list(CHROMOSOMES)).agg(F.first("mean_abs_z", ignorenulls=True))
    return traits.join(F.broadcast(wide), "trait", "left").select("trait", *[F.col(c).alias(f"chr_{c}") for c in CHROMOSOMES])


def divergence_summary(long: DataFrame) -> DataFrame:
    """Per trait: total variants, most divergent chromosome and the mean of chromosome means.

    The overall value is an unweighted mean: each chromosome counts once.
    Ties for the top go to the lower chr_index, then the lower label.
    """
    has = F.col("mean_abs_z").isNotNull()
    rank_key = F.struct(-F.col("mean_abs_z"), F.coalesce(F.col("chr_index"), F.lit(1 << 30)), F.col("chr"))
    return long.groupBy("trait").agg(
        F.sum("num_variants").cast("long").alias("total_variants"),
        F.min_by(F.when(has, F.col("chr")), F.when(has, rank_key)).alias("top_chr"),
        F.max("mean_abs_z").alias("top_mean_abs_z"),
        F.avg("mean_abs_z").alias("overall_mean_abs_z"))


def sort_genome_order(by_chr: DataFrame) -> DataFrame:
    """The chromosome summary numbered in genome order: 1..22, X, then other labels.

    The window is global, but over a table with one row per chromosome label.
    """
    order = Window.orderBy(F.col("chr_index").asc_nulls_last(), F.col("chr").asc())
    out = by_chr.withColumn("chr_index", chr_index()).withColumn("row_order", F.row_number().over(order))
    rest = [c for c in by_chr.columns if c != "chr"]
    return out.select("chr", "chr_index", "row_order", *rest)


def heterogeneity_crosscheck(by_chr: DataFrame, trait_prefix: str = "db", trait: str = "diabetes") -> DataFrame:
    """Per chromosome: published mean heterogeneity beside mean |z|, with Pearson r.

    r is computed across the chromosome rows where both are present and
    attached to every row through a one-row broadcast.
    """
    rows = by_chr.select("chr", F.col(f"mean_{trait_prefix}_heterogeneity_hq").alias("mean_heterogeneity"),
                         F.col(f"mean_abs_z_{trait}").alias("mean_abs_z"))
    both = rows.where(F.col("mean_heterogeneity").isNotNull() & F.col("mean_abs_z").isNotNull())
    r = both.agg(pearson("mean_heterogeneity", "mean_abs_z").alias("pearson_r")).withColumn("_k", F.lit(0))
    return (rows.withColumn("_k", F.lit(0)).join(F.broadcast(r), "_k", "left")
                .select("chr", "mean_heterogeneity", "mean_abs_z", "pearson_r"))


def divergence_report_tables(by_chr: DataFrame) -> dict[str, DataFrame]:
    long = divergence_long(by_chr)
    return {
        "genome_order": sort_genome_order(by_chr),
        "bar": long,
        "heatmap": divergence_matrix(long),
        "crosscheck": heterogeneity_crosscheck(by_chr),
        "summary": divergence_summary(long),
    }


def divergence_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bar, heatmap, cross-check and summary tables of the divergence findings.

    With ``output_dir`` each table is written as one ordered CSV file.  The
    returned DataFrame stacks all tables as (table, row, measure, value)
    rows, values as text.
    """
    by_chr = divergence_by_chromosome(spark, data_dir)
    if output_dir:
        # Write the chromosome summary once and build every table from that
        # copy, so the join behind it runs once.
        write_report(by_chr, f"{output_dir}/chromosome_summary", ["chr"])
        by_chr = read_result(spark, f"{output_dir}/chromosome_summary", by_chr_schema())
        tables = divergence_report_tables(by_chr)
        orders = {"genome_order": ["row_order"], "bar": ["chr_index", "chr", "trait"], "heatmap": ["trait"],
                  "crosscheck": ["chr"], "summary": ["trait"]}
        for name, df in tables.items():
            write_report(df, f"{output_dir}/divergence_{name}", orders[name])
    else:
        # Written once, so that the join behind it doesn't run for every table.
        ensure_checkpoint_dir(spark)
        tables = divergence_report_tables(by_chr.checkpoint())
    keys = {"genome_order": ["chr"], "bar": ["chr", "trait"], "heatmap": ["trait"], "crosscheck": ["chr"],
            "summary": ["trait"]}
    return union_all(_stacked(df, name, keys[name]) for name, df in tables.items())


def _stacked(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("string").alias("value"))
             for c in df.columns if c not in keys]
    return df.select(F.lit(table).alias("table"), F.concat_ws(" ", *keys).alias("row"), F.inline(F.array(*pairs)))


def divergence_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart series: mean |z| per chromosome and trait of the divergence job."""
    return divergence_long(divergence_by_chromosome(spark, data_dir))


def divergence_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap grid: one row per trait, one column per chromosome, of mean |z|."""
    return divergence_matrix(divergence_long(divergence_by_chromosome(spark, data_dir)))


def divergence_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trait: scored variants, most divergent chromosome, unweighted mean of chromosome means."""
    return divergence_summary(divergence_long(divergence_by_chromosome(spark, data_dir)))


def sort_genome_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chromosome summary numbered in genome order (1..22, X)."""
    return sort_genome_order(divergence_by_chromosome(spark, data_dir))


def heterogeneity_crosscheck_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes: published mean heterogeneity beside mean |z| per chromosome, with Pearson r."""
    return heterogeneity_crosscheck(divergence_by_chromosome(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reshapes above.

_CHR_INDEX_SQL = """CASE WHEN chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
'17','18','19','20','21','22') THEN CAST(chr AS INTEGER) WHEN chr = 'X' THEN 23 END"""

DIVERGENCE_LONG_SQL = f"""
SELECT chr, {_CHR_INDEX_SQL} AS chr_index, 'triglyceride' AS trait, mean_abs_z_triglyceride AS mean_abs_z, num_variants
FROM ({DIVERGENCE_BY_CHROMOSOME_SQL}) b
UNION ALL
SELECT chr, {_CHR_INDEX_SQL}, 'diabetes', mean_abs_z_diabetes, num_variants FROM ({DIVERGENCE_BY_CHROMOSOME_SQL}) b
"""

DIVERGENCE_MATRIX_SQL = "SELECT trait, " + ", ".join(
    f"max(mean_abs_z) FILTER (WHERE chr = '{c}') AS chr_{c}" for c in CHROMOSOMES
) + f" FROM ({DIVERGENCE_LONG_SQL}) l GROUP BY trait"

DIVERGENCE_SUMMARY_SQL = f"""
SELECT trait, CAST(sum(num_variants) AS BIGINT) AS total_variants,
       arg_min(chr, (-mean_abs_z, coalesce(chr_index, 1073741824), chr)) FILTER (WHERE mean_abs_z IS NOT NULL) AS top_chr,
       max(mean_abs_z) AS top_mean_abs_z, avg(mean_abs_z) AS overall_mean_abs_z
FROM ({DIVERGENCE_LONG_SQL}) l GROUP BY trait
"""

SORT_GENOME_ORDER_SQL = f"""
SELECT chr, chr_index, CAST(row_number() OVER (ORDER BY chr_index ASC NULLS LAST, chr) AS INTEGER) AS row_order,
       mean_abs_z_triglyceride, mean_abs_z_diabetes, mean_tg_heterogeneity_hq, mean_db_heterogeneity_hq, num_variants
FROM (SELECT *, {_CHR_INDEX_SQL} AS chr_index FROM ({DIVERGENCE_BY_CHROMOSOME_SQL}) b) s
"""

HETEROGENEITY_CROSSCHECK_SQL = f"""
WITH b AS ({DIVERGENCE_BY_CHROMOSOME_SQL}),
r AS (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(mean_db_heterogeneity_hq) * stddev_pop(mean_abs_z_diabetes) <> 0
             THEN covar_pop(mean_db_heterogeneity_hq, mean_abs_z_diabetes)
                  / (stddev_pop(mean_db_heterogeneity_hq) * stddev_pop(mean_abs_z_diabetes)) END AS pearson_r
      FROM b WHERE mean_db_heterogeneity_hq IS NOT NULL AND mean_abs_z_diabetes IS NOT NULL)
SELECT chr, mean_db_heterogeneity_hq AS mean_heterogeneity, mean_abs_z_diabetes AS mean_abs_z, pearson_r FROM b, r
"""

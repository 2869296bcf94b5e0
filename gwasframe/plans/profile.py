"""Profiling jobs: sizes, previews, missing values, allele pairs and frequencies.

Most profiles are one wide aggregate per table (one scan, partial
aggregation on every task) whose single result row is then unpivoted into
one row per column or population.  Nothing here collects variant rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasframe.functions import chr_index
from gwasframe.operators.ranking import top_k_per_group
from gwasframe.operators.reshape import union_all
from gwasframe.schema import TRAITS, case_control_columns, frequency_column, populations_of, quantitative_columns
from gwasframe.sources.tables import read_table, read_trait


def _kind(trait: str) -> str:
    return TRAITS[trait][1]


def q(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def _label(v: str) -> str:
    return "'" + v.replace("'", "\\'") + "'"


def unpivot_row(agg: DataFrame, keep, items: list[tuple], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per item with Spark's ``stack``.

    Each item is (labels, columns): constant labels (a string or a tuple of
    strings) followed by the names of the columns holding its values.
    """
    args = []
    for labels, columns in items:
        labels = (labels,) if isinstance(labels, str) else labels
        args += [_label(v) for v in labels] + [q(c) for c in columns]
    stack = f"stack({len(items)}, {', '.join(args)}) AS ({', '.join(names)})"
    return agg.selectExpr(*[q(k) for k in keep], stack)


def per_trait(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    """Apply ``fn(df, trait)`` to each trait table and stack the results with ``trait``."""
    return union_all(fn(read_trait(spark, data_dir, t), t).select(F.lit(t).alias("trait"), "*") for t in TRAITS)


def file_sizes(lines: DataFrame) -> DataFrame:
    """Per delivery: uncompressed bytes (UTF-8 plus newline), lines and data rows."""
    return lines.groupBy("file_name", "landed_at").agg(
        F.sum(F.octet_length("line") + F.lit(1)).cast("long").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_lines")
    ).withColumn("n_rows", F.col("n_lines") - F.lit(1))


def input_file_profile(scan: DataFrame) -> DataFrame:
    """Bytes and data rows per input file of a file-based DataFrame.

    Uses Spark's hidden ``_metadata`` column, so it works for any file
    source (Parquet, or text read with a header, whose rows exclude it).
    """
    return scan.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_size").alias("n_bytes")).groupBy("file_name", "n_bytes").agg(
        F.count(F.lit(1)).alias("n_rows"))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and data-row count of every delivered trait file."""
    return file_sizes(read_table(spark, data_dir, "sumstats_lines"))


PREVIEW_COLUMNS = ("chr", "pos", "ref", "alt", "beta_EUR", "se_EUR", "neglog10_pval_EUR")


def preview(df: DataFrame, n: int = 5, columns=PREVIEW_COLUMNS) -> DataFrame:
    """The first ``n`` rows in genome order (then the shown columns), numbered ``row_order``.

    Each task keeps only its first ``n`` rows before the single final step.
    """
    columns = list(columns)
    keys = ["chr", "pos", "ref", "alt"]
    rest = [c for c in columns if c not in keys]
    order = ([chr_index().asc_nulls_last(), F.col("pos").asc(), F.col("ref").asc(), F.col("alt").asc()]
             + [F.col(c).asc_nulls_last() for c in rest])
    rows = df.select(*keys, *rest)
    return top_k_per_group(rows.withColumn("_g", F.lit(0)), ["_g"], order, n, "row_order").drop("_g")


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each trait table in genome order."""
    out = per_trait(spark, data_dir, lambda df, t: preview(df))
    return out.select("trait", "row_order", "chr", "pos", "ref", "alt", "beta_EUR", "se_EUR", "neglog10_pval_EUR")


def missing_counts_of(df: DataFrame) -> DataFrame:
    """NULLs per column in one scan; NaN counts as a value."""
    agg = df.selectExpr("count(1) AS n_rows",
                        *[f"count_if({q(c)} IS NULL) AS _m{i}" for i, c in enumerate(df.columns)])
    items = [(c, (f"_m{i}",)) for i, c in enumerate(df.columns)]
    return unpivot_row(agg, ["n_rows"], items, ["column_name", "n_missing"]).select(
        "column_name", "n_missing", "n_rows")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each trait table."""
    return per_trait(spark, data_dir, lambda df, t: missing_counts_of(df))


def top_categories(df: DataFrame, columns=("ref", "alt"), k: int = 20) -> DataFrame:
    """The ``k`` most frequent value combinations, ranked by count then value."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("_g", F.lit(0))
    order = [F.col("n").desc()] + [F.col(c).asc() for c in columns]
    return top_k_per_group(counts, ["_g"], order, k).drop("_g")


def allele_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent (ref, alt) pairs per trait table."""
    out = per_trait(spark, data_dir, lambda df, t: top_categories(df, ("ref", "alt"), 20))
    return out.select("trait", "rank", "ref", "alt", "n")


def mean_allele_frequency_of(df: DataFrame, trait: str, by=()) -> DataFrame:
    """Mean and non-missing count of each population's allele frequency, per value of ``by``."""
    pops = populations_of(df.columns)
    cols = {p: frequency_column(_kind(trait), p) for p in pops}
    agg = df.groupBy(*by).agg(*[F.avg(c).alias(f"_a_{p}") for p, c in cols.items()],
                              *[F.count(c).alias(f"_n_{p}") for p, c in cols.items()])
    items = [(p, (f"_a_{p}", f"_n_{p}")) for p in pops]
    return unpivot_row(agg, by, items, ["population", "mean_af", "n"])


def mean_allele_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean alternate allele frequency per population and trait (cases for case/control)."""
    return per_trait(spark, data_dir, mean_allele_frequency_of)


def allele_frequency_by_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean alternate allele frequency per trait, population and chromosome."""
    out = per_trait(spark, data_dir, lambda df, t: mean_allele_frequency_of(df, t, ["chr"]))
    return out.select("trait", "population", "chr", "mean_af", "n")


def distinct_values(df: DataFrame, column: str = "chr") -> DataFrame:
    """Distinct values of a column with their row counts; NULL is a value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_chromosomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chromosome labels present in each trait table, missing included."""
    return per_trait(spark, data_dir, lambda df, t: distinct_values(df, "chr"))


def value_range_of(df: DataFrame, columns=None) -> DataFrame:
    """Minimum and maximum of the numeric ``columns`` (default: all), NULL and NaN ignored."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType))
               and (columns is None or f.name in columns)]
    aggs = []
    for i, c in enumerate(numeric):
        v = f"CAST({q(c)} AS DOUBLE)"
        aggs += [f"min({v}) FILTER (WHERE NOT isnan({v})) AS _lo{i}",
                 f"max({v}) FILTER (WHERE NOT isnan({v})) AS _hi{i}"]
    agg = df.selectExpr(*aggs)
    items = [(c, (f"_lo{i}", f"_hi{i}")) for i, c in enumerate(numeric)]
    return unpivot_row(agg, [], items, ["column_name", "min_value", "max_value"])


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every numeric column of each trait table."""
    return per_trait(spark, data_dir, lambda df, t: value_range_of(df))


def profile_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile both trait tables and the delivered files.

    Sections: file sizes, preview, missing values, allele pairs and allele
    frequencies.  With ``output_dir`` every section is written as one
    ordered CSV file.  The returned DataFrame stacks the sections as
    (section, trait, item, measure, value) rows, one small result; values
    are text, because a preview shows text and numbers.
    """
    sections = {
        "file_profile": file_profile(spark, data_dir),
        "preview": profile_preview(spark, data_dir),
        "missing_counts": missing_counts(spark, data_dir),
        "allele_pairs": allele_pair_counts(spark, data_dir),
        "allele_frequency": mean_allele_frequency(spark, data_dir),
    }
    if output_dir:
        from gwasframe.sources.results import write_report
        orders = {"file_profile": ["file_name", "landed_at"], "preview": ["trait", "row_order"],
                  "missing_counts": ["trait", "column_name"], "allele_pairs": ["trait", "rank"],
                  "allele_frequency": ["trait", "population"]}
        for name, df in sections.items():
            write_report(df, f"{output_dir}/profile_{name}", orders[name])
    no_trait = F.lit(None).cast("string")
    return union_all([
        _measures(sections["file_profile"], "file_profile", no_trait, F.concat_ws(" ", "file_name", "landed_at"),
                  ["n_bytes", "n_lines", "n_rows"]),
        _measures(sections["preview"], "preview", F.col("trait"), F.col("row_order"), PREVIEW_COLUMNS),
        _measures(sections["missing_counts"], "missing_counts", F.col("trait"), F.col("column_name"),
                  ["n_missing", "n_rows"]),
        _measures(sections["allele_pairs"], "allele_pairs", F.col("trait"), F.concat_ws(">", "ref", "alt"), ["n"]),
        _measures(sections["allele_frequency"], "allele_frequency", F.col("trait"), F.col("population"),
                  ["mean_af", "n"]),
    ])


def _measures(df: DataFrame, section: str, trait: Column, item: Column, measures) -> DataFrame:
    """One ``(section, trait, item, measure, value)`` row per row and measure."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value")) for m in measures])
    return df.select(F.lit(section).alias("section"), trait.alias("trait"), item.cast("string").alias("item"),
                     F.inline(pairs))


# Reference SQL (DuckDB dialect) for the profiles above.

_QUANT = ("triglyceride", "quant_sumstats", ("AFR", "AMR", "CSA", "EAS", "EUR", "MID"), "af_{p}")
_CC = ("diabetes", "casecontrol_sumstats", ("AFR", "CSA", "EAS", "EUR", "MID"), "af_cases_{p}")

FILE_PROFILE_SQL = """
SELECT file_name, landed_at, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes, count(*) AS n_lines,
       count(*) - 1 AS n_rows
FROM sumstats_lines GROUP BY file_name, landed_at
"""

_CHR_INDEX_SQL = """CASE WHEN chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
'17','18','19','20','21','22') THEN CAST(chr AS INTEGER) WHEN chr = 'X' THEN 23 END"""

PROFILE_PREVIEW_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{t}' AS trait, CAST(row_number() OVER (ORDER BY {_CHR_INDEX_SQL} ASC NULLS LAST, pos, ref, alt,
       beta_EUR ASC NULLS LAST, se_EUR ASC NULLS LAST, neglog10_pval_EUR ASC NULLS LAST) AS INTEGER) AS row_order,
       chr, pos, ref, alt, beta_EUR, se_EUR, neglog10_pval_EUR FROM {tbl}) x WHERE row_order <= 5""" for t, tbl, _, _ in (_QUANT, _CC))

ALLELE_PAIR_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{t}' AS trait, CAST(row_number() OVER (ORDER BY count(*) DESC, ref, alt) AS INTEGER) AS rank,
       ref, alt, count(*) AS n FROM {tbl} GROUP BY ref, alt) x WHERE rank <= 20""" for t, tbl, _, _ in (_QUANT, _CC))

MEAN_ALLELE_FREQUENCY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, avg({fmt.format(p=p)}) AS mean_af, count({fmt.format(p=p)}) AS n "
    f"FROM {tbl}" for t, tbl, pops, fmt in (_QUANT, _CC) for p in pops)

ALLELE_FREQUENCY_BY_CHR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{p}' AS population, chr, avg({fmt.format(p=p)}) AS mean_af, "
    f"count({fmt.format(p=p)}) AS n FROM {tbl} GROUP BY chr" for t, tbl, pops, fmt in (_QUANT, _CC) for p in pops)

DISTINCT_CHROMOSOMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, chr, count(*) AS n_rows FROM {tbl} GROUP BY chr" for t, tbl, _, _ in (_QUANT, _CC))

_LAYOUTS = (("triglyceride", "quant_sumstats", quantitative_columns()),
            ("diabetes", "casecontrol_sumstats", case_control_columns()))

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_missing, "
    f"count(*) AS n_rows FROM {tbl}" for t, tbl, cols in _LAYOUTS for c in cols)

VALUE_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS trait, '{c}' AS column_name, "
    f"min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS max_value FROM {tbl}"
    for t, tbl, cols in _LAYOUTS for c in cols
    if c not in ("chr", "ref", "alt") and not c.startswith("low_confidence_"))

"""Projections and row filters used to clean trait tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_scored, is_significant
from gwasframe.schema import DEFAULT_POPS, SIGNIFICANCE_THRESHOLD


def select_columns(df: DataFrame, columns) -> DataFrame:
    """Project by name or by 1-based position (as ``cut -f`` does)."""
    names = [df.columns[c - 1] if isinstance(c, int) else c for c in columns]
    return df.select(*names)


def drop_incomplete(df: DataFrame, pops=DEFAULT_POPS) -> DataFrame:
    """Drop a row when beta or se is NULL for any of ``pops``; NaN is a value."""
    return df.where(reduce(and_, (F.col(f"{m}_{p}").isNotNull() for p in pops for m in ("beta", "se"))))


def filter_confident(df: DataFrame, pops=DEFAULT_POPS) -> DataFrame:
    """Keep rows whose low-confidence flags are all false; NULL drops the row."""
    return df.where(is_confident(*[f"low_confidence_{p}" for p in pops]))


def clean_pair(df: DataFrame, pops=DEFAULT_POPS) -> DataFrame:
    """Rows usable to compare two populations: complete and confident."""
    return filter_confident(drop_incomplete(df, pops), pops)


def filter_significant(df: DataFrame, pop: str = "EUR",
                       threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """Genome-wide significant rows: -log10 p strictly above the threshold."""
    return df.where(is_significant(f"neglog10_pval_{pop}", threshold))


def drop_missing_chr(df: DataFrame) -> DataFrame:
    """Drop rows with no chromosome (NULL or the text NA)."""
    return df.where(F.col("chr").isNotNull() & (F.col("chr") != F.lit("NA")))


def drop_zero_pvalues(df: DataFrame, pop: str = "EUR") -> DataFrame:
    """Drop rows whose p-value for ``pop`` is missing or underflowed to 0."""
    p = F.col(f"pval_{pop}")
    return df.where(p.isNotNull() & (p != F.lit(0.0)))


def floor_zero_pvalues(df: DataFrame, pops=("EUR", "CSA"), by=("trait",)) -> DataFrame:
    """Replace p = 0 by the smallest positive p of the same column and group.

    The floors come from one aggregate per group (a few rows), joined back
    with a broadcast; a column with no positive value keeps its zeros.
    """
    by = list(by) or ["_all"]
    base = df if "_all" not in by else df.withColumn("_all", F.lit(0))
    floors = base.groupBy(*by).agg(*[
        F.min(F.when(is_scored(f"pval_{p}") & (F.col(f"pval_{p}") > 0), F.col(f"pval_{p}")))
         .alias(f"_floor_{p}") for p in pops])
    out = base.join(F.broadcast(floors), by, "left")
    for p in pops:
        c = F.col(f"pval_{p}")
        out = out.withColumn(f"pval_{p}", F.when(c == F.lit(0.0), F.coalesce(F.col(f"_floor_{p}"), c))
                             .otherwise(c))
    return out.select(*df.columns)


def scored(df: DataFrame, column: str) -> DataFrame:
    """Rows with a present, non-NaN value in ``column``."""
    return df.where(is_scored(column))

"""Column layouts of the two kinds of trait file and of derived tables.

A quantitative trait (for example serum triglycerides) has 44 columns; a
case/control trait (for example type 2 diabetes) has 46, because its allele
frequency is split into cases and controls and it has no AMR population.
The order of the columns is part of the layout: a delivered file is accepted
only when its header lists exactly these names in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key columns of a variant, in file order.
KEY_COLUMNS = ("chr", "pos", "ref", "alt")

# Populations of a quantitative trait, in file order.
QUANT_POPULATIONS = ("AFR", "AMR", "CSA", "EAS", "EUR", "MID")
# Populations of a case/control trait, in file order (no AMR).
CASE_CONTROL_POPULATIONS = ("AFR", "CSA", "EAS", "EUR", "MID")

# The two populations compared by the divergence and association jobs.
DEFAULT_POPS = ("CSA", "EUR")

# Genome-wide significance: -log10(p) strictly above this literal.
SIGNIFICANCE_THRESHOLD = 7.301
# Two-sided 5% critical value of a standard normal z.
DIVERGENCE_CRITICAL_Z = 1.96

# Chromosome labels in genome order; their 1-based position is chr_index.
CHROMOSOMES = tuple(str(i) for i in range(1, 23)) + ("X",)


def _meta_block(measures: list[str]) -> list[str]:
    """Pooled columns: quality-controlled populations first, then all of them.

    The heterogeneity test carries no ``meta`` in its name.
    """
    hq = [f"{m}_meta_hq" for m in measures] + ["neglog10_pval_heterogeneity_hq"]
    every = [f"{m}_meta" for m in measures] + ["neglog10_pval_heterogeneity"]
    return hq + every


def quantitative_columns() -> list[str]:
    """The 44 column names of a quantitative trait file, in order."""
    cols = list(KEY_COLUMNS) + _meta_block(["af", "beta", "se", "neglog10_pval"])
    for measure in ("af", "beta", "se", "neglog10_pval", "low_confidence"):
        cols += [f"{measure}_{p}" for p in QUANT_POPULATIONS]
    return cols


def case_control_columns() -> list[str]:
    """The 46 column names of a case/control trait file, in order."""
    cols = list(KEY_COLUMNS) + _meta_block(
        ["af_cases", "af_controls", "beta", "se", "neglog10_pval"])
    for measure in ("af_cases", "af_controls", "beta", "se", "neglog10_pval",
                    "low_confidence"):
        cols += [f"{measure}_{p}" for p in CASE_CONTROL_POPULATIONS]
    return cols


def column_type(name: str) -> T.DataType:
    """Type of a layout column, decided by its name."""
    if name in ("chr", "ref", "alt"):
        return T.StringType()
    if name == "pos":
        return T.IntegerType()
    if name.startswith("low_confidence_"):
        return T.BooleanType()
    return T.DoubleType()


def layout_schema(kind: str) -> T.StructType:
    """The typed schema of a trait layout: ``quantitative`` or ``case_control``."""
    return T.StructType([T.StructField(c, column_type(c), True)
                         for c in layout_columns(kind)])


def layout_columns(kind: str) -> list[str]:
    if kind == "quantitative":
        return quantitative_columns()
    if kind == "case_control":
        return case_control_columns()
    raise ValueError(f"unknown layout {kind!r}; use 'quantitative' or 'case_control'")


def populations_of(columns) -> tuple[str, ...]:
    """Populations present in a table, read from its ``beta_{pop}`` columns."""
    skip = {"meta", "meta_hq"}
    pops = [c[len("beta_"):] for c in columns if c.startswith("beta_")]
    return tuple(p for p in pops if p not in skip)


def frequency_column(kind: str, pop: str) -> str:
    """The alternate allele frequency column used to profile a population."""
    return f"af_{pop}" if kind == "quantitative" else f"af_cases_{pop}"


# The two traits of the study: name, table and layout.
TRAITS = {
    "triglyceride": ("quant_sumstats", "quantitative"),
    "diabetes": ("casecontrol_sumstats", "case_control"),
}
# Manifest trait code of each study trait.
TRAIT_PHENOCODE = {"triglyceride": "QT-0101", "diabetes": "CC-2001"}
# Short prefixes of the traits in joined tables.
TRAIT_PREFIX = {"triglyceride": "tg", "diabetes": "db"}

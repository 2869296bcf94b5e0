"""Matching variants of two traits whose tables write the alleles differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.sources.tables import read_trait

STATISTICS = ("beta_CSA", "se_CSA", "beta_EUR", "se_EUR")


def other_strand(allele: Column) -> Column:
    """The allele read on the other strand: reversed, with A and T, and C and G, exchanged."""
    return F.reverse(F.translate(allele, "ATCG", "TAGC"))


def allele_key(ref: Column, alt: Column) -> Column:
    """The same text for an allele pair in either order and on either strand."""
    pairs = [(ref, alt), (other_strand(ref), other_strand(alt))]
    return F.least(*(F.concat_ws(":", *pair) for x, y in pairs for pair in ((x, y), (y, x))))


def harmonise(first: DataFrame, second: DataFrame, first_prefix: str = "tg", second_prefix: str = "db") -> DataFrame:
    """Pairs of rows at one position whose alleles are the same, swapped, on the other strand, or both.

    ``match`` names the first way that holds, and ``ambiguous`` tells that
    more than one does, as for A/T and C/G variants. Effects of the second
    table are turned to the first one's ``alt`` where the alleles are swapped.
    The rows meet by an equal key, so no two are compared that don't match.
    """
    key = allele_key(F.col("ref"), F.col("alt")).alias("alleles")
    left = first.select("chr", "pos", "ref", "alt", key, *(F.col(c).alias(f"{first_prefix}_{c}") for c in STATISTICS))
    right = second.select("chr", "pos", key, F.col("ref").alias("other_ref"), F.col("alt").alias("other_alt"),
                          *(F.col(c).alias(f"{second_prefix}_{c}") for c in STATISTICS))
    ref, alt = F.col("ref"), F.col("alt")
    theirs = F.col("other_ref"), F.col("other_alt")
    turned = tuple(map(other_strand, theirs))
    ways = {"same": (ref == theirs[0]) & (alt == theirs[1]), "swapped": (ref == theirs[1]) & (alt == theirs[0]),
            "complement": (ref == turned[0]) & (alt == turned[1]),
            "complement_swapped": (ref == turned[1]) & (alt == turned[0])}
    joined = left.join(right, ["chr", "pos", "alleles"]).withColumns({
        "match": F.coalesce(*(F.when(holds, name) for name, holds in ways.items())),
        "ambiguous": sum((holds.cast("int") for holds in ways.values()), F.lit(0)) > 1})
    swapped = F.col("match").endswith("swapped")
    effects = [F.when(swapped, -F.col(c)).otherwise(F.col(c)).alias(c) if "_beta_" in c else F.col(c)
               for c in (f"{second_prefix}_{s}" for s in STATISTICS)]
    return joined.select("chr", "pos", "ref", "alt", "match", "ambiguous", *(f"{first_prefix}_{s}" for s in STATISTICS), *effects)


def harmonised_trait_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants of both traits matched over swapped alleles and strands, with effects of the same allele."""
    return harmonise(read_trait(spark, data_dir, "triglyceride"), read_trait(spark, data_dir, "diabetes"))


_TURNED = "reverse(translate(d.{0}, 'ATCG', 'TAGC'))"
_WAYS = {"same": "q.ref = d.ref AND q.alt = d.alt", "swapped": "q.ref = d.alt AND q.alt = d.ref",
         "complement": f"q.ref = {_TURNED.format('ref')} AND q.alt = {_TURNED.format('alt')}",
         "complement_swapped": f"q.ref = {_TURNED.format('alt')} AND q.alt = {_TURNED.format('ref')}"}
_MATCH = "CASE " + " ".join(f"WHEN {holds} THEN '{name}'" for name, holds in _WAYS.items()) + " END"

HARMONISED_TRAIT_JOIN_SQL = f"""
SELECT chr, pos, ref, alt, match, ambiguous, tg_beta_CSA, tg_se_CSA, tg_beta_EUR, tg_se_EUR,
       side * b_CSA AS db_beta_CSA, db_se_CSA, side * b_EUR AS db_beta_EUR, db_se_EUR
FROM (SELECT q.chr, q.pos, q.ref, q.alt, {_MATCH} AS match, CASE WHEN {_MATCH} LIKE '%swapped' THEN -1 ELSE 1 END AS side,
             {" + ".join(f"CAST({holds} AS INT)" for holds in _WAYS.values())} > 1 AS ambiguous,
             q.beta_CSA AS tg_beta_CSA, q.se_CSA AS tg_se_CSA, q.beta_EUR AS tg_beta_EUR, q.se_EUR AS tg_se_EUR,
             d.beta_CSA AS b_CSA, d.se_CSA AS db_se_CSA, d.beta_EUR AS b_EUR, d.se_EUR AS db_se_EUR
      FROM quant_sumstats q JOIN casecontrol_sumstats d ON q.chr = d.chr AND q.pos = d.pos) pairs
WHERE match IS NOT NULL
"""

"""Scalar functions on association statistics.

Each function returns a Column built from Spark's own expressions, so it
stays inside whole-stage code generation.  Spark 4 runs with ANSI mode on:
the functions guard division and casts instead of relying on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gwasframe.schema import CHROMOSOMES, DIVERGENCE_CRITICAL_Z, SIGNIFICANCE_THRESHOLD


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def variant_id(chr="chr", pos="pos", ref="ref", alt="alt") -> Column:
    """The variant key ``chr:pos:ref:alt``; a missing part is skipped."""
    return F.concat_ws(":", _c(chr), _c(pos).cast("string"), _c(ref), _c(alt))


def chr_index(chr="chr") -> Column:
    """Chromosome label to its genome order: '1'..'22' -> 1..22, 'X' -> 23.

    Any other label, including NULL, gives NULL.
    """
    c = _c(chr)
    autosomes = list(CHROMOSOMES[:-1])
    return (F.when(c.isin(autosomes), c.cast("int"))
            .when(c == F.lit("X"), F.lit(23))
            .otherwise(F.lit(None).cast("int")))


def neglog_to_p(x) -> Column:
    """p = 10^(-x).  Above about 323.6 the double underflows to 0."""
    return F.pow(F.lit(10.0), -_c(x))


def p_to_neglog(p) -> Column:
    """x = -log10(p).  p = 0 gives NULL; ``0 - log10`` avoids -0.0 at p = 1."""
    return F.lit(0.0) - F.log10(_c(p))


def is_scored(x) -> Column:
    """True when a statistic is present and a number (NaN is not)."""
    c = _c(x)
    return c.isNotNull() & ~F.isnan(c)


def is_significant(score, threshold: float = SIGNIFICANCE_THRESHOLD) -> Column:
    """Genome-wide significance on the -log10 scale: strictly above threshold.

    Spark orders NaN above every number, so NaN is excluded explicitly;
    NULL gives false.
    """
    c = _c(score)
    return F.coalesce(is_scored(c) & (c > F.lit(threshold)), F.lit(False))


def is_confident(*flags) -> Column:
    """True only when every low-confidence flag is false; NULL counts as not."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.coalesce(~_c(f), F.lit(False))
    return cond


def effect_z(beta_a, se_a, beta_b, se_b) -> Column:
    """z of the difference of two independent effects.

    z = (beta_a - beta_b) / sqrt(se_a^2 + se_b^2), NULL when the denominator
    is 0.  Swapping the populations negates z.
    """
    den = F.sqrt(_c(se_a) * _c(se_a) + _c(se_b) * _c(se_b))
    return F.when(den != F.lit(0.0), (_c(beta_a) - _c(beta_b)) / den)


def is_divergent(z, critical: float = DIVERGENCE_CRITICAL_Z) -> Column:
    """True when |z| is strictly above the critical value; NULL for a NULL z."""
    return F.abs(_c(z)) > F.lit(critical)

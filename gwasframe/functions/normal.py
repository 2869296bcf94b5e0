"""The standard normal distribution and its quantile as Spark expressions.

Spark has neither.  The distribution function sums its power series; the
quantile is Wichura's
algorithm AS 241 (PPND16, Applied Statistics 37, 1988), whose rational
approximations are accurate to about 1e-16; it is built from arithmetic,
``log`` and ``sqrt`` only, so it runs inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this distance from 0 the distribution function is 0 or 1 to 12 decimals,
# and up to it so many terms of the series are exact.
_SERIES_LIMIT, _SERIES_TERMS = 7.0, 150

# From this value on, so many terms of the tail's continued fraction are exact.
_FRACTION_START, _FRACTION_TERMS = 2.0, 80

# AS 241 coefficients, lowest degree first: central region |p - 0.5| <= 0.425.
_A = (3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3, 1.3731693765509461125e+4,
      4.5921953931549871457e+4, 6.7265770927008700853e+4, 3.3430575583588128105e+4, 2.5090809287301226727e+3)
_B = (1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
      2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4, 5.2264952788528545610e+3)
# Intermediate tail region: r = sqrt(-log(min(p, 1 - p))) <= 5.
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9)
# Far tail region: r > 5.
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15)


def _poly(coefs, x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``: z with P(Z <= z) = ``p`` for a standard normal Z; NULL outside (0, 1).

    The intermediate values are added as columns first, so each appears once
    in the generated code instead of once per polynomial term.
    """
    pc = F.col(p)
    staged = (df.withColumn("_nq_q", pc - F.lit(0.5))
                .withColumn("_nq_r", F.sqrt(-F.log(F.least(pc, F.lit(1.0) - pc)))))
    staged = (staged.withColumn("_nq_c", F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q"))
                    .withColumn("_nq_m", F.col("_nq_r") - F.lit(1.6))
                    .withColumn("_nq_f", F.col("_nq_r") - F.lit(5.0)))
    central = F.col("_nq_q") * _poly(_A, F.col("_nq_c")) / _poly(_B, F.col("_nq_c"))
    mid = _poly(_C, F.col("_nq_m")) / _poly(_D, F.col("_nq_m"))
    far = _poly(_E, F.col("_nq_f")) / _poly(_F, F.col("_nq_f"))
    tail = F.when(F.col("_nq_r") <= F.lit(5.0), mid).otherwise(far)
    tail = F.when(F.col("_nq_q") < 0, -tail).otherwise(tail)
    z = (F.when((pc <= F.lit(0.0)) | (pc >= F.lit(1.0)) | F.isnan(pc), F.lit(None).cast("double"))
         .when(F.abs(F.col("_nq_q")) <= F.lit(0.425), central).otherwise(tail))
    return staged.withColumn(out, z).drop("_nq_q", "_nq_r", "_nq_c", "_nq_m", "_nq_f")


def normal_cdf(x: Column) -> Column:
    """P(Z <= x) for a standard normal Z, to an absolute error of about 1e-12."""
    def add_term(s: Column, k: Column) -> Column:
        term = s["term"] * x * x / (2 * k + 1)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
                        F.struct(x.alias("term"), x.alias("total")), add_term, lambda s: s["total"])
    inner = 0.5 + total * F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return F.when(x > _SERIES_LIMIT, 1.0).when(x < -_SERIES_LIMIT, 0.0).otherwise(inner)


def tail_ratio(x: Column) -> Column:
    """P(Z > x) over the density at x (Mills' ratio), to a relative error of about 1e-11; infinite far below 0."""
    fraction = F.aggregate(F.sequence(F.lit(_FRACTION_TERMS), F.lit(1)), x, lambda below, k: x + k / below)
    inner = (1.0 - normal_cdf(x)) * F.exp(x * x / 2) * math.sqrt(2 * math.pi)
    return F.when(x > _FRACTION_START, 1 / fraction).otherwise(inner)

"""Stretches of the genome where CSA and EUR effects differ, by a hidden Markov model.

Each variant is in one of two states, shared or divergent, and mostly keeps
its neighbour's. The likeliest states of a whole chromosome follow from one
number per variant: by how much its likeliest path to divergent beats that to shared. A
stretch of variants turns the number before it into the one after it by
adding a constant and clamping, so stretches are summed up side by side,
then chained along the chromosome, then decoded side by side.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.functions import effect_z
from gwasframe.operators.reshape import union_all
from gwasframe.plans.mixture import finite_effects
from gwasframe.schema import KEY_COLUMNS, TRAITS
from gwasframe.session import ensure_checkpoint_dir
from gwasframe.sources.tables import read_trait

# Standard deviation of z where effects differ; it is 1 where they are shared.
DIVERGENT_DEVIATION = 2.0
# Probability that a variant is in the state of the one before it.
KEEP_STATE = 0.95
# Base pairs of a stretch.
STRETCH_BASES = 5_000_000
# A lead above this decides the state, whatever follows.
DECISIVE = math.log(KEEP_STATE / (1 - KEEP_STATE))


def _leads(sizes: list[float]) -> list[float]:
    """By how much each variant alone speaks for divergent."""
    weight = (1 - DIVERGENT_DEVIATION**-2) / 2
    return [weight * z * z - math.log(DIVERGENT_DEVIATION) for z in sizes]


def _clamped(x: float) -> float:
    return min(max(x, -DECISIVE), DECISIVE)


def _summed_up(key: tuple, rows: pa.Table) -> pa.Table:
    """What a stretch does to the lead before it: add ``shift``, then clamp to ``low`` and ``high``."""
    shift, low, high = 0.0, -math.inf, math.inf
    for lead in _leads(rows.sort_by([(c, "ascending") for c in ("pos", "ref", "alt")])["size"].to_pylist()):
        shift, low, high = shift + lead, _clamped(low) + lead, _clamped(high) + lead
    return pa.table([[k.as_py()] for k in key] + [[shift], [low], [high]], names=["trait", "chr", "stretch", "shift", "low", "high"])


def _decoded(key: tuple, rows: pa.Table) -> pa.Table:
    """Runs of one state; the last has none if only later stretches decide it."""
    rows = rows.sort_by([(c, "ascending") for c in ("pos", "ref", "alt")])
    pos, sizes, lead = rows["pos"].to_pylist(), rows["size"].to_pylist(), rows["before"][0].as_py()
    states: list[bool | None] = []
    for own in _leads(sizes):
        lead = _clamped(lead) + own
        states.append(lead > 0 if abs(lead) > DECISIVE else None)
    for i in reversed(range(len(states) - 1)):
        if states[i] is None:
            states[i] = states[i + 1]
    starts = [i for i in range(len(states)) if i == 0 or states[i] is not states[i - 1]]
    runs = [(*(k.as_py() for k in key), n, states[i], pos[i], pos[end - 1], end - i, math.fsum(sizes[i:end]))
            for n, (i, end) in enumerate(zip(starts, [*starts[1:], len(states)]))]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*runs), kinds)],
                    names=["trait", "chr", "stretch", "run", "divergent", "start", "end", "n", "total"])


def segment(variants: DataFrame, stretch_bases: int = STRETCH_BASES) -> DataFrame:
    """Runs of variants whose likeliest state is the same, numbered along each chromosome.

    ``variants`` has ``trait``, ``chr``, ``pos``, ``ref``, ``alt`` (once each)
    and ``size``, the absolute z of the difference. Only tables with a row for every
    stretch of a chromosome are brought together, and the genome's length bounds those.
    """
    keys = ["trait", "chr", "stretch"]
    ensure_checkpoint_dir(variants.sparkSession)
    rows = variants.withColumn("stretch", F.floor(F.col("pos") / stretch_bases)).checkpoint()
    sums = rows.groupBy(*keys).applyInArrow(_summed_up, "trait string, chr string, stretch long, shift double, low double, high double")
    chained = F.aggregate(
        F.array_sort(F.collect_list(F.struct("stretch", "shift", "low", "high"))),
        F.struct(F.lit(0.0).alias("lead"), F.array().cast("array<struct<stretch: bigint, before: double>>").alias("entries")),
        lambda s, x: F.struct(F.least(F.greatest(s["lead"] + x["shift"], x["low"]), x["high"]).alias("lead"),
                              F.array_append(s["entries"], F.struct(x["stretch"].alias("stretch"), s["lead"].alias("before"))).alias("entries")))
    entries = sums.groupBy("trait", "chr").agg(chained.alias("c")).select(
        "trait", "chr", (F.col("c.lead") > 0).alias("final"), F.inline("c.entries")).checkpoint()
    runs = (rows.join(F.broadcast(entries.drop("final")), keys).groupBy(*keys).applyInArrow(
        _decoded, "trait string, chr string, stretch long, run long, divergent boolean, start int, end int, n long, total double").checkpoint())

    # A run left open takes the first state of the next stretch that has one, or the chromosome's last.
    along = Window.partitionBy("trait", "chr").orderBy("stretch")
    first = runs.groupBy(*keys).agg(F.min_by("divergent", F.when(F.col("divergent").isNotNull(), F.col("run"))).alias("first"))
    later = F.first("first", ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing))
    following = first.join(entries, keys).select(*keys, F.coalesce(later, "final").alias("following"))
    inside = Window.partitionBy(*keys).orderBy("run")
    states = runs.join(F.broadcast(following), keys).withColumn("divergent", F.coalesce("divergent", "following"))
    states = states.withColumn("change", (F.col("divergent") != F.lag("divergent").over(inside)).cast("long"))
    ends = states.groupBy(*keys).agg(F.min_by("divergent", "run").alias("begins"), F.max_by("divergent", "run").alias("ends"),
                                     F.coalesce(F.sum("change"), F.lit(0)).alias("inner"))
    ends = ends.withColumn("opens", F.coalesce((F.lag("ends").over(along) != F.col("begins")).cast("long"), F.lit(1)))
    offsets = ends.select(*keys, (F.sum(F.col("opens") + F.col("inner")).over(along) - F.col("inner")).alias("offset"))
    number = F.col("offset") + F.coalesce(F.sum("change").over(inside), F.lit(0))
    return (states.join(F.broadcast(offsets), keys).withColumn("segment", number).groupBy("trait", "chr", "segment").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("divergent").alias("divergent"),
        F.sum("n").alias("n_variants"), (F.sum("total") / F.sum("n")).alias("mean_abs_z")))


def divergence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of each chromosome where CSA and EUR effects are shared or differ, per trait."""
    size = F.abs(effect_z("beta_CSA", "se_CSA", "beta_EUR", "se_EUR"))
    return segment(union_all(
        finite_effects(read_trait(spark, data_dir, t)).where("chr IS NOT NULL").groupBy(*KEY_COLUMNS).agg(F.max(size).alias("size"))
        .select(F.lit(t).alias("trait"), *KEY_COLUMNS, "size") for t in TRAITS))

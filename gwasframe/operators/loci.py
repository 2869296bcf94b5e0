"""Distance-based grouping of significant variants along a chromosome.

Positions are cut into buckets of ``window`` base pairs. Variants of one
bucket always lie within ``window`` of each other, and everything within
``window`` of a position lies in its own bucket or a neighbouring one. Both
operators therefore reduce the variants to a row or a few per bucket, a table
whose size the length of the genome bounds, and meet that table again by a
broadcast join. The work is linear in the variants, however dense a region is.

* ``merge_regions`` joins neighbours whose gap is at most ``window`` into
  regions (single-linkage along the line), exactly.
* ``greedy_clump`` gives the leads of greedy clumping (repeatedly take the
  strongest remaining variant and remove everything within ``window`` of it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasframe.session import ensure_checkpoint_dir

DEFAULT_WINDOW = 500_000


def bucket(pos: str, window: int) -> Column:
    return F.floor(F.col(pos) / F.lit(window)).cast("long")


def neighbourhood(pos: str, window: int) -> Column:
    """The bucket of a position and both neighbouring ones."""
    return F.array(*[bucket(pos, window) + F.lit(i) for i in (-1, 0, 1)])


def priority_key() -> Column:
    """Smaller is stronger: larger score, then lower position, then lower variant id."""
    return F.struct((-F.col("score")).alias("s"), F.col("pos").alias("p"), F.col("variant_id").alias("v"))


def merge_regions(cands: DataFrame, group_cols=("trait", "chr"), window: int = DEFAULT_WINDOW) -> DataFrame:
    """Label each candidate with ``region_start``: the first position of its region.

    ``cands`` needs the group columns and ``pos``.  A region ends where the
    next candidate is more than ``window`` away.
    """
    g = list(group_cols)
    # Written once: the buckets and the labelled rows both read it.
    ensure_checkpoint_dir(cands.sparkSession)
    rows = cands.withColumn("_bucket", bucket("pos", window)).checkpoint()
    parts = rows.groupBy(*g, "_bucket").agg(F.min("pos").alias("_first"), F.max("pos").alias("_last"))
    along = Window.partitionBy(*g).orderBy("_bucket")
    gap = F.col("_first") - F.lag("_last").over(along)
    starts = parts.withColumn("_opens", F.when(gap.isNull() | (gap > window), F.col("_first"))).select(
        *g, "_bucket", F.max("_opens").over(along).alias("region_start"))
    return rows.join(F.broadcast(starts), [*g, "_bucket"]).drop("_bucket")


def with_reachable(rows: DataFrame, points: DataFrame, group_cols, window: int) -> DataFrame:
    """Add ``_near``: the keys of the ``points`` within ``window`` of each row, null if there are none.

    ``points`` has the group columns and ``_key`` (see ``priority_key``), with
    at most a few points a bucket; they are broadcast.
    """
    g = list(group_cols)
    reach = points.withColumn("_bucket", F.explode(neighbourhood("_key.p", window))).groupBy(*g, "_bucket").agg(
        F.collect_list("_key").alias("_near"))
    found = rows.withColumn("_bucket", bucket("pos", window)).join(F.broadcast(reach), [*g, "_bucket"], "left")
    near = F.filter("_near", lambda k: F.abs(k["p"].cast("long") - F.col("pos").cast("long")) <= window)
    return found.withColumn("_near", F.when(F.size(near) > 0, near)).drop("_bucket")


def greedy_clump(cands: DataFrame, group_cols=("trait", "chr"), window: int = DEFAULT_WINDOW) -> DataFrame:
    """Leads of greedy distance clumping, with ``n_clumped`` per lead.

    ``cands`` needs the group columns, ``pos``, ``variant_id`` and ``score``
    (one row per variant).  Only the strongest open variant of a bucket can
    be the next lead there, and it is one unless an open variant within
    ``window`` beats it.  Each round settles all such leads at once and
    checkpoints the open variants with the leads within ``window`` of each; those
    with none stay open.  Every
    variant counts for the strongest lead within ``window``, which is the
    one that removes it in greedy order.
    """
    g = list(group_cols)
    ensure_checkpoint_dir(cands.sparkSession)
    every = cands.withColumn("_key", priority_key()).checkpoint()
    left, rounds = every, []
    while left.take(1):
        best = left.groupBy(*g, bucket("pos", window).alias("_bucket")).agg(F.min("_key").alias("_key")).drop("_bucket")
        beaten = with_reachable(left, best, g, window).select(
            *g, F.explode(F.filter("_near", lambda k: F.col("_key") < k)).alias("_key")).distinct()
        leads = best.join(beaten, [*g, "_key"], "left_anti")
        settled = with_reachable(left, leads, g, window).checkpoint()
        rounds.append(settled.where(F.array_contains("_near", F.col("_key"))).select(*g, "_key"))
        left = settled.where("_near IS NULL").drop("_near")
    leads = reduce(DataFrame.union, rounds, every.select(*g, "_key").limit(0))
    counts = with_reachable(every, leads, g, window).groupBy(*g, F.array_min("_near").alias("_key")).agg(
        F.count(F.lit(1)).alias("n_clumped"))
    return every.join(F.broadcast(counts), [*g, "_key"]).select(*cands.columns, "n_clumped")

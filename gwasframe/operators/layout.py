"""Genome layout for Manhattan plots.

Chromosomes are laid end to end in genome order.  The per-chromosome table
has at most 23 rows per group, so it is built with a small window and joined
back to the variant rows with a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chromosome_axis(points: DataFrame, group_cols=()) -> DataFrame:
    """Per group and chromosome: chr_index, chr_offset, tick and band.

    ``points`` needs ``chr``, ``chr_index`` (non-NULL) and ``pos``.
    chr_offset is the sum of the largest positions of the earlier chromosomes
    present, tick the middle of the chromosome's span on that axis, and band
    alternates 0, 1 in genome order.
    """
    group_cols = list(group_cols)
    per_chr = points.groupBy(*group_cols, "chr", "chr_index").agg(
        F.min("pos").cast("long").alias("_min_pos"), F.max("pos").cast("long").alias("_max_pos"))
    order = Window.partitionBy(*group_cols).orderBy("chr_index")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_max_pos").over(before), F.lit(0)).cast("long")
    return (per_chr
            .withColumn("chr_offset", offset)
            .withColumn("band", ((F.row_number().over(order) - 1) % 2).cast("int"))
            .withColumn("tick", F.col("chr_offset").cast("double")
                        + (F.col("_min_pos") + F.col("_max_pos")).cast("double") / F.lit(2.0))
            .drop("_min_pos", "_max_pos"))


def manhattan_points(points: DataFrame, group_cols=(), hits: DataFrame | None = None) -> DataFrame:
    """Add ``genome_pos``, ``band`` and ``highlighted`` to every point.

    ``hits`` holds the group columns and ``variant_id`` of the variants to
    highlight; it is bounded (k per chromosome and group) and broadcast.
    """
    group_cols = list(group_cols)
    axis = chromosome_axis(points, group_cols).select(*group_cols, "chr", "chr_offset", "band")
    out = points.join(F.broadcast(axis), group_cols + ["chr"])
    out = out.withColumn("genome_pos", F.col("chr_offset") + F.col("pos").cast("long"))
    if hits is None:
        return out.withColumn("highlighted", F.lit(False))
    return flag_highlights(out, hits, group_cols)


def flag_highlights(df: DataFrame, hits: DataFrame, group_cols=()) -> DataFrame:
    """Add ``highlighted``: whether the row's variant is among ``hits`` (all rows kept).

    ``hits`` is a bounded top-hit table (k rows per chromosome and group), so
    its distinct ids are broadcast.
    """
    group_cols = list(group_cols)
    flags = hits.select(*group_cols, "variant_id").distinct().withColumn("_hit", F.lit(True))
    return (df.join(F.broadcast(flags), group_cols + ["variant_id"], "left")
              .withColumn("highlighted", F.coalesce(F.col("_hit"), F.lit(False)))
              .drop("_hit"))

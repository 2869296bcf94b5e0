"""Top-k and exact ranking without moving a whole group into one task.

* ``top_k_per_group`` filters on ``row_number() <= k``.  Spark rewrites this
  into a partial ``WindowGroupLimit`` before the shuffle, so each map task
  sends at most k rows per group however skewed the groups are.
* ``rank_within_groups`` numbers every row of a group in value order.  A
  window ordered over a whole group would put the group in one task, so
  equal values are first counted (map-side), the distinct values are
  globally sorted, materialised in the checkpoint folder and offset by the
  counts of the partitions before them; each run of equal values is then
  expanded into its ranks in bounded slices spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasframe.session import ensure_checkpoint_dir


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order_cols`` order (k rows, not k ranks)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= F.lit(k)))


def _order(value_col: str, descending: bool) -> Column:
    return F.col(value_col).desc() if descending else F.col(value_col).asc()


# Ranks generated per task slice when a run of equal values is expanded.
RUN_CHUNK = 1_000_000


def rank_runs(df: DataFrame, group_cols, value_col: str, descending: bool = True) -> DataFrame:
    """Rank runs of equal values: one row per group and distinct value.

    Output: the group columns, the value, ``_c`` (rows with that value),
    ``first_rank`` (1-based rank of its first row in value order) and
    ``n`` (group size).  Equal values are counted on the map side first, so
    only distinct values are sorted; the sort is global (range partitioned,
    never one group per task), materialised in the checkpoint folder, and
    each partition is offset by the counts of the partitions before it.
    ``value_col`` must not be NULL or NaN.
    """
    group_cols = list(group_cols)
    ensure_checkpoint_dir(df.sparkSession)
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ordered = hist.orderBy(*[F.col(g).asc() for g in group_cols], _order(value_col, descending))
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
                     .withColumn("_local", F.monotonically_increasing_id())
                     .checkpoint(eager=True))
    # Rows before each value inside its own sorted slice (a slice is one
    # range partition, never a whole group).
    within = Window.partitionBy(*group_cols, "_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    stats = tagged.groupBy(*group_cols, "_part").agg(F.sum("_c").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
                  .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*group_cols)).cast("long"))
                  .drop("_cnt"))
    # One row per group and partition: bounded by groups x partitions.
    runs = tagged.join(F.broadcast(stats), group_cols + ["_part"])
    return runs.select(*group_cols, value_col, "_c",
                       (F.col("_offset") + F.col("_before") + F.lit(1)).cast("long").alias("first_rank"), "n")


def running_max(df: DataFrame, group_cols, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the largest ``value_col`` of the rows up to each one, in rising ``order_col``, within its group.

    ``order_col`` has each value once in a group. As in ``rank_runs``, the rows
    are sorted globally and each sorted slice starts from the maximum of the
    slices before it, so no group is held by one task.
    """
    group_cols = list(group_cols)
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*group_cols, order_col).withColumns({
        "_part": F.spark_partition_id(), "_local": F.monotonically_increasing_id()}).checkpoint(eager=True))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = (tagged.groupBy(*group_cols, "_part").agg(F.max(value_col).alias("_most"))
              .withColumn("_before", F.max("_most").over(before)).drop("_most"))
    within = F.max(value_col).over(Window.partitionBy(*group_cols, "_part").orderBy("_local"))
    # One row per group and partition: bounded by groups x partitions.
    return (tagged.withColumn("_within", within).join(F.broadcast(slices), group_cols + ["_part"])
            .withColumn(out_col, F.greatest("_within", "_before")).select(*df.columns, out_col))


def rank_within_groups(df: DataFrame, group_cols, value_col: str,
                       descending: bool = True, rank_col: str = "rank",
                       count_col: str = "n", chunk: int = RUN_CHUNK) -> DataFrame:
    """Exact 1-based rank of each row in its group, plus the group size.

    Rows with equal values get consecutive ranks in an arbitrary order, so
    the pair (rank, value) is exact.  ``value_col`` must not be NULL or NaN.
    Each run of equal values is expanded in slices of at most ``chunk``
    ranks, and the slices are spread over tasks before expansion.
    Output: the group columns, the value, ``rank`` (long) and ``n`` (long).
    """
    group_cols = list(group_cols)
    runs = rank_runs(df, group_cols, value_col, descending)
    slices = runs.withColumn("_slice", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / F.lit(chunk)).cast("long"))))
    slices = slices.repartition(*group_cols, value_col, "_slice")
    start = F.col("first_rank") + F.col("_slice") * F.lit(chunk)
    length = F.least(F.lit(chunk).cast("long"), F.col("_c") - F.col("_slice") * F.lit(chunk))
    ranks = slices.select(*group_cols, value_col, F.col("n").alias(count_col),
                          F.explode(F.sequence(start, start + length - F.lit(1))).alias(rank_col))
    return ranks.select(*group_cols, value_col, F.col(rank_col).cast("long").alias(rank_col), count_col)


def uniform_expected(rank: Column, n: Column) -> Column:
    """-log10 of the expected p at ``rank`` of ``n`` under a uniform null.

    Plotting positions (i - a) / (n + 1 - 2a) with a = 3/8 for n <= 10 and
    1/2 otherwise.
    """
    a = F.when(n <= F.lit(10), F.lit(0.375)).otherwise(F.lit(0.5))
    return F.lit(0.0) - F.log10((rank.cast("double") - a) / (n.cast("double") + F.lit(1.0) - F.lit(2.0) * a))

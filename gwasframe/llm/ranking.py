"""Ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep


def rank_in_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with a ``rank`` from 0, gapless within each ``key``, and the groups' sizes.

    The rows are written once, each with the task that wrote it. A row's rank
    is its place among the group's rows of that task plus the rows of earlier
    tasks, so one group spreads over as many tasks as wrote it.  The order
    within a group is arbitrary but fixed.  ``df`` must not use the names
    ``task``, ``row``, ``first`` and ``rank``.
    """
    rows = keep(df.withColumns({"task": F.spark_partition_id(),
                                "row": F.monotonically_increasing_id()}), "ranked")
    per_task = rows.groupBy(key, "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select(key, "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(key, "task").orderBy("row")) - 1
    ranked = (rows.withColumn("rank", place).join(first, [key, "task"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("task", "row", "first"))
    return ranked, per_task.groupBy(key).agg(F.sum("n").alias("n"))

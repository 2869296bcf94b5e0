"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep


def _towards_least(edges: DataFrame, *, larger_only: bool) -> DataFrame:
    """Point neighbours of every node at the least id in its neighbourhood.

    With ``larger_only`` each node redirects its larger neighbours; otherwise
    it redirects its smaller neighbours and itself.
    """
    if larger_only:
        near = edges.union(edges.select("low", "high"))
        near = near.toDF("node", "other")
    else:
        near = edges.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("m")).select(
        F.col("node").alias("least_of"), F.least("node", "m").alias("least"))
    joined = near.join(least, near.node == least.least_of)
    if larger_only:
        return joined.where("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low"))
    return (joined.select(F.explode(F.array("other", "node")).alias("high"),
                          F.col("least").alias("low"))
            .where("high > low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` except each component's least.

    ``edges`` has two long columns, the larger id first.  The component is
    named by its least id.  Each round redirects larger, then smaller
    neighbours to the least id near them, until every component is a star;
    the number of rounds grows with the logarithm of the longest path.  A
    round shuffles edges only, and adaptive execution can split the join for
    a node that has very many of them.
    """
    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    stars = keep(edges.toDF("high", "low").where("high > low").distinct(), "edges")
    before = mark(stars)
    while before[0]:
        stars = keep(_towards_least(_towards_least(stars, larger_only=True),
                                    larger_only=False).distinct(), "edges")
        after = mark(stars)
        if after == before:
            break
        before = after
    return stars.toDF("node", "component")

"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Texts and the shards' virtual nodes are hashed to points of a ring. A text
belongs to the next node clockwise; once that shard is full, its further rows
go on to the next one that has room. Equal texts share a point and so stay
together as far as shards have room for them. Which rows move on is planned
over the rows per point, a table of fixed size.
"""

from __future__ import annotations

import math

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.ranking import rank_in_groups
from gwasframe.llm.storage import read_table

RING_BITS = 12
VIRTUAL_NODES = 64
# Bytes that a row takes in a shard besides its text.
ROW_BYTES = 8


def ring_order(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(point, shard)`` of every virtual node, clockwise."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") >> (64 - RING_BITS), shard)
                  for shard in range(shards) for node in range(virtual_nodes))


def plan_shards(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple]:
    """``(point, first rank, rows, shard, first slot)``: where the rows of each point go.

    A shard takes ``1 + slack`` times the mean load at most. Without slack
    every shard is full in the end, so that loads differ by one row at most.
    """
    total = sum(counts.values())
    limit = [math.ceil(total * (1 + slack) / shards) if slack else (total + shards - 1 - s) // shards
             for s in range(shards)]
    ring, load, plan = ring_order(shards), [0] * shards, []
    for point in sorted(counts):
        rank, left = 0, counts[point]
        start = next((i for i, (at, _) in enumerate(ring) if at >= point), 0)
        for _, shard in ring[start:] + ring[:start]:
            take = min(left, limit[shard] - load[shard])
            if take:
                plan.append((point, rank, take, shard, load[shard]))
                load[shard], rank, left = load[shard] + take, rank + take, left - take
            if not left:
                break
    return plan


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slack: float = 0.0) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row.

    Slots number a shard's rows from 0 without gaps. A null text counts as
    empty; repeated rows each get a slot; an empty table gives an empty
    result. Other columns of ``docs`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RING_BITS).alias("point"))
    ranked, sizes = rank_in_groups(rows, "point")
    plan = plan_shards({r.point: r.n for r in sizes.collect()}, shards, slack)  # a row per point
    places = docs.sparkSession.createDataFrame(
        plan, "at long, first_rank long, rows long, shard int, first_slot long")
    return (ranked.join(F.broadcast(places), (F.col("point") == F.col("at"))
                        & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("first_rank") + F.col("rows")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` (ids unique) to one folder per shard, with each row's slot."""
    placed = assigned.select(F.col("doc_id").alias(id_col), "shard", "slot")
    docs.join(placed, id_col).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    assigned = assign_shards(read_table(spark, data_dir, "documents"), 24)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))

"""Prefix trie of conversations, summed up from the conversations themselves.

Conversations that begin alike share the nodes of their first turns. Each node
belongs to its member with the smallest id. A conversation's own nodes are thus
the last ones of its path, and every turn before them is one that it shares with a smaller id.
Once each conversation knows where its own nodes begin, all totals of a subtree are sums over
the node's members, so the number of shuffles doesn't depend on the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids are joined in ranges of 2 ** RANGE_BITS before they are hashed.
RANGE_BITS = 12
NO_IDS = hashlib.sha256().hexdigest()


def _digest(text: Column) -> Column:
    """128 bits of SHA-256 as text, so that different turns or prefixes don't meet."""
    return F.left(F.sha2(text, 256), F.lit(32))


def turn_sequences(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: a digest and the number of words of every turn, in order.

    Turns are ordered by ``turn_col``, null first, and ties by their digests. A null
    role or text counts as empty. ``conversations`` may list further ids, whose conversations have no turns.
    A conversation is one row, with some 60 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).isNotNull().alias("placed"), F.col(turn_col).alias("place"),
                    _digest(F.concat(F.length(role), F.lit(" "), role, text)).alias("turn"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(id_col).cast("long"), F.lit(None)))
    path = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["turn"].alias("turn"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(path.alias("path"))


def _paths(sequences: DataFrame) -> DataFrame:
    """``(conv_id, names, before)``: the nodes of every conversation from the root on, and the words before each.

    A name is a digest of all turns so far. ``before`` has one more number, that of all words.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, before = [], []
            for path in b.column(1).to_pylist():
                digest = hashlib.sha256()
                names.append([digest.digest()[:16]])
                for t in path:
                    digest.update(t["turn"].encode())
                    names[-1].append(digest.digest()[:16])
                before.append([0, *accumulate((t["words"] for t in path), initial=0)])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names, pa.list_(pa.binary())), pa.array(before, pa.list_(pa.int64()))],
                                             ["conv_id", "names", "before"])

    return sequences.select("conv_id", "path").mapInArrow(walk, "conv_id long, names array<binary>, before array<long>")


def _ids_digests(ends: DataFrame) -> DataFrame:
    """``(name, ids_sha256)``: SHA-256 of each name's ``conv_id`` in ascending order, between commas.

    Ids are joined in ranges, each of bounded size. Only their texts meet in
    one task, which reads them one after the other.
    """
    ranges = (ends.groupBy("name", F.shiftright("conv_id", RANGE_BITS).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for b in batches:
            done = []
            for key, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if key == name:
                    digest.update(b"," + ids.encode())
                    continue
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if name is not None:
            yield rows([(name, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["name", "ids_sha256"])

    return (ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "ids")
            .mapInArrow(run, "name binary, ids_sha256 string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """A row for every distinct beginning of the ``sequences``, from the root without turns.

    ``sequences`` are those of ``turn_sequences``, with a conv_id once. A node's members
    are the conversations that begin with its turns. The columns:
    ``conv_id`` the smallest member, ``depth``, ``parent_conv_id`` the parent's
    smallest member (root: null), ``n_convs`` members, ``n_children``,
    ``n_leaves`` childless nodes in the subtree (the node included),
    ``saved_tokens`` the words that the subtree's turns would take again if each
    member kept its own copy, and ``ends_sha256`` a digest of the members that
    end here. Without conversations there is no node.
    """
    paths = keep(_paths(sequences), "paths")
    last = F.size("names") - 1

    def steps(conversations: DataFrame, *columns: str, shared: Callable[[Column], Column] = lambda depth: F.lit(0)) -> DataFrame:
        """A row for each node of each conversation, with the words ``shared`` from its depth on."""
        step = F.transform("names", lambda name, depth: F.struct(
            name.alias("name"), F.get("names", depth - 1).alias("parent"), depth.alias("depth"), shared(depth).alias("shared")))
        return conversations.select("conv_id", last.alias("last"), *columns, F.inline(step))

    nodes = keep(steps(paths).groupBy("name", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("last").alias("longest")), "nodes")
    owners = nodes.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min("depth").alias("own"), F.bool_or(F.col("depth") == F.col("longest")).alias("leaf"))
    placed = (paths.join(owners, F.col("conv_id").eqNullSafe(F.col("owner")), "left")
              .withColumns({"own": F.coalesce("own", F.size("names")), "leaf": F.coalesce("leaf", F.lit(False))}))
    shared = steps(placed, "own", "leaf", shared=lambda depth: F.greatest(F.get("before", F.col("own")) - F.get("before", depth), F.lit(0)))
    trie = shared.groupBy("name", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count_if((F.col("depth") < F.col("last")) & (F.col("own") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum("shared").alias("saved_tokens"))

    ends = _ids_digests(paths.select(F.get("names", last).alias("name"), "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (trie.join(ends, "name", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ids_sha256", F.lit(NO_IDS)).alias("ends_sha256")))

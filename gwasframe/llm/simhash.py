"""SimHash near-duplicates: fingerprints linked by a self-join of a binary trie.

Two fingerprints within ``max_bits`` differing bits agree on at least one of
``max_bits + 1`` disjoint blocks of bits.  Every distinct fingerprint is
therefore dealt to one trie per block, with that block's bits first: the
tries' top nodes are exact matches and spread over the cluster, and below
them pairs of nodes are walked together, counting the bits in which they
differ and dropping a pair once it has too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.components import connected_components
from gwasframe.llm.storage import keep, read_table

BITS = 64
HASH_SEED = 42
# Fingerprints below one trie node that one task joins; larger nodes are dealt out again.
NODE_ROWS = 16_384
# Node pairs walked at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 18
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 text: bit i is set when over half of the shingle hashes have it.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent`` holds each member's root throughout."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def trie_links(codes: np.ndarray, tops: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Group sorted, distinct codes that are linked by steps of at most ``max_bits`` bits.

    ``tops`` are the first positions of the trie nodes at ``depth`` (codes
    below one node share their leading bits); nodes are joined only with
    themselves.  Returns for each position the first position of its group.

    A node is a range of positions.  A frontier of node pairs moves down a
    bit at a time: both halves of each node meet, halves that differ in the
    bit use up one of the allowed bits, and pairs beyond the budget go.
    """
    parent = np.arange(len(codes))
    ends = np.append(tops[1:], len(codes))
    some = ends - tops > 1
    lo, hi = tops[some], ends[some]
    ones: dict[int, np.ndarray] = {}
    stack = [(depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        if depth not in ones:
            bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a, a_end, b, b_end, used = pairs
        a_mid = a_end - (ones[depth][a_end] - ones[depth][a])
        b_mid = b_end - (ones[depth][b_end] - ones[depth][b])
        other = a != b  # a node paired with itself has its mixed halves once
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, used]),
            np.stack([a_mid, a_end, b_mid, b_end, used]),
            np.stack([a, a_mid, b_mid, b_end, used + 1]),
            np.stack([a_mid, a_end, b, b_mid, used + 1])[:, other]], axis=1)
        a, a_end, b, b_end, used = below
        single = (a_end - a == 1) & (b_end - b == 1)
        alive = (a_end > a) & (b_end > b) & (used <= max_bits) & ~(single & (a == b))
        last = alive & single
        close = np.bitwise_count(codes[a[last]] ^ codes[b[last]]) <= max_bits
        _unite(parent, a[last][close], b[last][close])
        if (alive & ~single).any():
            stack.append((depth + 1, below[:, alive & ~single]))
    return parent


def _turn(code: Column, kept: int, by: int) -> Column:
    """``code`` with the bits after the first ``kept`` rotated left by ``by``."""
    if by == 0:
        return code
    free = BITS - kept
    low = F.lit((1 << free) - 1 if free < BITS else -1)
    rest = code.bitwiseAND(low)
    turned = F.shiftleft(rest, by).bitwiseOR(F.shiftrightunsigned(rest, free - by)).bitwiseAND(low)
    return code.bitwiseAND(F.bitwise_not(low)).bitwiseOR(turned)


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``(high, low)`` that connect all fingerprints linked by ``max_bits`` or fewer bits.

    ``distinct`` has each fingerprint once with its representative id
    (``rep``).  Each task returns a spanning forest of the links it finds, at
    most one edge per fingerprint, so a group of very many similar
    fingerprints never turns into all its pairs.  A trie node with more than
    ``NODE_ROWS`` fingerprints is dealt out again by blocks of its remaining
    bits, until nodes are small enough.
    """
    def join_nodes(depth: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = None
            for b in batches:
                held = b if held is None else pd.concat([held, b], ignore_index=True)
                # The last node may go on in the next batch.
                last = (held["trie"] == held["trie"].iat[-1]) & (held["node"] == held["node"].iat[-1])
                cut = int(last.to_numpy().argmax())
                if cut:
                    yield links(held.iloc[:cut])
                    held = held.iloc[cut:].reset_index(drop=True)
            if held is not None and len(held):
                yield links(held)

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            trie, node = rows["trie"].to_numpy(), rows["node"].to_numpy()
            new = np.ones(len(rows), bool)
            new[1:] = (trie[1:] != trie[:-1]) | (node[1:] != node[:-1])
            codes = rows["code"].to_numpy().view(np.uint64)
            root = trie_links(codes, np.flatnonzero(new), depth, max_bits)
            at = np.flatnonzero(root != np.arange(len(rows)))
            rep = rows["rep"].to_numpy()
            a, b = rep[at], rep[root[at]]
            return pd.DataFrame({"high": np.maximum(a, b), "low": np.minimum(a, b)})
        return run

    blocks = max_bits + 1
    todo = distinct.select("rep", F.col("fingerprint").alias("code"), F.lit(0).cast("long").alias("trie"))
    depth, found = 0, []
    while True:
        width = (BITS - depth) // blocks
        todo = todo.select("rep", "trie", F.posexplode(F.array(
            *(_turn(F.col("code"), depth, i * width) for i in range(blocks)))).alias("block", "code"))
        depth += width
        todo = todo.select("rep", "code", (F.col("trie") * blocks + F.col("block")).alias("trie"),
                           F.shiftrightunsigned("code", BITS - depth).alias("node"))
        heavy = keep(todo.groupBy("trie", "node").count().where(F.col("count") > NODE_ROWS)
                     .drop("count"), "heavy-nodes")
        some_heavy = not heavy.isEmpty()
        light = todo.join(heavy, ["trie", "node"], "left_anti") if some_heavy else todo
        # Unsigned order within a node is signed order with the first bit turned.
        found.append(light.repartition("trie", "node")
                     .sortWithinPartitions("trie", "node", F.col("code").bitwiseXOR(F.lit(-(1 << 63))))
                     .mapInPandas(join_nodes(depth), "high long, low long"))
        if not some_heavy:
            break
        todo = todo.join(heavy, ["trie", "node"], "left_semi").select("rep", "code", "trie")
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; the component is the smallest doc_id reachable over
    links, the document's own included.  Other columns of ``docs`` are
    ignored, whatever their names.

    Null and empty texts, and texts of white space only, have fingerprint 0
    and link like any other.  Rows that repeat a doc_id each give a row; a
    document without links is its own component; a row without doc_id takes
    part through its fingerprint but never names a component.  An empty
    table gives an empty result.
    """
    prints = keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct")
    named = connected_components(fingerprint_links(distinct.where("rep IS NOT NULL"), max_bits))
    groups = (distinct.join(named, distinct.rep == named.node, "left")
              .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: each component keeps its smallest doc_id.

    All columns stay.  Rows that repeat a doc_id are one document and stay or
    go together; rows without doc_id stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")

"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

A vector is turned by a random rotation and kept as the signs of its
components, its length, and how well the signs point along it. Those give an
estimate of the inner product with any query and a bound on its error; only
vectors that the bound leaves in the running are compared exactly. The error
falls with the root of the number of signs, so short vectors are filled up
with zeros before they are turned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep, read_table

# Numbers in a block of candidates (4 MB), queries that meet it at once, and how many of them are estimated together.
BLOCK_VALUES = 1 << 19
BLOCK_QUERIES = 512
ESTIMATED_QUERIES = 128
# Signs that a vector is kept as, if it hasn't more components than that.
LEAST_SIGNS = 256
# Standard deviations of an estimate's error that the bound allows for.
BOUND_DEVIATIONS = 5
BLOCK = "dim int, ids binary, vectors binary, codes binary, norms binary, aligned binary"


class Rotations(dict):
    """By dimension, the random rotation that all vectors of it share, without its rows for the zeros."""

    def __missing__(self, dim: int) -> np.ndarray:
        signs = max(dim, LEAST_SIGNS)
        q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((signs, signs)))
        self[dim] = (q * np.sign(np.diag(r)))[:dim]
        return self[dim]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs after rotation, norms, and the cosine between each vector and its signs."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = (vectors / norms[:, None]).astype(np.float32) @ rotation.astype(np.float32)
    codes = np.packbits(turned > 0, axis=1)
    aligned = np.abs(turned, out=turned).sum(axis=1, dtype=np.float64) / np.sqrt(rotation.shape[1])
    return codes, norms, aligned


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            codes: np.ndarray, norms: np.ndarray, aligned: np.ndarray,
            rotation: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its ``k`` best other vectors of a block: ``(query id, ids, inner products)``."""
    count = rotation.shape[1]
    signs = np.unpackbits(codes, axis=1, count=count).astype(np.float32)
    signs -= 0.5
    signs *= (2 * norms / aligned / np.sqrt(count))[:, None].astype(np.float32)
    spread = norms * np.sqrt(np.maximum(0, 1 / aligned**2 - 1) / max(1, count - 1)) * BOUND_DEVIATIONS
    spread += norms * 1e-6  # estimates have single precision
    lengths = np.linalg.norm(queries, axis=1)
    turned = (queries @ rotation).astype(np.float32)
    estimates = (estimate for at in range(0, len(turned), ESTIMATED_QUERIES)
                 for estimate in turned[at:at + ESTIMATED_QUERIES] @ signs.T)
    for query, own, estimate, length in zip(queries, query_ids, estimates, lengths):
        others = ids != own
        at = np.flatnonzero(others)
        if len(at) > k:
            rounding = length * norms.max() * 1e-12
            most = np.where(others, estimate + spread * length, -np.inf)
            first = min(len(at), k + len(at) // 64)
            likely = np.argpartition(most, -first)[-first:]
            products = vectors.take(likely, axis=0) @ query
            least = np.partition(products, -k)[-k] - rounding  # k vectors reach it, so anything below is out
            most[likely] = np.inf
            at = np.flatnonzero(~(most < least))
            products = vectors.take(at, axis=0) @ query
            at = at[~(products < np.partition(products, -k)[-k] - rounding)]
        scores = (vectors[at] * query).sum(axis=1)  # equal vectors get equal scores, unlike in a matrix product
        best = np.lexsort((ids[at], -scores))[:k]
        yield own, ids[at][best], scores[best]


def _blocks(vectors: DataFrame, rows_at_once: int | None) -> DataFrame:
    """Vectors that can take part, many to a row; each row holds vectors of one dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rotations = defaultdict(list), Rotations()
        for b in batches:
            b = b.filter(pc.and_(pc.is_valid(b.column(0)), pc.is_valid(b.column(1))))
            sizes = pc.list_value_length(b.column(1)).to_numpy(zero_copy_only=False)
            for dim in np.unique(sizes[sizes > 0]).tolist():
                part = b.take(pa.array(np.flatnonzero(sizes == dim)))
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
                held[dim].append((part.column(0).to_numpy()[good], values[good]))
                size = rows_at_once or max(1, BLOCK_VALUES // dim)
                if sum(len(ids) for ids, _ in held[dim]) >= size:
                    yield from block(held.pop(dim), size, rotations[dim])
        for dim, parts in held.items():
            yield from block(parts, rows_at_once or max(1, BLOCK_VALUES // dim), rotations[dim])

    def block(parts: list[tuple], size: int, rotation: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, values = (np.concatenate(x) for x in zip(*parts))
        for at in range(0, len(ids), size):
            rows = values[at:at + size].astype(np.float64, copy=False)
            columns = [ids[at:at + size].astype(np.int64), rows, *encode(rows, rotation)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(rotation)], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                names=["dim", "ids", "vectors", "codes", "norms", "aligned"])

    return vectors.mapInArrow(run, BLOCK)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest among all ``vectors``.

    Nearest is the largest inner product in double precision, ties go to the
    smaller id. A vector with the query's own id is no candidate. Null and
    zero vectors, and vectors with null or non-finite components, take no
    part, nor do rows without id; vectors of different length don't meet.
    Repeated rows are candidates each, but a repeated query is asked once (with
    the smallest of its vectors, if they differ). The error bound holds for all but
    about one in a million candidates; the rest of the search is exact.

    All queries meet all vectors block by block: each pair of blocks is one
    row of work and returns ``k`` rows a query.
    """
    def columns(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))

    once = columns(queries).groupBy("id").agg(F.min("v").alias("v"))
    asked = keep(_blocks(once, BLOCK_QUERIES).select(
        F.col("dim").alias("query_dim"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "queries")
    index = keep(_blocks(columns(vectors), None), "codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = Rotations()
        for b in batches:
            for i in range(b.num_rows):
                row = {name: b.column(name)[i].as_py() for name in b.schema.names}
                if row["dim"] == row["query_dim"]:
                    yield search(row, rotations[row["dim"]])

    def search(row: dict, rotation: np.ndarray) -> pa.RecordBatch:
        dim, ids = row["dim"], np.frombuffer(row["ids"], np.int64)
        found = list(nearest(
            np.frombuffer(row["queries"]).reshape(-1, dim), np.frombuffer(row["query_ids"], np.int64),
            np.frombuffer(row["vectors"]).reshape(-1, dim), ids,
            np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1),
            np.frombuffer(row["norms"]), np.frombuffer(row["aligned"]), rotation, k))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]), pa.int64()),
             pa.array(np.concatenate([x for _, x, _ in found]), pa.int64()),
             pa.array(np.concatenate([x for _, _, x in found]), pa.float64())],
            names=["query_id", "vec_id", "score"])

    near = index.crossJoin(asked).mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)

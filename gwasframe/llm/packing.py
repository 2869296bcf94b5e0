"""Best-fit packing of tokenized documents into training sequences.

The packing is planned over the histogram of piece lengths, which has at most
one entry per length however many documents there are. The pieces of a
length are interchangeable, so each then takes the planned slot of its rank
among them.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.ranking import rank_in_groups
from gwasframe.llm.storage import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How the byte-pair vocabulary splits text into words.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for text in which no two white-space characters meet; the missing
# look-ahead makes it half as fast again.
WORDS_SINGLE_SPACED = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Tokens sent back to Spark at once.
TOKENS_AT_ONCE = 1 << 21


class Slots(NamedTuple):
    """Places for the pieces of one length whose ranks start at ``first_rank``.

    Every sequence from ``first_sequence`` on takes ``per_sequence`` of them,
    side by side from ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: each length goes where it leaves the least room.

    Sequences with the same free space are kept as ranges, so a step places a
    whole range at once.  The plan's size depends on the number of distinct
    lengths, not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, sequences)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        spaces = sorted(room)
        for free in [*spaces[bisect_left(spaces, length):], None]:
            if not left:
                break
            if free is None:  # nothing fits any more: open new sequences
                free = capacity
                count = -(-left // (capacity // length))
                ranges, opened = [(opened, count)], opened + count
            else:
                ranges = room.pop(free)
            per = free // length
            for at, (first, count) in enumerate(ranges):
                if not left:
                    room.setdefault(free, []).extend(ranges[at:])
                    break
                placed = min(left, count * per)
                plan.append(Slots(length, rank, placed, first, per, capacity - free))
                full, rest = divmod(placed, per)
                for start, n, taken in ((first, full, per), (first + full, int(rest > 0), rest),
                                        (first + full + int(rest > 0), count - full - int(rest > 0), 0)):
                    if n and free > taken * length:
                        room.setdefault(free - taken * length, []).append((start, n))
                left, rank = left - placed, rank + placed
    return plan


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, tokens)``: every document's ids in pieces that fit.

    A document is its text's ids followed by one end-of-document id.  Only a
    longer one is cut, into full pieces after a first one that may be shorter.
    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  A
    null text counts as empty.  ``tokenizer_dir`` (by default the environment
    variable ``TOKENIZER_DIR``) is read on the driver only.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in vocabulary.splitlines())}
        exact, quick = (tiktoken.Encoding("bpe", pat_str=words, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL_TOKENS)
                        for words in (WORDS, WORDS_SINGLE_SPACED))
        spaces = re.compile(r"\s\s")
        rows: list[tuple] = []
        size = 0
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                text = text or ""
                ids = (exact if spaces.search(text) else quick).encode_to_numpy(text, allowed_special="all")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, i, at, end - at, ids[at:end].tobytes())
                         for i, (at, end) in enumerate(zip(cuts, cuts[1:]))]
                size += len(ids)
                if size >= TOKENS_AT_ONCE:
                    yield table(rows)
                    rows, size = [], 0
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["doc_id", "piece", "start", "length", "tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, tokens binary"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Needs a ``length`` from 1 to ``capacity``; the other columns go along, so
    leave out wide ones that the result doesn't need.  An empty table gives
    an empty result.
    """
    ranked, sizes = rank_in_groups(pieces, "length")
    plan = plan_slots({r.length: r.n for r in sizes.collect()}, capacity)  # a row per length
    slots = pieces.sparkSession.createDataFrame(
        plan, "slot_length long, first_rank long, pieces long, first_sequence long, per_sequence long, at long")
    place = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                        & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
            .withColumns({
                "sequence_id": F.col("first_sequence") + F.floor(place / F.col("per_sequence")),
                "offset": F.col("at") + place % F.col("per_sequence") * F.col("length")})
            .drop("rank", *slots.columns))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, tokens)``: the packed pieces' ids joined in order, ready for training."""
    parts = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "tokens"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["tokens"]))
    return parts.select("sequence_id", joined.alias("tokens"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``packed_documents`` for any table of documents."""
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(pieces)

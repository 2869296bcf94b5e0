"""Alignment of two tokenizers over the same text.

Only texts that both tokenizers keep byte for byte are aligned, so the bytes a
token decodes to tell where it ends, also inside a character. Where tokens of
both end at the same byte, a group of tokens ends; tokens whose bytes overlap
are linked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.storage import blocks, keep, read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Characters of text from which on a block of documents is closed.
BLOCK_CHARACTERS = 4_000_000
# Stretches of text encoded at once.
ENCODED_AT_ONCE = 20_000
# A blank and what follows, up to the next blank that comes right after a word.
# No token of either kind crosses such a blank, so each stretch is aligned alone.
STRETCH = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*")
# What stands before a written id tells what begins there: a text, a group, its second half, or nothing new.
MARKS = "\n;|,"
flat = chain.from_iterable
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "block long, links binary, times binary, pairs array<long>, holders array<long>")


def stretches(text: str | None) -> list[str]:
    """A blank and the text, in pieces that hold whole tokens; none if the text is missing or empty."""
    if not text:
        return []
    text = f" {text}"
    found = STRETCH.findall(text)
    if found:
        found[-1] += text[sum(map(len, found)):]  # white space at the end goes with the last word
    return found or [text]


def _numbers(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int64)


def written_ids(n: int) -> list[str]:
    """The ids below ``n``, each after every one of ``MARKS``."""
    return [f"{mark}{i}" for i in range(n) for mark in MARKS]


class Tokens:
    """One tokenizer's tokens of texts read as one: ids, the byte where each ends, and tokens per text."""

    def __init__(self, ids: np.ndarray, text_ends: np.ndarray, sizes: np.ndarray):
        """``sizes`` are the bytes of each id of the vocabulary."""
        self.ids = ids
        self.ends = np.cumsum(sizes[ids])
        self.counts = np.diff(np.searchsorted(self.ends, text_ends, side="right"), prepend=0)


class Alignments:
    """Alignments of many texts.

    ``groups`` writes each text's groups as ``a1,a2|b1;a3|b2``. ``links`` holds
    ``a << 32 | b`` for every overlap, one text after the other. ``counts`` has
    each text's numbers of tokens of both kinds, groups and links. ``written``
    are all ids as ``written_ids`` lists them.
    """

    def __init__(self, a: Tokens, b: Tokens, written: list[str]):
        def per_text(places: np.ndarray) -> np.ndarray:
            return np.bincount(text_of[np.searchsorted(a.ends, places)], minlength=len(a.counts))

        text_of = np.repeat(np.arange(len(a.counts)), a.counts)
        places = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")  # merges what is sorted already
        twice = np.diff(places, prepend=-1) == 0
        cuts, both = places[~twice], places[twice]
        self.links = a.ids[np.searchsorted(a.ends, cuts)] << 32 | b.ids[np.searchsorted(b.ends, cuts)]
        self.counts = np.stack([a.counts, b.counts, per_text(both), per_text(cuts)], axis=1)

        groups = [np.searchsorted(both, tokens.ends) for tokens in (a, b)]
        first, second = (np.diff(group, prepend=-1) > 0 for group in groups)
        mark = np.where(first, MARKS.index(";"), MARKS.index(","))
        mark[np.cumsum(a.counts) - a.counts] = MARKS.index("\n")
        marks = np.concatenate([mark, np.where(second, MARKS.index("|"), MARKS.index(","))])
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        ids = (np.concatenate([a.ids, b.ids]) * len(MARKS) + marks)[order]
        self.groups = "".join(map(written.__getitem__, ids.tolist())).split("\n")[1:]


class Aligner:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        # Byte-level tokens write printable Latin-1 bytes as themselves and the others as the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printed}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
        self.a_bytes = [bytes(map(byte_of.get, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        self.written = written_ids(max(len(self.a_bytes), len(self.b_bytes)))

    def align(self, texts: list[str]) -> tuple[list[Alignments], list[bool]]:
        """Alignments of texts that begin with a blank, and which texts both tokenizers keep byte for byte.

        The alignments leave out the other texts; those are searched for by halves.
        """
        a = self.a.encode("".join(texts), add_special_tokens=False).ids
        # The pieces of blanks could grow together where a text ends in white space, so line ends stand between the texts.
        lines = "\n".join(texts)
        b = self.b.encode(lines[1:])  # adds the first blank itself
        if (b"".join(map(self.a_bytes.__getitem__, a)) == "".join(texts).encode()
                and b"".join(map(self.b_bytes.__getitem__, b)) == lines.encode()):
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            text_ends = np.cumsum([len(text.encode()) for text in texts])
            ends, breaks = np.cumsum(self.b_sizes[b]), text_ends[:-1] + np.arange(1, len(texts))
            between = np.searchsorted(ends, breaks)
            if (ends[between] == breaks).all() and (self.b_sizes[b[between]] == 1).all():
                tokens = Tokens(a, text_ends, self.a_sizes), Tokens(np.delete(b, between), text_ends, self.b_sizes)
                return [Alignments(*tokens, self.written)], [True] * len(texts)
        if len(texts) == 1:
            return [], [False]
        halves = [self.align(half) for half in (texts[:len(texts) // 2], texts[len(texts) // 2:])]
        return [x for found, _ in halves for x in found], [x for _, kept in halves for x in kept]


def aligned_block(aligner: Aligner, block: int, docs: list[tuple]) -> pa.RecordBatch:
    """Rows of ``align`` for one block of ``(doc_id, text)``."""
    parts = [stretches(text) for _, text in docs]
    texts = [*dict.fromkeys(flat(parts))]
    number = dict(zip(texts, range(len(texts))))
    found, kept = [], []
    for at in range(0, len(texts), ENCODED_AT_ONCE):
        alignments, good = aligner.align(texts[at:at + ENCODED_AT_ONCE])
        found += alignments
        kept += good
    kept = np.array(kept, bool)
    place = np.cumsum(kept) - 1  # of a text among those kept
    counts = np.concatenate([np.empty((0, 4), np.int64), *(x.counts for x in found)])
    groups = [g for x in found for g in x.groups]
    pairs, codes = np.unique(np.concatenate([np.empty(0, np.int64), *(x.links for x in found)]), return_inverse=True)

    parts = [place[p] if kept[p].all() else p[:0] for p in (_numbers(map(number.__getitem__, p)) for p in parts)]
    text, doc = np.concatenate(parts), np.repeat(np.arange(len(docs)), [*map(len, parts)])
    sums = [np.bincount(doc, counts[text, k], len(docs)).astype(np.int64) for k in range(4)]
    # All documents' links one after the other, then each document's different ones.
    n = counts[text, 3]
    begins = np.cumsum(counts[:, 3]) - counts[:, 3]
    links = codes[np.arange(n.sum()) + np.repeat(begins[text] - np.cumsum(n) + n, n)]
    links, times = np.unique(np.repeat(doc, n) * max(1, len(pairs)) + links, return_counts=True)
    cuts = np.searchsorted(links, np.arange(1, len(docs)) * max(1, len(pairs)))
    links %= max(1, len(pairs))
    others = [None] * (len(docs) - 1)
    columns = [[d for d, _ in docs], *sums, [";".join(map(groups.__getitem__, p.tolist())) for p in parts],
               [block] * len(docs), *([x.tobytes() for x in np.split(y.astype("<u4"), cuts)] for y in (links, times)),
               [pairs, *others], [np.bincount(links, minlength=len(pairs)), *others]]
    kinds = [*[pa.int64()] * 5, pa.string(), pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 2]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[field.split()[0] for field in SCHEMA.split(", ")])


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token groups, and its links in blocks of documents.

    ``groups`` lists each group's ids by the byte-level tokenizer, a bar, and
    those by the piece tokenizer: ``a1,a2|b1;a3|b2,b3``. A document is read with
    a blank before its text, and strings of special tokens in it are plain text.
    One whose text is null, empty or not kept byte for byte by a tokenizer has
    no tokens: zero counts and empty ``groups``. Repeated rows each count.

    ``links`` and ``times`` are 32-bit numbers: which of its block's ``pairs``
    a document links, and how often. The first document of a block carries the
    ``pairs`` (``a << 32 | b``, ascending) and in ``holders`` how many of the
    block's documents link each. ``tokenizer_dir`` (by default the environment
    variable ``TOKENIZER_DIR``) is read on the driver only.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as f:
        byte_vocabulary = f.read()
    with open(os.path.join(folder, PIECE_VOCABULARY), "rb") as f:
        piece_vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(byte_vocabulary, piece_vocabulary)
        for number, rows in enumerate(blocks(batches, BLOCK_CHARACTERS), TaskContext.get().partitionId() << 32):
            yield aligned_block(aligner, number, rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, which must be kept, with ``n_best`` and ``count_sum`` for its links.

    A pair of ids counts once for every document that links it. ``count_sum``
    adds the counts of a document's links; ``n_best`` is how many of them have
    the highest count that their first id reaches with any other. Blocks send
    each pair once to be counted and get the counts back, so a pair that all
    documents share costs one row a block.
    """
    held = (aligned.where("pairs IS NOT NULL").select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
            .select(F.col("block").alias("held_in"), F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n")))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))  # a row an id of the vocabulary
    scores = counts.join(F.broadcast(most), "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = held.select("held_in", "pair").join(scores, "pair")
    plain = [c for c in aligned.columns if c not in ("block", "links", "times", "pairs", "holders")]

    def add(docs: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        count, best = (known[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = [(int(times @ best[links]), int(times @ count[links])) for links, times in (
            [np.frombuffer(x, "<u4").astype(np.int64) for x in row]
            for row in zip(docs["links"].to_pylist(), docs["times"].to_pylist()))]
        n_best, count_sum = zip(*sums)
        return (docs.select(plain).append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(plain).schema)
    return (aligned.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("held_in"))
            .applyInArrow(add, f"{schema}, n_best long, count_sum long"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' tokens match in every document, with a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align(read_table(spark, data_dir, "documents")).withColumn("groups_sha256", digest).drop("groups")
    return score_links(keep(aligned, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

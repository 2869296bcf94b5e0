"""A byte-level language model by context-tree weighting, learned from all texts and scoring all texts.

A byte is eight binary decisions, and each decision is predicted from the last
0, 1, ... bytes. Every context estimates it from its own counts after
Krichevsky and Trofimov, and a context's estimate is mixed with those of the
longer contexts below it by how well each has described the corpus. All counts follow
from how often each run of bytes occurs, so texts are read once to count runs and
once to add up what the model says about them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.storage import blocks, keep, read_table

# Bytes of the longest context, from 3 to 6.
DEPTH = 5
# Characters of text from which on a block of documents is closed.
BLOCK_CHARACTERS = 8_000_000
# Contexts of fewer bytes than this are weighed together.
TOP = 3
# Parts that the runs, and likewise the words, of all texts are dealt into.
PARTS = 1024
# Runs weighed at once, about.
WEIGHED = 50_000
# Stands for the end of a text among its words.
END = -(1 << 63)


def runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` bytes before it, as one number, and where each text's begin.

    Zero bytes stand before a text, and one is read at its end.
    """
    gap = bytes(depth)
    stream = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    numbers = np.zeros(len(stream) - depth, np.int64)
    for k in range(depth + 1):
        numbers <<= 8
        numbers |= stream[k:len(stream) - depth + k]
    begins = np.cumsum(sizes + depth) - sizes - depth
    read = np.repeat(begins, sizes + 1) + _count_within(sizes + 1)
    return numbers[read], np.cumsum(sizes + 1) - sizes - 1


def _count_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A negative number for every word, from 63 bits of its hash, and one for the end of each text; and where each text's begin."""
    lists = [[~(xxhash.xxh3_64_intdigest(w) >> 1) for w in t.split()] + [END] for t in texts]
    sizes = np.array([*map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), np.cumsum(sizes) - sizes


def _encoded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of every value among the different ones, and these."""
    found = values.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _spread(keys: np.ndarray) -> np.ndarray:
    """A number below 2 ** 24 for each run, the same for those that share the last bytes of their context."""
    return ((keys >> 8 & 256**TOP - 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)


def _turned(keys: np.ndarray, depth: int, back: bool = False) -> np.ndarray:
    """Runs with the last bytes of their context in front, so that those of one part lie close together; or turned back."""
    older = 8 * (depth - TOP)
    first, second = (older, 8 * TOP) if back else (8 * TOP, older)
    context = keys >> 8
    return ((context & (1 << first) - 1) << second | context >> first) << 8 | keys & 255


def _asking_order(run_keys: np.ndarray, words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts and keys of different runs and words in the order in which a block asks for them, and that order."""
    part = np.concatenate([_spread(run_keys) % PARTS, PARTS + words % PARTS])
    keys = np.concatenate([_turned(run_keys, depth), words])
    order = np.lexsort((keys, part))
    return part[order], keys[order], order


def _counted(found: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers, and how often each occurs where ``learned`` holds."""
    (keys, _), (known, n) = (np.unique(x, return_counts=True) for x in (found, found[learned]))  # sorted, which is faster than hashed
    times = np.zeros(len(keys), np.int64)
    times[np.searchsorted(keys, known)] = n
    return keys, times


def _pieces(texts: list[bytes], learned: np.ndarray, depth: int) -> list[dict]:
    """The different runs and words of a block by part, and how often each occurs in the texts that are learned from."""
    (run_keys, run_times), (words, word_times) = (
        _counted(found, np.repeat(learned, np.diff(begins, append=len(found)))) for found, begins in (runs(texts, depth), word_keys(texts)))
    part, keys, order = _asking_order(run_keys, words, depth)
    times = np.concatenate([run_times, word_times])[order]
    parts, begins = np.unique(part, return_index=True)
    return [{"part": p, "size": end - begin, "keys": _packed(np.diff(keys[begin:end], prepend=0)), "times": _packed(times[begin:end])}
            for p, begin, end in zip(parts.tolist(), begins.tolist(), [*begins[1:].tolist(), len(keys)])]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, all their first bytes before all second ones and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.ChunkedArray, sizes: list[int]) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(p, 8 * n, codec="zstd"), np.uint8).reshape(8, n).T.copy().view(np.int64).ravel()
            for p, n in zip(packed.to_pylist(), sizes)]


def _merged(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys of all pieces, how often each occurs, and the place of every piece's keys among them."""
    sizes = pieces["size"].to_pylist()
    keys, which = np.unique(np.concatenate([np.cumsum(k) for k in _unpacked(pieces["keys"], sizes)]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate(_unpacked(pieces["times"], sizes)), len(keys)), which


def _answers(pieces: pa.Table, answers: np.ndarray) -> list:
    """Columns ``block``, ``part`` and ``answers``, those to the keys of all pieces one after the other."""
    begins = np.cumsum([0, *pieces["size"].to_pylist()])
    return [pieces["block"], pieces["part"], pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(answers))]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma(x) for x > 0, by Stirling's series seven steps further up."""
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
            - np.log(math.prod(x + k for k in range(7))))


class Contexts:
    """Decisions at contexts of one length.

    A decision's ``node`` is its context, then a one and the bits of the byte
    that are known. ``below`` is the log probability that the longer contexts give
    what was decided here (None: there are none). ``weighted`` is that of the mixture,
    and ``own`` this context's share in it.
    """

    def __init__(self, node: np.ndarray, ones: np.ndarray, zeros: np.ndarray, below: np.ndarray | None):
        self.node, self.ones, self.zeros = node, ones, zeros
        self.estimate = (ones + 0.5) / (ones + zeros + 1)
        self.weighted = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(ones + zeros + 1) - math.log(math.pi)
        self.own = np.ones(len(node))
        if below is not None:
            mixture = np.logaddexp(self.weighted, below) - math.log(2)
            self.own = np.exp(self.weighted - math.log(2) - mixture)
            self.weighted = mixture

    def shortened(self, length: int) -> tuple[np.ndarray, ...]:
        """Node, ones, zeros and ``below`` of the contexts cut to their last ``length`` bytes."""
        node, which = np.unique(self.node & (256 ** (length + 1) - 1), return_inverse=True)
        return node, *(np.bincount(which, x, len(node)) for x in (self.ones, self.zeros, self.weighted))

    def mixed(self, length: int, shorter: np.ndarray, settled: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """What contexts up to this length say: the settled part, the share left to longer ones, and the last estimate.

        The arguments say the same of contexts of ``length`` bytes. A context
        without any decision says nothing.
        """
        at = np.searchsorted(shorter, self.node & (256 ** (length + 1) - 1))
        seen = self.ones + self.zeros > 0
        return (self.node, settled[at] + np.where(seen, left[at] * self.own * self.estimate, 0),
                left[at] * np.where(seen, 1 - self.own, 1), np.where(seen, self.estimate, last[at]))


def _upwards(deepest: Contexts, lengths: range) -> list[Contexts]:
    """The contexts of each of the falling ``lengths`` above the deepest ones, the shortest first."""
    found = [deepest]
    for length in lengths:
        found.insert(0, Contexts(*found[0].shortened(length)))
    return found


def _decisions(numbers: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Eight rows: the node of each run's decisions, and the bits decided."""
    k = np.arange(8)[:, None]
    return (numbers >> 8) << 8 | ((numbers & 255) | 256) >> (8 - k), numbers >> (7 - k) & 1


def train(pieces: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(block, part, answers)``: the log10 probability of the last byte of each run after the others.

    ``pieces`` has packed runs of ``depth`` bytes and one more (``keys``), and how often (``times``,
    also 0) each occurs in the texts to learn from. A block's answers are in the order of its keys. Contexts that
    these texts don't have leave the prediction to the next shorter one.

    Runs that share the last three bytes of their context, at most 256 ** (depth - 2), are in one part and
    weighed together. Contexts of up to two bytes, of which there are at most 256 ** 3 decisions, are weighed in another task.
    """
    def weigh(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, list[Contexts], np.ndarray, np.ndarray]]:
        share = _spread(keys) // PARTS % (len(keys) // WEIGHED + 1)
        for at in (np.flatnonzero(share == x) for x in np.unique(share)):
            nodes, bits = _decisions(keys[at], depth)
            node, which = np.unique(nodes, return_inverse=True)
            times = np.broadcast_to(n[at], nodes.shape)
            ones, zeros = (np.bincount(which.ravel(), (times * x).ravel(), len(node)) for x in (bits, 1 - bits))
            yield at, _upwards(Contexts(node, ones, zeros, None), range(depth - 1, TOP - 1, -1)), which.reshape(nodes.shape), bits

    def upper(key: tuple, pieces: pa.Table) -> pa.Table:
        keys, n, _ = _merged(pieces)
        sums = [np.concatenate(x) for x in zip(*(levels[0].shortened(TOP - 1) for _, levels, _, _ in weigh(_turned(keys, depth, back=True), n)))]
        return pa.table([[key[0].as_py()] * len(sums[0]), *sums], names=["at", "node", "ones", "zeros", "below"])

    def top(nodes: pa.Table) -> pa.Table:
        order = np.argsort(nodes["node"].to_numpy())
        levels = _upwards(Contexts(*(nodes[c].to_numpy()[order] for c in ("node", "ones", "zeros", "below"))), range(TOP - 2, -1, -1))
        first = levels[0]
        mixed = first.node, first.own * first.estimate, 1 - first.own, first.estimate
        for length, level in enumerate(levels[1:]):
            mixed = level.mixed(length, *mixed)
        return pa.table(list(mixed), names=["node", "settled", "left", "last"])

    def lower(pieces: pa.Table, mixed: pa.Table) -> pa.Table:
        order = np.argsort(mixed["node"].to_numpy())
        short = tuple(mixed[c].to_numpy()[order] for c in ("node", "settled", "left", "last"))
        keys, n, asked = _merged(pieces)
        scores = np.empty(len(keys))
        for at, levels, which, bits in weigh(_turned(keys, depth, back=True), n):
            mixed = short
            for length, level in enumerate(levels, TOP - 1):
                mixed = level.mixed(length, *mixed)
            one = (mixed[1] + mixed[2] * mixed[3])[which]
            scores[at] = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)
        return pa.table(_answers(pieces, scores[asked]), names=["block", "part", "answers"])

    sums = keep(pieces.groupBy("part").applyInArrow(upper, "at long, node long, ones double, zeros double, below double"), "contexts")
    short = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("ones", "zeros", "below")))
    mixed = short.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(top, "node long, settled double, left double, last double")
    return (pieces.groupBy("part").cogroup(sums.select("at", "node").join(mixed, "node").groupBy("at"))
            .applyInArrow(lower, "block long, part long, answers array<double>"))


def _count_words(pieces: pa.Table) -> pa.Table:
    """How often each word occurs in the texts learned from; the first row also has the sum and how many there are."""
    _, n, asked = _merged(pieces)
    others = [0] * (len(pieces) - 1)
    return pa.table([*_answers(pieces, n[asked]), [int(n.sum()), *others], [int((n > 0).sum()), *others]],
                    names=["block", "part", "answers", "total", "different"])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = DEPTH) -> DataFrame:
    """Every document's log10 probability by the model, and by single words for comparison.

    The model learns from the rows where ``learn`` holds (null: not). A-Z are
    lower-cased; a null text counts as empty, and repeated rows each count. The columns:
    ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in the texts learned from), ``train_tokens`` (how many those have), ``base_score`` (by
    the smoothed frequency of each word), ``score``, and ``bits_per_byte`` of the model's code.

    Documents are dealt into blocks. A block sends each different word and run
    of bytes once and gets back what the corpus says about it, so that no
    word is too frequent for a task and no table has to fit into one. Both travel as lists in the
    same order, so answers need no keys. Words are told apart by 63 bits of a hash.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in enumerate(blocks(batches, BLOCK_CHARACTERS), TaskContext.get().partitionId() << 32):
            texts = [(t or "").encode().lower() for _, _, t in rows]
            learned = np.array([x for _, x, _ in rows])
            columns = [[number] * len(rows), [d for d, _, _ in rows], learned, texts, [_pieces(texts, learned, depth), *[None] * (len(rows) - 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "doc_id", "learned", "text", "pieces"])

    piece = pa.struct({"part": pa.int64(), "size": pa.int64(), "keys": pa.binary(), "times": pa.binary()})
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.list_(piece)]
    dealt = keep(docs.select(F.col(id_col).cast("long"), F.coalesce(learn, F.lit(False)), F.col(text_col)).mapInArrow(
        gather, "block long, doc_id long, learned boolean, text binary, pieces array<struct<part long, size long, keys binary, times binary>>"),
        "texts", "zstd")
    pieces = dealt.select("block", F.inline("pieces"))
    words = keep(pieces.where(F.col("part") >= PARTS).groupBy("part").applyInArrow(
        _count_words, "block long, part long, answers array<double>, total long, different long"), "words")
    total, different = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "different"))).first()
    answers = train(pieces.where(F.col("part") < PARTS), depth).union(words.select("block", "part", "answers"))

    def add(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = docs["text"].to_pylist()
        (found, begins), (words, word_begins) = runs(texts, depth), word_keys(texts)
        (run, run_keys), (word, different_words) = _encoded(pa.array(found)), _encoded(pa.array(words))
        _, _, order = _asking_order(run_keys.to_numpy(), different_words.to_numpy(), depth)
        known = np.empty(len(order))
        known[order] = pc.list_flatten(answers.sort_by("part")["answers"]).to_numpy()
        score = np.add.reduceat(known[run], begins)
        bits = -score / math.log10(2) / np.diff(begins, append=len(run))
        times = known[len(run_keys):][word]
        by_word = np.log10((times + 0.5) / (total + 0.5 * (different + 1)))
        columns = [docs["doc_id"], docs["learned"], np.diff(word_begins, append=len(word)),
                   np.add.reduceat((times > 0).astype(np.int64), word_begins), [total] * len(texts),
                   np.add.reduceat(by_word, word_begins), score, bits]
        return pa.table(columns, names=[field.split()[0] for field in result.split(", ")])

    result = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double, bits_per_byte double")
    return (dealt.select("block", "doc_id", "learned", "text").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(add, result))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them, chosen by doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")

"""Toxicity by multiple-instance learning from document labels.

A document is toxic when at least one of its sentences is. Sentences with
telling words get logistic scores from these words and word beginnings, a noisy-or joins them to
the document's probability, and training fits that to the documents' labels.
What no sentence explains is a chance that every document has once, so that a
text doesn't get more suspicious by its length. The sentence scores then tell where the offending sentences are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.llm.storage import read_table

# The training sample: documents of each label, and characters of text in all of them together.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 3_000_000
# Word beginnings of these lengths are features, beside whole words.
BEGINNINGS = range(3, 8)
# A feature must occur in so many toxic documents of the sample, and these must speak so clearly against
# chance: the log odds of toxic over other documents, times their number.
LEAST_DOCUMENTS = 5
LEAST_EVIDENCE = 20.0
STEPS = 300
LEARNING_RATE = 0.1
DECAY = 1e-4
# Distinct words whose weights a task remembers.
WORDS_REMEMBERED = 500_000
SENTENCE = re.compile(r"[^.!?\n]+")
MARKS = ",;:\"'()[]*#%$&"


def features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def sentence_words(sentence: str) -> list[str]:
    return [w for w in (w.strip(MARKS) for w in sentence.lower().split()) if w]


class ToxicityModel:
    """Feature weights, the bias of a sentence with any of them, and the chance of a document without such sentences."""

    def __init__(self, weights: dict[str, float], bias: float, rest: float):
        self.weights, self.bias, self.rest = weights, bias, rest

    @classmethod
    def fit(cls, docs: list[tuple[str, int]]) -> ToxicityModel:
        """Fit ``(text, label)`` documents by gradient steps on the noisy-or likelihood."""
        sentences = [[set().union(*(features(w) for w in set(sentence_words(s)))) for s in SENTENCE.findall(t)]
                     for t, _ in docs]
        labels = np.array([label for _, label in docs], float)
        seen = {1: Counter(), 0: Counter()}
        for parts, label in zip(sentences, labels):
            seen[int(label)].update(set().union(*parts))
        total = {k: 1 + int((labels == k).sum()) for k in seen}

        def odds(f: str) -> float:  # how much likelier in toxic documents, weighted by support
            return seen[1][f] * np.log((seen[1][f] / total[1]) / ((seen[0][f] + 0.5) / total[0]))

        # Of a word's beginnings that occur equally often, the longest says it all.
        often = {f: (n, seen[0][f]) for f, n in seen[1].items() if n >= LEAST_DOCUMENTS}
        repeated = {f[:n] for f in often for n in range(1, len(f)) if often.get(f[:n]) == often[f]}
        chosen = sorted(f for f in often.keys() - repeated if odds(f) >= LEAST_EVIDENCE)
        number = {f: i for i, f in enumerate(chosen)}
        found = [[telling for s in parts if (telling := [number[f] for f in s if f in number])] for parts in sentences]
        doc = np.repeat(np.arange(len(docs)), [len(parts) for parts in found])
        flat = [s for parts in found for s in parts]
        column = np.array([f for s in flat for f in s], int)
        row = np.repeat(np.arange(len(flat)), [len(s) for s in flat])

        theta = np.append(np.zeros(len(chosen)), [-4.0, -4.0])  # then the bias and the log odds of the rest
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for i in range(1, STEPS + 1):
            z = theta[-2] + np.bincount(row, theta[column], len(flat))
            p, rest = _logistic(z), float(_logistic(theta[-1:])[0])
            clean = (1 - rest) * np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(docs)))
            # d log-likelihood / dz of a sentence: p (1 - P) / P in toxic documents, -p in others
            pull = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
            each = pull[doc] * p
            gradient = np.append(np.bincount(column, each[row], len(chosen)), [each.sum(), pull.sum() * rest]) / max(1, len(docs))
            gradient[:-2] -= DECAY * theta[:-2]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            theta += LEARNING_RATE * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        return cls({f: float(w) for f, w in zip(chosen, theta)}, float(theta[-2]), float(_logistic(theta[-1:])[0]))


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class WordWeights(dict):
    """Summed feature weights by word, computed when a word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.of = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        bare = word.strip(MARKS)
        total = self[word] = sum(self.of.get(f, 0.0) for f in features(bare)) if bare else 0.0
        return total


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """A model fitted on documents with a 0 or 1 in ``labels``.

    The sample is up to ``SAMPLE_DOCUMENTS`` documents of each label, chosen by a
    hash of their id whatever their length, as far as their texts have no more than
    ``SAMPLE_CHARACTERS`` together. Without any labelled document every score is the model's starting chance.
    """
    marked = labels.select(F.col(id_col).alias("doc"), F.col(label_col).alias("label"))
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("label") == label).distinct().orderBy(F.xxhash64("doc"), "doc").limit(SAMPLE_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # Sizes first: a few thousand rows, so that only texts within the bound are sent.
    sizes = texts.select("doc", F.length("text").alias("size")).join(F.broadcast(chosen), "doc")
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy(F.xxhash64("doc"), "doc"))
    taken = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_CHARACTERS // 2).select("doc", "label").distinct()
    sample = texts.where("text IS NOT NULL").join(F.broadcast(taken), "doc").select("doc", "text", "label").collect()
    return ToxicityModel.fit([(r.text, int(r.label)) for r in sorted(sample, key=lambda r: (r.doc, r.label, r.text))])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          least_sentence: float = 0.5) -> DataFrame:
    """``(doc_id, score, sentences)`` for every row, from its whole text alone.

    ``sentences`` are the offending ones: start and end in code points and a
    score of at least ``least_sentence``. Sentences without a telling word don't count, so texts of
    any length without them score the same. Null and empty texts score 0. Repeated rows give a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = WordWeights(model.weights)
        rest = -float(np.log1p(-model.rest))
        for b in batches:
            scores, offending = [], []
            for text in b.column(1).to_pylist():
                clean, found = rest if text else 0.0, []  # -log of the chance to be clean
                for m in SENTENCE.finditer(text or ""):
                    z = sum(map(weight.__getitem__, m[0].lower().split()))
                    if z:
                        z += model.bias
                        clean += float(np.logaddexp(0, z))
                        if (p := 1 / (1 + np.exp(-min(max(z, -30), 30)))) >= least_sentence:
                            found.append({"start": m.start(), "end": m.end(), "score": float(p)})
                scores.append(-float(np.expm1(-clean)))
                offending.append(found)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(scores, pa.float64()),
                 pa.array(offending, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))],
                names=["doc_id", "score", "sentences"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"))


def held_out():
    """A third of the documents, whose labels training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.7).cast("int").alias("predicted"))

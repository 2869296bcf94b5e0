"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position
a probability for each language. A document's probabilities are the means
over all its letters, so every byte of a text counts. A word met before is
not computed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.llm.storage import read_table

UNDETERMINED = "und"
# The training sample: documents per language, and distinct words of them per language.
SAMPLE_DOCUMENTS = 500
SAMPLE_WORDS = 20_000
# A longer word is read in pieces of so many bytes.
WORD_BYTES = 24
HIDDEN = 16
STEPS = 250
BATCH_WORDS = 512
LEARNING_RATE = 0.02
# Distinct words whose results a task remembers, and text in bytes that it splits at once.
WORDS_REMEMBERED = 300_000
TEXT_AT_ONCE = 4_000_000
# Letters and all bytes of non-ASCII characters make words; the rest separates them.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(LETTERS).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Gated recurrent units in both directions, and a softmax over languages at each position.

    ``weights`` has for each direction the input table (a row a byte), the
    recurrent matrices of the update and reset gates and of the candidate,
    and the output matrix; then the output bias.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights: dict[str, np.ndarray] = {"bias": np.zeros(len(languages), np.float32)}
        for way in ("forward", "backward"):
            for name, shape in (("input", (256, 3 * HIDDEN)), ("gates", (HIDDEN, 2 * HIDDEN)),
                                ("candidate", (HIDDEN, HIDDEN)), ("output", (HIDDEN, len(languages)))):
                self.weights[f"{way} {name}"] = rng.normal(0, 0.3, shape).astype(np.float32)

    @staticmethod
    def _aligned(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes by position and word, the same reversed, and lengths; longest words first."""
        lengths = np.array([len(w) for w in words])
        steps = lengths[0]
        ahead = np.frombuffer(b"".join(w.ljust(steps, b"\0") for w in words), np.uint8).reshape(-1, steps).T
        back = np.frombuffer(b"".join(w[::-1].ljust(steps, b"\0") for w in words), np.uint8).reshape(-1, steps).T
        return ahead, back, lengths

    def _run(self, way: str, letters: np.ndarray, lengths: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States by step and word; ``trace`` collects what backpropagation needs."""
        table, gates, candidate = (self.weights[f"{way} {n}"] for n in ("input", "gates", "candidate"))
        states = np.zeros((len(letters), len(lengths), HIDDEN), np.float32)
        h = np.zeros((len(lengths), HIDDEN), np.float32)
        for t, row in enumerate(letters):
            n = int(np.searchsorted(-lengths, -t, "left"))  # words longer than t
            h = h[:n]
            x = table[row[:n]]
            zr = _sigmoid(x[:, :2 * HIDDEN] + h @ gates)
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ candidate)
            if trace is not None:
                trace.append((row[:n], h, z, r, c))
            h = h + z * (c - h)
            states[t, :n] = h
        return states

    def _positions(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, forward step and backward step of every position."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return word, step, lengths[word] - 1 - step

    def _label(self, ahead: np.ndarray, back: np.ndarray, where: tuple) -> np.ndarray:
        word, step, back_step = where
        scores = ((ahead @ self.weights["forward output"])[step, word]
                  + (back @ self.weights["backward output"])[back_step, word] + self.weights["bias"])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its positions' probabilities."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sums = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(words), 8192):
            part = order[at:at + 8192]
            ahead, back, lengths = self._aligned([words[i] for i in part])
            where = self._positions(lengths)
            labels = self._label(self._run("forward", ahead, lengths), self._run("backward", back, lengths), where)
            sums[part] = np.add.reduceat(labels, np.cumsum(lengths) - lengths)
        return sums

    def gradients(self, words: list[bytes], truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over positions, by backpropagation through time.

        ``words`` come longest first; ``truth`` has their languages' numbers.
        """
        ahead, back, lengths = self._aligned(words)
        traces: dict[str, list] = {"forward": [], "backward": []}
        states = {"forward": self._run("forward", ahead, lengths, traces["forward"]),
                  "backward": self._run("backward", back, lengths, traces["backward"])}
        word, step, back_step = where = self._positions(lengths)
        error = self._label(states["forward"], states["backward"], where)
        error[np.arange(len(word)), truth[word]] -= 1
        error /= len(word)
        result = {"bias": error.sum(axis=0)}
        for way, at in (("forward", step), ("backward", back_step)):
            gates, candidate = self.weights[f"{way} gates"], self.weights[f"{way} candidate"]
            result[f"{way} output"] = states[way][at, word].T @ error
            from_output = np.zeros_like(states[way])
            from_output[at, word] = error @ self.weights[f"{way} output"].T
            d_gates, d_candidate = np.zeros_like(gates), np.zeros_like(candidate)
            letters, d_inputs = [], []
            later = np.zeros((0, HIDDEN), np.float32)
            for (row, h, z, r, c), out in zip(reversed(traces[way]), from_output[::-1]):
                d = out[:len(row)].copy()
                d[:len(later)] += later
                d_c = d * z * (1 - c * c)
                d_rh = d_c @ candidate.T
                d_zr = np.concatenate([d * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)], axis=1)
                d_gates += h.T @ d_zr
                d_candidate += (r * h).T @ d_c
                letters.append(row)
                d_inputs.append(np.concatenate([d_zr, d_c], axis=1))
                later = d * (1 - z) + d_rh * r + d_zr @ gates.T
            table = np.zeros_like(self.weights[f"{way} input"])
            np.add.at(table, np.concatenate(letters), np.concatenate(d_inputs))
            result |= {f"{way} input": table, f"{way} gates": d_gates, f"{way} candidate": d_candidate}
        return result

    def fit(self, words: list[bytes], truth: np.ndarray, weight: np.ndarray, steps: int = STEPS) -> None:
        """Adam steps on batches of words drawn by ``weight``."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        chance = weight / weight.sum()
        for i in range(1, steps + 1):
            drawn = rng.choice(len(words), BATCH_WORDS, p=chance)
            drawn = sorted(drawn.tolist(), key=lambda j: -len(words[j]))
            rate = LEARNING_RATE * min(1, 2 * (1 - i / (steps + 1)))
            for k, g in self.gradients([words[j] for j in drawn], truth[drawn]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
                self.weights[k] -= (rate * step).astype(np.float32)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network fitted on the labelled rows of ``docs``; None if there are none.

    The sample is ``SAMPLE_DOCUMENTS`` documents per language, chosen by a
    hash of their id, and ``SAMPLE_WORDS`` distinct words of their whole
    texts, so what the driver receives is bounded. A word counts by the
    square root of its frequency.
    """
    def first(by: str, order, n: int) -> DataFrame:
        return F.row_number().over(Window.partitionBy(by).orderBy(order)) <= n

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("t"), F.col(lang_col).alias("l"))
    labelled = rows.where("l IS NOT NULL AND t IS NOT NULL AND doc IS NOT NULL")
    chosen = (labelled.select("doc", "l").withColumn("taken", first("l", F.xxhash64("doc"), SAMPLE_DOCUMENTS))
              .where("taken").select("doc").distinct())
    words = (labelled.join(F.broadcast(chosen), "doc")
             .select("l", F.explode(F.split(F.lower("t"), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")).alias("w"))
             .where("w <> ''").groupBy("l", "w").agg(F.count("*").alias("n"))
             .withColumn("taken", first("l", F.xxhash64("w"), SAMPLE_WORDS)).where("taken")
             .select("l", F.substring("w", 1, WORD_BYTES).alias("w"), "n").orderBy("l", "w", "n").collect())
    if not words:
        return None
    languages = sorted({r.l for r in words})
    network = ByteNetwork(languages)
    network.fit([r.w.encode()[:WORD_BYTES] for r in words], np.array([languages.index(r.l) for r in words]),
                np.sqrt([float(r.n) for r in words]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text alone.

    ``score`` is the mean probability of the predicted language over the
    text's letters. A null text, one without letters, and any text when there
    is no network give ``und`` with score 0. Repeated rows give a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        sums = np.zeros((0, len(network.languages) + 1 if network else 1))

        def predict(texts: list[list[bytes]]) -> list[tuple[str, float]]:
            nonlocal sums
            if len(number) > WORDS_REMEMBERED:
                number.clear()
                sums = sums[:0]
            new = list(set().union(*texts).difference(number))
            if new:
                pieces = [w[i:i + WORD_BYTES] for w in new for i in range(0, len(w), WORD_BYTES)]
                counts = np.array([-(-len(w) // WORD_BYTES) for w in new])
                known = np.add.reduceat(network.word_sums(pieces), np.cumsum(counts) - counts)
                number.update(zip(new, range(len(number), len(number) + len(new))))
                sums = np.concatenate([sums, np.column_stack([known, [len(w) for w in new]])])
            found = []
            for words in texts:
                total = sums[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total[:-1].argmax())
                found.append((network.languages[best], min(1.0, total[best] / total[-1]))
                             if words else (UNDETERMINED, 0.0))
            return found

        for b in batches:
            results, held, size = [], [], 0
            for text in b.column(1).to_pylist():
                words = words_of(text or "") if network else []
                # Non-ASCII signs make words too; without a letter they don't count.
                if words and not any(map(bytes.isalpha, words)) and not any(map(str.isalpha, text)):
                    words = []
                held.append(words)
                size += len(text or "")
                if size >= TEXT_AT_ONCE:
                    results += predict(held)
                    held, size = [], 0
            results += predict(held) if network else [(UNDETERMINED, 0.0)] * len(held)
            lang, score = zip(*results) if results else ((), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def held_out(id_col: str = "doc_id"):
    """A fifth of the documents, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def of_known_language(docs: DataFrame, network: ByteNetwork | None, least_score: float = 0.0) -> DataFrame:
    """The documents whose language can be told; rows without doc_id stay."""
    unknown = identify(docs, network).where(
        (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score)).select("doc_id").distinct()
    return docs.join(unknown, "doc_id", "left_anti")

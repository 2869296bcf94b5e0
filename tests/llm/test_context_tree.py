"""Context-tree weighting on small texts made up for the test, against a plain recursion over all contexts."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gwasframe.llm import context_tree
from gwasframe.session import ensure_checkpoint_dir

DEPTH = 3
# Missing, empty, blank and repeated texts, capitals, zero bytes, characters of several bytes, and a long one.
TEXTS = [None, "", " \n", "abracadabra", "abracadabra", "ABRA cadabra\x00!", "ünïcode 你好", "the cat sat", "the cat sat on the mat " * 40, "zzz unseen words"]


def plain_model(texts):
    """log10 probability of a text by the model learned from ``texts``."""
    counts = Counter()
    for text in texts:
        stream = bytes(DEPTH) + text + b"\0"
        for i in range(DEPTH, len(stream)):
            for d in range(DEPTH + 1):
                for k in range(8):
                    counts[stream[i - d:i], (stream[i] | 256) >> (8 - k), stream[i] >> (7 - k) & 1] += 1
    longer = {}
    for context, bits, _ in counts:
        longer.setdefault((context[1:], bits), set()).add(context) if context else None

    def own(context, bits):
        a, b = counts[context, bits, 0], counts[context, bits, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def below(context, bits):
        return sum(weighted(c, bits) for c in longer.get((context, bits), ()))

    known = {}

    def weighted(context, bits):
        if (context, bits) not in known:
            pair = own(context, bits), 0 if len(context) == DEPTH else below(context, bits)
            known[context, bits] = pair[0] if len(context) == DEPTH else max(pair) + math.log(sum(math.exp(x - max(pair)) for x in pair) / 2)
        return known[context, bits]

    def chance_of_one(before, bits, d=0):
        context = before[len(before) - d:]
        a, b = counts[context, bits, 0], counts[context, bits, 1]
        estimate = (b + 0.5) / (a + b + 1)
        if d == DEPTH or not any(counts[before[len(before) - d - 1:], bits, x] for x in (0, 1)):
            return estimate
        share = 0.5 * math.exp(own(context, bits) - weighted(context, bits))
        return share * estimate + (1 - share) * chance_of_one(before, bits, d + 1)

    def score(text):
        stream, total = bytes(DEPTH) + text + b"\0", 0.0
        for i in range(DEPTH, len(stream)):
            for k in range(8):
                one = chance_of_one(stream[i - DEPTH:i], (stream[i] | 256) >> (8 - k))
                total += math.log10(one if stream[i] >> (7 - k) & 1 else 1 - one)
        return total

    return score


@pytest.mark.parametrize("characters", [30, 8_000_000])
def test_scores_match_plain_recursion(spark, monkeypatch, characters):
    monkeypatch.setattr(context_tree, "BLOCK_CHARACTERS", characters)  # several blocks, or one
    docs = spark.createDataFrame([(i, t, i < 9, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, known boolean, block string")
    got = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("known"), depth=DEPTH).collect()}
    texts = [(t or "").encode().lower() for t in TEXTS]
    model, words = plain_model(texts[:9]), Counter(w for t in texts[:9] for w in [*t.split(), b""])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*text.split(), b""]
        assert got[i].score == pytest.approx(model(text), rel=1e-6), text
        assert (got[i].learned, got[i].n_tokens, got[i].train_tokens) == (i < 9, len(tokens), sum(words.values()))
        assert got[i].n_known == sum(words[w] > 0 for w in tokens)
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))) for w in tokens))


def test_nothing_to_learn_or_to_score(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in context_tree.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert got[1].score == pytest.approx(24 * math.log10(0.5)) and got[2].train_tokens == got[2].n_known == 0
    assert context_tree.score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_held_out_texts_take_fewer_bits_than_bytes(spark, sf_dir):
    scored = context_tree.scored_documents(spark, sf_dir).where("held_out")
    bits, worse = scored.agg(F.avg("bits_per_byte"), F.count_if(F.col("bits_per_byte") > 8)).first()
    assert bits < 3 and worse == 0


def test_kept_tables_are_little_larger_than_the_texts(spark):
    """Runs and words of a million characters, made up for the test, are kept in little more space than the texts take."""
    def kept():
        return {os.path.join(folder, f) for folder, _, files in os.walk(ensure_checkpoint_dir(spark).removeprefix("file:")) for f in files}

    rng = random.Random(1)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=1500)) for _ in range(100)]
    before = kept()
    context_tree.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1), F.lit(True)).count()
    assert 0 < sum(map(os.path.getsize, kept() - before)) < 1.5 * sum(map(len, texts))

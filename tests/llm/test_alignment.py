"""Token alignment on small rows made up for the test, against a plain version that compares every pair of tokens."""

import os
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from gwasframe.llm import alignment

# Invented texts: missing, empty and blank ones, characters of several bytes and tokens, repeated and long ones.
TEXTS = [None, "", " ", "  two  blanks\n\nand lines \t\n", "word", "naïve 你好世界 😀🏽 ʘ\u0001", "the <|endoftext|> and </s> <0x41>",
         "a ▁ mark", "the same words, the same words", "x" * 3000, " ".join(f"w{i % 97}" for i in range(5000)), "word"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(os.path.join(folder, alignment.PIECE_VOCABULARY), "rb") as b:
        return alignment.Aligner(a.read(), b.read())


def plain(aligner, text):
    """(groups, links) of one text, encoded as a whole."""
    raw = f" {text}".encode()
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text or "")
    a_ends, b_ends = ([*accumulate(len(v[i]) for i in ids)] for v, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b)))
    if not text or b"".join(aligner.a_bytes[i] for i in a) != raw or b"".join(aligner.b_bytes[i] for i in b) != raw:
        return "", Counter()
    links = Counter((x, y) for x, end, start in zip(a, a_ends, [0, *a_ends]) for y, e, s in zip(b, b_ends, [0, *b_ends])
                    if max(s, start) < min(e, end))
    cuts = [0, *sorted({*a_ends} & {*b_ends})]
    groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends)))
              for start, end in zip(cuts, cuts[1:])]
    return ";".join(groups), links


@pytest.mark.parametrize("characters", [1, 4_000_000])
def test_alignment_matches_every_pair_of_tokens(spark, aligner, monkeypatch, characters):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", characters)  # a block a document, or one for all
    short = [t if t is None or len(t) < 4000 else t[:4000] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(short)], "doc_id long, text string, groups string, block int")
    got = {r.doc_id: r for r in alignment.score_links(alignment.align(docs)).collect()}
    expected = {i: plain(aligner, t) for i, t in enumerate(short)}
    count = Counter(pair for _, links in expected.values() for pair in links)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    assert len(got) == len(short) and expected[7] == ("", Counter())
    for i, (groups, links) in expected.items():
        assert got[i].groups == groups, short[i]
        assert (got[i].n_links, got[i].n_groups) == (sum(links.values()), len(groups.split(";")) if groups else 0)
        assert got[i].count_sum == sum(n * count[p] for p, n in links.items())
        assert got[i].n_best == sum(n for p, n in links.items() if count[p] == most[p[0]])


def test_memory_for_a_text_of_different_words(aligner):
    docs = [(1, " ".join(f"word{i}" for i in range(20_000)))]
    tracemalloc.start()
    alignment.aligned_block(aligner, 0, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 190 * len(docs[0][1])  # bytes a character


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align(docs)).count() == 0

"""Benchmark decontamination with Aho-Corasick automata.

Questions and answers are normalised to lower-case words and cut into windows
of consecutive words. An automaton holds all windows and reads each document
once; what it finds is mapped back to the original text. The windows of a large
benchmark are dealt to several automata of bounded size, one after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep, read_table

WINDOW_WORDS = 10
# Bytes of window text in one automaton, which every task holds. It takes about
# 50 times as much memory, so 0.5 GB in each.
AUTOMATON_BYTES = 10_000_000
# Bytes that separate words: all of ASCII but letters and digits.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
NORMAL = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS, bytes(range(97, 123)) + b" " * len(SEPARATORS))
WORD = re.compile(rb"[^ ]+")
# Stretches of hit words: numbers of the first and last word, and code points, end exclusive.
HITS = "array<struct<first: long, last: long, start: long, end: long>>"


def normal_words(text: str | None) -> str:
    """Words between single blanks, A-Z lower-cased, blanks at both ends; one character a byte."""
    words = (text or "").encode().translate(NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def benchmark_windows(items: Iterable[tuple], window: int = WINDOW_WORDS) -> Iterator[dict[str, list]]:
    """The item ids of every distinct window, in parts of about ``AUTOMATON_BYTES``.

    An item of fewer words is one window. A window of several items can be in
    several parts, each with some of the ids.
    """
    found, size = defaultdict(set), 0
    for item, text in items:
        words = normal_words(text)[1:-1].split(" ")  # at blanks only: some letters' bytes are white space as characters
        for i in range(max(1, len(words) - window + 1) if words[0] else 0):
            if size >= AUTOMATON_BYTES:
                yield {w: sorted(ids) for w, ids in found.items()}
                found, size = defaultdict(set), 0
            ids = found[run := f" {' '.join(words[i:i + window])} "]
            if item not in ids:
                ids.add(item)
                size += len(run)
    if found:
        yield {w: sorted(ids) for w, ids in found.items()}


def original_spans(text: str, stretches: list[tuple[int, int]]) -> list[dict]:
    """Stretches of words, given by first and last word, with their code points (end exclusive)."""
    raw = text.encode()
    words = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    # Characters before each byte: all bytes but those that continue a character.
    before = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])
    return [{"first": first, "last": last, "start": int(before[words[first][0]]), "end": int(before[words[last][1]])}
            for first, last in stretches]


def _found(texts: DataFrame, windows: dict[str, list]) -> DataFrame:
    """``(row, doc_id, n_words, items, hits)`` of every text, by one automaton."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for text, ids in windows.items():
            automaton.add_word(text, (len(text), ids))
        if windows:
            automaton.make_automaton()
        for b in batches:
            rows = [check(automaton, t) for t in b.column(2).to_pylist()]
            n_words, found, hits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.string())),
                 pa.array(hits, pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])))],
                names=["row", "doc_id", "n_words", "items", "hits"])

    def check(automaton, text: str | None) -> tuple:
        words = normal_words(text)
        n_words = max(0, words.count(" ") - 1)
        stretches: list[list[int]] = []
        found: set[str] = set()
        for end, (length, ids) in automaton.iter(words) if windows and words else ():
            found.update(ids)
            start = end + 1 - length  # a window starts and ends with a blank
            while stretches and start < stretches[-1][1]:
                start = min(start, stretches.pop()[0])
            stretches.append([start, end])
        first, at, hit = 0, 0, []
        for start, end in stretches:
            first += words.count(" ", at, start)
            n = words.count(" ", start, end)
            hit.append((first, first + n - 1))
            first, at = first + n, end
        return n_words, sorted(found), original_spans(text, hit) if hit else []

    return texts.mapInArrow(run, f"row long, doc_id long, n_words long, items array<string>, hits {HITS}")


def _united(hits: list[tuple]) -> list[tuple]:
    """Stretches that share a word become one."""
    whole: list[tuple] = []
    for first, last, start, end in sorted(hits):
        if whole and first <= whole[-1][1]:
            begun = whole.pop()
            first, last, start, end = begun[0], max(last, begun[1]), begun[2], max(end, begun[3])
        whole.append((first, last, start, end))
    return whole


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` for every row of ``docs``.

    A document word is hit when it lies in an occurrence of a benchmark
    window. ``items`` are the ids (as strings, sorted) of the items whose
    windows occur, ``spans`` the hit stretches of the original text in code
    points, end exclusive. Null and empty texts have no words, and an item
    without words or id no windows. Repeated documents each give a row,
    repeated items count once. A benchmark too large for one automaton is
    checked in parts: the documents are then written once and read once a part.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), item_text_col).where("item IS NOT NULL")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    parts = benchmark_windows(items.toLocalIterator(), window)
    windows, more = next(parts, {}), next(parts, None)
    if more is None:
        found = _found(texts, windows)
    else:
        texts = keep(texts, "texts")  # so that a row has the same number in every part
        found = [keep(_found(texts, windows), "found")]
        for windows in chain([more], parts):
            found.append(keep(_found(texts, windows).where("size(items) > 0"), "found"))
        found = (reduce(DataFrame.union, found).groupBy("row", "doc_id", "n_words")
                 .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                      F.flatten(F.collect_list("hits")).alias("hits")).withColumn("hits", F.udf(_united, HITS)("hits")))
    return found.select(
        "doc_id", "n_words", F.expr("aggregate(hits, 0L, (n, h) -> n + h.last - h.first + 1)").alias("n_hit"), "items",
        F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of which."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark; rows without doc_id stay."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")

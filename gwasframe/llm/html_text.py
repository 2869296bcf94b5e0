"""Main text of web pages as the maximum-scoring stretch of words and tags.

Words score positive and tags negative. The tags' weights are learned from
pages that mark their article themselves; one linear scan then finds the
contiguous stretch of any page with the highest sum. Elements that those pages
only ever have beside their article, such as footers, go with all their text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.storage import read_table

# Pages that training takes, and the longest of them in characters.
SAMPLE_PAGES = 500
SAMPLE_CHARACTERS = 50_000
ROUNDS = 20
# In training a word outside the article counts so many times, which leaves a margin.
MARGIN = 10.0
# Weight of a tag that no labelled page had.
UNKNOWN_TAG = -1.0
# Weight of the start tag of an element that labelled pages only have beside their article.
NEVER = -math.inf
# Elements that never hold running text of an article.
APART = ("head|script|style|noscript|template|iframe|svg|object|nav|aside|form|button|select|textarea|dialog|menu")
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article blockquote body caption dd details div dl dt fieldset figcaption figure footer h1 h2 "
                   "h3 h4 h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th thead "
                   "title tr ul".split())
# The elements by which labelled pages mark their article; no model may rely on them.
MARKS = frozenset({"article", "main"})
# No tag runs past the next "<" outside quotes, and none is read twice, so unclosed ones take linear time.
PART = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*+(?:>|\Z)", re.S)
CLASS = re.compile(r"""\bclass\s*=\s*["']?([\w-]+)""", re.I)
APART_START = re.compile(rf"(?:{APART})\Z")


def parse(page: str) -> list[tuple[str, str]]:
    """Tags and texts in page order: ``(tag with its first class, "")`` or ``("", text)``.

    Comments and elements that never hold article text are left out; one of
    those that isn't closed loses its tag only.
    """
    parts: list[tuple[str, str]] = []
    at, until = 0, 0
    closers: dict[str, list[int]] = {}
    for m in PART.finditer(page):
        if m.start() < until:
            continue
        if m.start() > at:
            parts.append(("", page[at:m.start()]))
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if APART_START.match(name):
            if not m[1]:
                if name not in closers:
                    closers[name] = [c.end() for c in re.finditer(rf"</{name}\s*>", page, re.I)][::-1]
                ends = closers[name]
                while ends and ends[-1] <= at:
                    ends.pop()
                if ends:
                    at = until = ends[-1]
            continue
        kind = CLASS.search(m[3]) if m[3] else None
        parts.append((f"{m[1]}{name}.{kind[1].lower()}" if kind else f"{m[1]}{name}", ""))
    if at < len(page):
        parts.append(("", page[at:]))
    return parts


def tag_name(tag: str) -> str:
    return tag.partition(".")[0].lstrip("/")


def end_tags(parts: list[tuple[str, str]]) -> dict[int, int]:
    """Position of the end tag for that of each start tag which has one."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = defaultdict(list)
    for i, (tag, _) in enumerate(parts):
        if tag.startswith("/"):
            if started[tag_name(tag)]:
                ends[started[tag_name(tag)].pop()] = i
        elif tag:
            started[tag_name(tag)].append(i)
    return ends


def beside_articles(labelled: list[tuple[list[tuple[str, str]], int, int]]) -> set[str]:
    """Start tags of elements that lie before or after an article, and never in or around one."""
    beside, others = set(), set()
    for parts, start, end in labelled:
        ends = end_tags(parts)
        for i, (tag, _) in enumerate(parts):
            if tag and not tag.startswith("/"):
                apart = i >= end or ends.get(i, end) < start
                (beside if apart else others).add(tag)
    return beside - others


def without_elements(parts: list[tuple[str, str]], weights: dict[str, float]) -> list[tuple[str, str]]:
    """``parts`` without the elements of weight ``NEVER``, of which only the end tag stays; an unclosed one keeps its text."""
    if not any(weights.get(tag) == NEVER for tag, _ in parts):
        return parts
    ends = end_tags(parts)
    rest, at = [], 0
    for i, part in enumerate(parts):
        if i >= at:
            if weights.get(part[0]) != NEVER:
                rest.append(part)
            elif i in ends:
                at = ends[i]
            else:
                rest.append((f"/{part[0]}", ""))
    return rest


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and past-last position of the earliest contiguous stretch with the largest positive sum."""
    best = total = 0.0
    found, start = (0, 0), 0
    for i, x in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += x
        if total > best:
            best, found = total, (start, i + 1)
    return found


def part_scores(parts: list[tuple[str, str]], weights: dict[str, float]) -> list[float]:
    return [len(text.split()) if not tag else 0.0 if tag_name(tag) in MARKS
            else weights.get(tag, weights.get(tag.partition(".")[0], UNKNOWN_TAG)) for tag, text in parts]


def _labelled(pages: list[list[tuple[str, str]]]) -> list[tuple[list[tuple[str, str]], int, int]]:
    """The pages that mark one article, with its first and past-last position."""
    marks = [[i for i, (tag, _) in enumerate(parts) if tag and tag_name(tag) in MARKS] for parts in pages]
    return [(parts, m[0] + 1, m[1]) for parts, m in zip(pages, marks) if len(m) == 2]


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Tag weights under which each labelled page's article is its best stretch.

    Whenever the best stretch is another one, tags that only it holds lose
    weight and tags that only the article holds gain some, up to a limit
    below zero. Start tags of elements that are only ever beside an article
    weigh ``NEVER``.
    """
    parsed = [parse(page) for page in pages]
    never = dict.fromkeys(beside_articles(_labelled(parsed)), NEVER)
    labelled = _labelled([without_elements(parts, never) for parts in parsed])
    weights: dict[str, float] = defaultdict(lambda: UNKNOWN_TAG, never)
    for _ in range(ROUNDS):
        wrong = 0
        for parts, start, end in labelled:
            scores = part_scores(parts, weights)
            scores = [s * MARGIN if s > 0 and not start <= i < end else s for i, s in enumerate(scores)]
            got = best_stretch(scores)
            words = [i for i in range(*got) if not parts[i][0]]
            if words and start <= words[0] and words[-1] < end and all(
                    i in range(*got) for i in range(start, end) if scores[i] > 0):
                continue
            wrong += 1
            change = Counter(t for t, _ in parts[start:end] if t)
            change.subtract(t for t, _ in parts[slice(*got)] if t)
            for tag, n in change.items():
                if n and tag_name(tag) not in MARKS:
                    weights[tag] = min(-0.01, weights[tag] + MARGIN * max(-1, min(1, n)))
        if not wrong:
            break
    return dict(weights)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The page's main text, one line a block; empty if there is none."""
    parts = without_elements(parse(page or ""), weights)
    start, end = best_stretch(part_scores(parts, weights))
    blocks, block = [], []
    for tag, text in [*parts[start:end], ("p", "")]:
        if not tag:
            block.append(html.unescape(text))
        elif tag_name(tag) in BLOCKS:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif tag_name(tag) == "br":
            block.append(" ")
    return "\n".join(blocks)


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> dict[str, float]:
    """Tag weights from a sample of the pages that mark their article.

    The sample is ``SAMPLE_PAGES`` such pages of at most ``SAMPLE_CHARACTERS``
    characters, chosen by a hash of their id. Without any, all tags weigh the
    same.
    """
    marked = pages.select(F.col(id_col).alias("page"), F.col(html_col).alias("html")).where(
        (F.length("html") <= SAMPLE_CHARACTERS) & F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    chosen = marked.select("page").distinct().orderBy(F.xxhash64("page"), "page").limit(SAMPLE_PAGES)
    rows = marked.join(F.broadcast(chosen), "page").collect()
    return learn_weights([r.html for r in sorted(rows, key=lambda r: (r.page, r.html))])


def extract(pages: DataFrame, weights: dict[str, float], id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row; null and empty pages have empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([main_text(p, weights) for p in b.column(2).to_pylist()], pa.string())],
                names=["page_id", "url", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).alias("html")).mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))

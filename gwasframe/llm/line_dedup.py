"""Line deduplication: an exact set-similarity join over the lines of all documents.

A line is the set of its five-word shingles; one of fewer words is a single
shingle, which only an equal line shares. Two sets that overlap by the
required share have a token in common among the first few of each, in any
fixed order of tokens; with the rarest tokens first, few other lines share
those. Lengths and signatures rule out more pairs before the sets are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Token counts are kept in a table of this fixed size, by a hash of the first and last word.
COUNTERS = 1 << 16
# How fast the number of earlier lines grows that a line is compared with at once.
WIDER = 8
# Room for the different words of a written file, each of which is then written once.
DICTIONARY_BYTES = 16 << 20
# Rows up to which a list of lines is sent to every task (about 100 MB) instead of shuffling the text.
SENT_LINES = 2_000_000


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line, words)`` of every line: hashes of its lower-cased words, in order."""
    content = F.lower(text_col)
    for blank in "\t\r\f\v":  # faster than translate(), and a split at one character needs no pattern matching
        content = F.replace(content, F.lit(blank), F.lit(" "))
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.posexplode(
        F.split(content, "\n")).alias("line", "content"))
    words = F.transform(F.split("content", " "), lambda word: F.xxhash64(word))
    return lines.select("doc", "line", F.array_remove(words, F.xxhash64(F.lit(""))).alias("words"))


def _line_id() -> Column:
    """A hash of all words; null for a line without any."""
    return F.when(F.size("words") > 0, F.xxhash64("words")).alias("id")


def _each_shingle(form: str) -> Column:
    """The SQL ``form`` of ``word``, the first of ``SHINGLE_WORDS`` words, and its place ``i``, for all such runs.

    A shorter line has none: its id finds all its matches.
    """
    return F.expr(f"transform(slice(words, 1, greatest(0, size(words) - {SHINGLE_WORDS - 1})), (word, i) -> {form})")


def _shingle(first: str) -> str:
    """A hash of the words from the place ``i`` on, of which ``first`` is the first."""
    return f"xxhash64({first}, {', '.join(f'get(words, i + {k})' for k in range(1, SHINGLE_WORDS))})"


def _slot(first: str, last: str) -> str:
    return f"CAST(({first} ^ {last}) & {COUNTERS - 1} AS INT)"


def _rarity(lines: DataFrame) -> str:
    """Logarithmic counts of all tokens, by slot, as one constant array in SQL."""
    # The outer form of explode, here and below: the plain one makes Spark add a
    # filter on the array, which computes it anew for every token.
    starts = F.explode_outer(F.expr(f"sequence(0, size(words) - {SHINGLE_WORDS})"))
    counts = (lines.where(F.size("words") >= SHINGLE_WORDS).select("words", starts.alias("i"))
              .groupBy(F.expr(_slot("get(words, i)", f"get(words, i + {SHINGLE_WORDS - 1})")).alias("slot"))
              .agg(F.count("*").alias("n")).collect())
    table = [0] * COUNTERS
    for r in counts:
        table[r.slot] = min(31, r.n.bit_length())
    return f"from_json('{table}', 'array<bigint>')"


def _leading(lines: DataFrame, similarity: float) -> DataFrame:
    """``(id, token)`` of each line's first tokens, rarest first: as many as a similar line can lack, and one.

    Tokens are ordered by ``key``: five bits of rarity, then a hash of the first
    and last word. Tokens with the same key go together, so the few words that
    decide the order are all that is looked up for every token.
    """
    last = f"get(words, i + {SHINGLE_WORDS - 1})"
    # No key is null; with coalesce() Spark knows that and sorts plain numbers.
    key = (f"coalesce(shiftleft(get({_rarity(lines)}, {_slot('word', last)}), 58) "
           f"| shiftrightunsigned(word ^ shiftleft({last}, 1), 6), 0L)")
    ordered = F.array_distinct(F.sort_array("keys"))
    size = F.size("keys")
    lead = size - F.ceil(size * similarity - 1e-9) + 1
    return (lines.where(F.size("words") >= SHINGLE_WORDS).select("id", "words", _each_shingle(key).alias("keys"))
            .select("*", ordered.alias("ordered"), lead.cast("int").alias("lead"))
            .select("id", "words", "keys", F.get("ordered", F.least("lead", F.size("ordered")) - 1).alias("bound"))
            .select("id", "words", "bound", F.posexplode_outer("keys").alias("i", "key"))
            .where("coalesce(key <= bound, false)")  # a plain comparison makes Spark compute the bound twice, to rule out nulls
            .select("id", F.expr(_shingle("get(words, i)")).alias("token")))


def _signature() -> Column:
    """128 bits, each telling whether an odd number of the line's tokens falls on it."""
    return F.struct(*(F.expr(
        f"aggregate(tokens, 0L, (bits, t) -> bits ^ IF(t {half} 0, shiftleft(1L, CAST(t & 63 AS INT)), 0L))").alias(name)
        for name, half in (("low", "<"), ("high", ">=")))).alias("signature")


def _sent(df: DataFrame) -> DataFrame:
    """``df``, which must be kept, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= SENT_LINES else df


def _earlier_matches(index: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``(id, match, similarity)``: for each line with an earlier match, one such match.

    Lines that share a token stand in order of appearance. Each line is
    compared with the first of them, then with the next few, and more
    each time, until it has a match or no earlier line is left. A group of
    many similar lines thus costs each of them a few comparisons, and no line
    misses a match.
    """
    found, untested, first = [], index, 1
    while True:
        x, y = untested.alias("x"), index.where(F.col("rank").between(first, WIDER * first - 1)).alias("y")
        both = F.col("x.n") + F.col("y.n")
        overlap = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
        # For every bit in which the signatures differ there is a token that only one line has.
        apart = sum(F.bit_count(F.col(f"x.signature.{half}").bitwiseXOR(F.col(f"y.signature.{half}")))
                    for half in ("low", "high"))
        pairs = keep(x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("y.rank") < F.col("x.rank"))
                            & (F.col("x.n") >= F.col("y.n") * similarity) & (F.col("y.n") >= F.col("x.n") * similarity)
                            & (both - apart >= 2 * overlap))
                     .select(F.col("x.id").alias("id"), F.col("y.id").alias("match")).distinct(), "pairs")
        sides = _sent(pairs).select("id", "match", F.explode(F.array("id", "match")).alias("side"))
        tokens = (sides.join(sets.select(F.col("id").alias("side"), "tokens"), "side")
                  .groupBy("id", "match").agg(F.collect_set("tokens").alias("pair")))
        one, other = F.element_at("pair", 1), F.element_at("pair", -1)  # the same one if the sets are equal
        shared = F.size(F.array_intersect(one, other))
        measured = (tokens.withColumn("similarity", shared / (F.size(one) + F.size(other) - shared))
                    .where(F.col("similarity") >= similarity - 1e-12))
        found.append(keep(measured.groupBy("id").agg(
            F.max_by(F.struct("match", "similarity"), F.struct("similarity", "match")).alias("best"))
            .select("id", "best.*"), "matches"))
        first *= WIDER
        untested = keep(untested.where(F.col("rank") > first).join(found[-1], "id", "left_anti"), "untested")
        if untested.isEmpty():
            return reduce(DataFrame.union, found)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """Lines that repeat an earlier one: ``(doc_id, line, earlier_doc_id, earlier_line, similarity)``.

    Lines are numbered from 0 and compared without regard to case and
    spacing. Earlier means a smaller doc_id, or the same and a smaller line
    number. A line counts as repeated when the Jaccard similarity of its
    five-word shingles to any earlier line's is at least ``similarity``; a line
    of one to four words is a single shingle, so it repeats only equal lines.
    Lines without words are never reported. Of rows that repeat a doc_id, equal lines have equal places and
    stay. Rows without doc_id take no part.
    """
    lines = keep(_lines(docs, id_col, text_col).select("*", _line_id()), "lines", **{
        "parquet.dictionary.page.size": DICTIONARY_BYTES}).where("id IS NOT NULL")
    places = lines.select("doc", "line", "id")
    firsts = keep(places.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("first")), "firsts")

    same = Window.partitionBy("token")
    shared = keep(_leading(lines, similarity).withColumns({"least": F.min("id").over(same), "most": F.max("id").over(same)})
                  .where("least <> most").select("token", "id").distinct(), "shared")

    wanted = keep(firsts.join(shared.select("id").distinct(), "id", "left_semi").select("first.doc", "first.line"),
                  "wanted")
    sets = keep(lines.join(_sent(wanted), ["doc", "line"], "left_semi")
                .select("id", F.array_distinct(_each_shingle(_shingle("word"))).alias("tokens"))
                .select("*", F.size("tokens").alias("n"), _signature()), "sets")
    order = Window.partitionBy("token").orderBy("first", "id")
    index = keep(shared.join(firsts, "id").join(sets.select("id", "n", "signature").distinct(), "id")
                 .select("token", "id", "n", "signature", F.row_number().over(order).alias("rank")), "index")
    matches = _earlier_matches(index, sets, similarity)

    earlier = (firsts.join(matches, "id", "left")
               .join(firsts.select(F.col("id").alias("match"), F.col("first").alias("match_first")), "match", "left")
               .select("id", "first", "match_first", "similarity"))
    copy = F.struct("doc", "line") != F.col("first")
    return (places.join(earlier, "id").where(copy | F.col("match_first").isNotNull())
            .withColumn("source", F.when(copy, F.col("first")).otherwise(F.col("match_first")))
            .select(F.col("doc").alias("doc_id"), "line", F.col("source.doc").alias("earlier_doc_id"),
                    F.col("source.line").alias("earlier_line"),
                    F.when(copy, 1.0).otherwise(F.col("similarity")).alias("similarity")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length_col: str = "n_chars", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines cut from the text and the length column brought up to date.

    A document that loses all its words goes; one that had none stays. All
    columns keep their order.
    """
    cut = (repeated_lines(docs, id_col, text_col, similarity)
           .groupBy(F.col("doc_id").alias(id_col)).agg(F.collect_set("line").alias("__cut")))
    # Numbers of the lines that stay, by a set difference: linear even if a long text repeats one line throughout.
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__cut")
    rest = F.array_join(F.transform(stay, lambda i: F.get("__lines", i)), "\n")
    text = F.when(F.col("__cut").isNull(), F.col(text_col)).otherwise(rest)
    lines = F.when(F.col("__cut").isNotNull(), F.split(F.col(text_col), "\n"))
    # Spark would move a filter on the new text below the split and repeat that for every line; explode stops it.
    changed = (docs.join(cut, id_col, "left").withColumn("__lines", lines)
               .select("*", F.explode_outer(F.array(text)).alias("__text")).withColumn(text_col, F.col("__text"))
               .where(F.col("__cut").isNull() | (F.trim("__text", F.lit(" \t\r\n\f\v")) != "")))
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.when(F.col("__cut").isNull(), F.col(length_col)).otherwise(
            F.length(text_col).cast(docs.schema[length_col].dataType)))
    return changed.select(docs.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with the line it repeats."""
    return repeated_lines(read_table(spark, data_dir, "documents"))

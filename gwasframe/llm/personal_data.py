"""Personal data in text, by fixed formats and by contexts learned from them.

Emails, IP addresses, payment cards and phone numbers have a format. What
stands right before them is a lexical pattern ("reach me at", "card no:"). A
graph joins patterns to the identifiers they introduce; scores pass back and
forth from the known ones, and patterns that come out with high confidence
reveal identifiers whose format nobody declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.llm.storage import keep, read_table

# Formats in the order in which they are listed. Atomic quantifiers and the
# look-behinds find what the plain formats find, in linear time:
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([\x20-]?[0-9])+
#   phone \+[0-9][\x20().0-9-]+[0-9]
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What an undeclared identifier may look like: a run of letters, digits and
# inner marks that holds a digit.
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Za-z._-]*+[0-9])[A-Za-z0-9]++(?:[._-][A-Za-z0-9]++)*+"
LEARNED = "id"
LEAST_LENGTH, LEAST_DIGITS = 6, 4
# Characters before an identifier in which its pattern lies.
CONTEXT = 60
# A pattern counts with so many different known identifiers, and reveals others from this confidence.
LEAST_SUPPORT = 5
CONFIDENCE = 0.8
ROUNDS = 3
SPAN = "struct<start:int,end:int,value:string,before:string>"


def _spans(text: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their places and what stands before them."""
    quoted = "r'" + pattern + "'"
    found = f"regexp_extract_all({text}, {quoted}, 0)"
    # The pieces between matches give the places; texts without a match are not split.
    return F.expr(f"""
        CASE WHEN {text} RLIKE {quoted} THEN aggregate(
            zip_with({found}, split({text}, {quoted}, -1), (value, gap) -> struct(value, gap)),
            struct(0 AS at, CAST(array() AS array<{SPAN}>) AS spans),
            (s, m) -> IF(m.value IS NULL, s, struct(
                s.at + length(m.gap) + length(m.value) AS at,
                concat(s.spans, array(struct(
                    s.at + length(m.gap) AS start, s.at + length(m.gap) + length(m.value) AS end,
                    m.value AS value, right(m.gap, {CONTEXT}) AS before))) AS spans)),
            s -> s.spans)
        ELSE CAST(array() AS array<{SPAN}>) END""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_parts(address: Column) -> Column:
    """Whether every part of a dotted address is at most 255."""
    return F.forall(F.split(address, "[.]"), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


VALID = {
    "email": lambda v: F.lit(True),
    "ip": _small_parts,
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid(kind: str) -> Column:
    return F.filter(kind, lambda s: VALID[kind](s["value"])).alias(kind)


def _pattern(before: Column) -> Column:
    """The label with its mark ("password=", "card no: "), or else the last two words."""
    label = F.regexp_extract(before, r"(\S+\s*[=:#]+\s*[\"'(]*)$", 1)
    return F.lower(F.when(label != "", label).otherwise(F.regexp_extract(before, r"(\S+\s+\S+\s+)$", 1)))


def confident_patterns(links: DataFrame, least_support: int = LEAST_SUPPORT, confidence: float = CONFIDENCE,
                       rounds: int = ROUNDS) -> DataFrame:
    """Patterns that mostly introduce identifiers, from ``(pattern, value, known)`` links.

    Known values have score 1. In each round a pattern's confidence is the mean
    over its values. It qualifies with at least ``confidence`` and
    ``least_support`` different values that score as much, and what it
    introduces then counts as revealed: such a value scores the highest confidence of
    its qualified patterns in the next round, and so supports further patterns.
    """
    edges = keep(links.groupBy("pattern", "value").agg(F.max(F.col("known").cast("double")).alias("known")), "links")
    values = edges.select("value", "known").groupBy("value").agg(F.max("known").alias("score"))
    for i in range(rounds):
        patterns = keep(edges.join(values, "value").groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.count_if(F.col("score") >= confidence).alias("support"))
            .where((F.col("confidence") >= confidence) & (F.col("support") >= least_support)), "patterns")
        if i < rounds - 1:
            values = edges.join(patterns, "pattern", "left").groupBy("value").agg(
                F.greatest(F.max("known"), F.max("confidence")).alias("score"))
    return patterns.select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, email, ip, card, phone, id)``: spans of each kind for every row.

    A span has ``start`` and ``end`` (code points, end exclusive) and
    ``value``; ``id`` holds identifiers that only a learned pattern reveals,
    none of which overlaps another span. Null and empty texts have no spans.
    Repeated rows give a row each, but a value counts once towards a pattern.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = text.select("doc_id", *(_spans("text", p).alias(k) for k, p in {**FORMATS, LEARNED: IDENTIFIER}.items()))
    checked = found.select("doc_id", LEARNED, *map(_valid, FORMATS))
    known = F.concat(*FORMATS)
    shaped = F.filter(LEARNED, lambda s: (F.length(s["value"]) >= LEAST_LENGTH)
                      & (F.length(_digits(s["value"])) >= LEAST_DIGITS))
    free = F.filter(shaped, lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = keep(checked.select(F.monotonically_increasing_id().alias("row"), "doc_id", *FORMATS, free.alias(LEARNED)),
                 "spans")

    def links(kinds: Column, is_known: bool) -> DataFrame:
        each = spans.select("row", F.explode(kinds).alias("span"))
        return each.select("row", "span", _pattern(F.col("span.before")).alias("pattern"),
                           F.col("span.value").alias("value"), F.lit(is_known).alias("known")).where("pattern <> ''")

    unknown = links(F.col(LEARNED), False)
    graph = links(known, True).select("pattern", "value", "known").union(unknown.select("pattern", "value", "known"))
    revealed = (unknown.join(confident_patterns(graph), "pattern", "left_semi")
                .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("revealed")))
    none = F.array().cast(f"array<{SPAN}>")
    out = spans.join(revealed, "row", "left").withColumn(LEARNED, F.coalesce("revealed", none))
    return out.select("doc_id", *(F.transform(k, lambda s: s.dropFields("before")).alias(k) for k in (*FORMATS, LEARNED)))


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, kinds in the given order, comma-joined."""
    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.concat_ws(",", *map(places, kinds))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS),
                        F.sha2(_listed(tuple(FORMATS)), 256).alias("base_sha256"),
                        _listed((*FORMATS, LEARNED)).alias("spans"))

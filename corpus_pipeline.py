"""Training sequences from raw documents, in five stages.

Documents of no known language go, repeated lines are cut, one document of
each group of near-duplicates stays, documents that share passages with the
benchmark go, and the rest is packed into sequences of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gwasframe.llm import decontamination, language, line_dedup, packing, simhash
from gwasframe.llm.storage import keep, read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language the network can tell: all but those without a letter, however unsure it is."""
    return language.of_known_language(docs, language.train(docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier document's or an earlier line."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("known language", known_language),
    ("fresh lines", fresh_lines),
    ("distinct documents", distinct_documents),
    ("clean of benchmark", clean_of_benchmark),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

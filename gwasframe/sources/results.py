"""Result sinks and the readers of earlier results.

Variant-level results are written by the executors as headered CSV parts;
only small, bounded results (top hits, chromosome tables) are written as one
ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_result(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV parts, one per task; text keeps its white space."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV result (a file or a folder of parts) with its schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_report(df: DataFrame, path: str, order_by: list, partition_by=()) -> None:
    """Write a small result as one ordered headered CSV file per folder.

    With ``partition_by`` every combination of those columns gets its own
    folder holding one file, in ``order_by`` order.  Only for results whose
    size is bounded by the number of chromosomes, populations and ranks,
    never by the number of variants.
    """
    partition_by = list(partition_by)
    if partition_by:
        shaped = df.repartition(*partition_by).sortWithinPartitions(*partition_by, *order_by)
        writer = shaped.write.partitionBy(*partition_by)
    else:
        writer = df.repartition(1).sortWithinPartitions(*order_by).write
    (writer.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_columnar(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet, optionally split into folders by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

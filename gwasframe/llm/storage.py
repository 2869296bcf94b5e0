"""Reading input tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gwasframe.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, label: str, compression: str = "snappy", **options: str | int) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, with Parquet ``options``, and return it read back.

    Later steps read the written copy, so a lost executor costs no more than
    the tasks it was running, and nothing before this point runs twice.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def blocks(batches: Iterable[pa.RecordBatch], characters: int) -> Iterator[list[tuple]]:
    """Rows of ``batches``, whose last column is a text, in blocks of at least so many characters (the last may be smaller)."""
    rows, size = [], 0
    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns)):
            rows.append(row)
            size += len(row[-1] or "") + 1
            if size >= characters:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows

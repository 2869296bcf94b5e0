"""Join helpers: broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasframe.session import ensure_checkpoint_dir

# Largest side, in bytes, that is broadcast after measuring it.
BROADCAST_BYTES = 256_000_000
# What a value takes beside its text.
VALUE_BYTES = 8


def size_in_bytes(df: DataFrame) -> int:
    """The measured length of all text, and a fixed width for every value."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    row = sum(texts, F.lit(VALUE_BYTES * len(df.columns))).cast("long")
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df`` once and mark it for broadcast when it has at most ``max_bytes``.

    The side is written to the checkpoint folder (so it is computed once and
    survives lost executors), measured from that copy, and broadcast only
    under the limit; above it the caller's join stays a shuffle join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if size_in_bytes(kept) <= max_bytes else kept

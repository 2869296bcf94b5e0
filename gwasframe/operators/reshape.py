"""Wide-to-long reshaping of per-population columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt_populations(df: DataFrame, pops, measures: dict[str, str],
                     keep=(), pop_column: str = "population") -> DataFrame:
    """One row per input row and population.

    ``measures`` maps an output name to a column template such as
    ``"beta_{pop}"``.  The rows are generated in the same stage as the scan
    (``inline`` of an array of structs), so only the named columns are read
    and nothing is shuffled.
    """
    structs = [F.struct(F.lit(p).alias(pop_column),
                        *[F.col(t.format(pop=p)).alias(name) for name, t in measures.items()])
               for p in pops]
    return df.select(*keep, F.inline(F.array(*structs)))


def union_all(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

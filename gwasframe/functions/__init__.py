"""Column-level building blocks (JVM-side expressions, no Python UDFs)."""

from gwasframe.functions.columns import (
    chr_index,
    effect_z,
    is_confident,
    is_divergent,
    is_scored,
    is_significant,
    neglog_to_p,
    p_to_neglog,
    variant_id,
)

__all__ = [
    "chr_index", "effect_z", "is_confident", "is_divergent", "is_scored",
    "is_significant", "neglog_to_p", "p_to_neglog", "variant_id",
]

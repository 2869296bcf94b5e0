"""Segments against plain decoding of whole chromosomes by the Viterbi algorithm."""

import math
import random
from itertools import groupby

import pytest

from gwasframe.plans import segments as S


def plain(variants):
    """Rows of ``segment`` for (trait, chr, pos, ref, alt, size), one chromosome after the other."""
    out = []
    for key, group in groupby(sorted(variants), key=lambda v: v[:2]):
        group = list(group)
        score, back = None, []
        for v in group:
            own = [-v[5]**2 / 2, -v[5]**2 / 8 - math.log(2)]
            if score is None:
                score = own
                continue
            ways = [[score[s] + math.log(0.95 if s == t else 0.05) for s in (0, 1)] for t in (0, 1)]
            back.append([w.index(max(w)) for w in ways])
            score = [max(w) + o for w, o in zip(ways, own)]
        states = [score.index(max(score))]
        for b in reversed(back):
            states.insert(0, b[states[0]])
        for n, (state, run) in enumerate(groupby(zip(states, group), key=lambda x: x[0]), 1):
            run = [v for _, v in run]
            out.append((*key, n, run[0][2], run[-1][2], bool(state), len(run), pytest.approx(sum(v[5] for v in run) / len(run))))
    return out


@pytest.mark.parametrize("bases", [50, 400, 5_000_000])
def test_segments_match_plain_decoding(spark, bases):
    """Variants made up so that states change within, between and over many stretches."""
    rng = random.Random(bases)
    variants = {("t", chrom, rng.randrange(3000), "A", alt): abs(rng.gauss(0, 2.5 if (i // 60) % 2 else 0.9))
                for chrom in ("1", "2", "X") for i in range(500) for alt in ("C", "CA")[: 1 + i % 2]}
    variants = [(*k, z) for k, z in variants.items()] + [("t", "3", 7, "A", "C", 9.0), ("u", "1", 7, "A", "C", 0.1)]
    df = spark.createDataFrame(variants, "trait string, chr string, pos int, ref string, alt string, size double")
    assert sorted(map(tuple, S.segment(df, bases).collect())) == plain(variants)


def test_every_variant_is_in_one_segment(spark, any_dir, any_con):
    got = S.divergence_segments(spark, any_dir).collect()
    for trait, table in (("triglyceride", "quant_sumstats"), ("diabetes", "casecontrol_sumstats")):
        usable = " AND ".join(f"low_confidence_{p} = false AND isfinite(beta_{p}) AND isfinite(se_{p}) AND se_{p} > 0" for p in ("CSA", "EUR"))
        n = any_con.execute(f"SELECT count(*) FROM (SELECT DISTINCT chr, pos, ref, alt FROM {table} WHERE chr IS NOT NULL AND {usable}) v").fetchone()[0]
        assert sum(r.n_variants for r in got if r.trait == trait) == n > 0

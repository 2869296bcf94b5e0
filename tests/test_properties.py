"""Randomised checks of the ranking and loci algorithms against direct Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gwasframe.functions import effect_z
from gwasframe.operators.loci import greedy_clump, merge_regions
from gwasframe.operators.ranking import rank_within_groups
from tests.test_loci import brute_clump

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
W = 1000


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 6).map(float)), min_size=1, max_size=60),
       parts=st.integers(1, 7))
def test_exact_ranks_match_sorting(spark, values, parts):
    df = spark.createDataFrame(values, "g string, v double").repartition(parts)
    got = sorted((r.g, r.rank, r.v, r.n) for r in rank_within_groups(df, ["g"], "v", True).collect())
    expected = []
    for g in sorted({x[0] for x in values}):
        vs = sorted((v for k, v in values if k == g), reverse=True)
        expected += [(g, i + 1, v, len(vs)) for i, v in enumerate(vs)]
    assert got == sorted(expected)


def _regions(positions, window):
    out, start, prev = {}, None, None
    for p in sorted(positions):
        if prev is None or p - prev > window:
            start = p
        out.setdefault(p, start)
        prev = p
    return out


@SETTINGS
@given(positions=st.lists(st.integers(0, 8 * W), min_size=1, max_size=40), parts=st.integers(1, 5))
def test_regions_match_a_sweep(spark, positions, parts):
    rows = [("t", "1", p) for p in positions]
    df = spark.createDataFrame(rows, "trait string, chr string, pos int").repartition(parts)
    got = {(r.pos, r.region_start) for r in merge_regions(df, ("trait", "chr"), W).collect()}
    assert got == set(_regions(positions, W).items())


@SETTINGS
@given(cands=st.lists(st.tuples(st.integers(0, 6 * W), st.integers(8, 14).map(float)), min_size=1, max_size=30,
                      unique_by=lambda c: c[0]),
       chrs=st.lists(st.sampled_from(["1", "2"]), min_size=30, max_size=30))
def test_clumping_matches_greedy_loop(spark, cands, chrs):
    rows = [("t", chrs[i], p, f"{chrs[i]}:{p}:A:C", s) for i, (p, s) in enumerate(cands)]
    df = spark.createDataFrame(rows, "trait string, chr string, pos int, variant_id string, score double")
    got = sorted((r.trait, r.chr, r.pos, r.variant_id, r.score, r.n_clumped)
                 for r in greedy_clump(df, ("trait", "chr"), W).collect())
    assert got == sorted(brute_clump(rows, W))


@SETTINGS
@given(st.lists(st.tuples(*[st.floats(-5, 5)] * 2, *[st.floats(0, 3)] * 2), min_size=1, max_size=20))
def test_swapping_populations_negates_z(spark, rows):
    df = spark.createDataFrame([(a, c, b, d) for a, b, c, d in rows], "ba double, sa double, bb double, sb double")
    out = df.select(effect_z("ba", "sa", "bb", "sb").alias("z"), effect_z("bb", "sb", "ba", "sa").alias("w"))
    for r in out.collect():
        assert (r.z is None and r.w is None) or r.z == -r.w


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from gwasframe.plans.divergence import divergence_by_chr, join_traits, score_divergence
    from gwasframe.operators.filters import clean_pair, filter_significant
    a = spark.read.parquet(f"{sf_dir}/quant_sumstats.parquet")
    b = spark.read.parquet(f"{sf_dir}/casecontrol_sumstats.parquet")

    def run(n):
        lead = filter_significant(clean_pair(a.repartition(n)), "EUR")
        scored = score_divergence(join_traits(lead, clean_pair(b.repartition(n)), "triglyceride", "diabetes"))
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                      for r in divergence_by_chr(scored).collect())
    one, many = run(1), run(9)
    assert one == many
    assert sum(r[-1] for r in one) == score_divergence(join_traits(
        filter_significant(clean_pair(a), "EUR"), clean_pair(b), "triglyceride", "diabetes")).count()


def test_missing_and_present_add_up(spark, sf_dir):
    from gwasframe.plans.profile import missing_counts_of
    df = spark.read.parquet(f"{sf_dir}/quant_sumstats.parquet")
    present = df.select([F.count(c).alias(c) for c in df.columns]).collect()[0].asDict()
    for r in missing_counts_of(df).collect():
        assert r.n_missing + present[r.column_name] == r.n_rows


NUMBER_TOKENS = ["NA", "NaN", "nan", "1.5e-01", "-6.263e-02", "+.5", "5.", ".", "1e5", "1E+05", "e5", "-", "",
                 " 1", "Inf", "0", "12x"]
INT_TOKENS = ["NA", "100", "+7", "007", "-3", "2147483647", "2147483648", "1.0", "", "x"]
FLAG_TOKENS = ["NA", "true", "false", "TRUE", "False", "", "1"]
TEXT_TOKENS = ["NA", "1", "X", "", "A", "ACGT", "nan"]


@st.composite
def delivered_line(draw):
    from gwasframe.schema import layout_schema
    fields = []
    for f in layout_schema("quantitative").fields:
        kind = f.dataType.typeName()
        pool = {"integer": INT_TOKENS, "double": NUMBER_TOKENS, "boolean": FLAG_TOKENS}.get(kind, TEXT_TOKENS)
        # Mostly valid values, so that good lines occur often.
        good = {"integer": "100", "double": "1.5e-01", "boolean": "false"}.get(kind, "A")
        fields.append(draw(st.sampled_from([good] * 8 + pool)))
    line = "\t".join(fields)
    return draw(st.sampled_from([line, line, line + "\r", line + "\t", "\t".join(fields[:-1])]))


@SETTINGS
@given(st.lists(delivered_line(), min_size=1, max_size=25))
def test_parser_matches_line_by_line_reading(spark, lines):
    import datetime as dt

    from gwasframe.plans import ingest as I
    from gwasframe.schema import layout_columns
    from tests.helpers import assert_same_rows
    from tests.test_ingest import reference_parse
    # Made-up delivery of one file: a header line, then the drawn lines.
    t = dt.datetime(2026, 3, 1)
    name = "QT-0001.shard000-0.tsv.gz"
    rows = [(name, t, 1, "\t".join(layout_columns("quantitative")))]
    rows += [(name, t, i + 2, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no long, line string")
    good, bad = reference_parse(rows)
    assert_same_rows(I.ingest(df).collect(), good)
    assert_same_rows(I.quarantine(df).collect(), bad)

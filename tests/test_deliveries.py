"""Redelivered files, text round trips and the traits delivered as text."""

import datetime as dt
import math

import pytest

from gwasframe.plans import divergence as D
from gwasframe.plans import ingest as I
from gwasframe.plans import variants as V
from gwasframe.schema import TRAITS, layout_columns, layout_schema
from gwasframe.sources.lines import LINES_SCHEMA
from gwasframe.sources.tables import LayoutError, read_sumstats, read_trait, write_sumstats_text
from tests.helpers import assert_same_rows

HEADER = layout_columns("quantitative")


def _line(**values):
    return "\t".join(str(values.get(c, "NA")) for c in HEADER)


def _delivery(spark, day, lines, header="\t".join(HEADER), name="QT-1.tsv.gz"):
    rows = [(name, dt.datetime(2024, 1, day), i, line) for i, line in enumerate([header, *lines], 1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_a_new_delivery_replaces_all_that_the_old_one_left(spark, out_dir):
    good, bad = _line(chr="1", pos=5, ref="A", alt="G"), _line(chr="1", pos="x", ref="A", alt="G")
    typed, quarantine = f"{out_dir}/typed/quantitative", f"{out_dir}/quarantine/quantitative"

    def counts():
        return I.read_by_file(spark, typed).count(), I.read_by_file(spark, quarantine).count()

    lines = _delivery(spark, 1, [good, bad]).union(_delivery(spark, 1, [good, bad], name="QT-2.tsv.gz"))
    I.ingest(lines, out_dir)
    assert counts() == (2, 2)
    I.ingest(_delivery(spark, 2, [good, good]), out_dir)
    assert counts() == (3, 1)
    I.ingest(_delivery(spark, 3, [good], header="chr"), out_dir)
    assert counts() == (1, 1)


def test_divergence_of_delivered_traits(spark):
    hit = dict(chr="1", pos=5, ref="A", alt="G", beta_CSA=0.5, se_CSA=0.3, beta_EUR=-0.5, se_EUR=0.4,
               low_confidence_CSA="false", low_confidence_EUR="false", neglog10_pval_EUR=9)
    lines = _delivery(spark, 1, [_line(**hit), _line(**{**hit, "beta_CSA": "NaN"}),
                                 _line(**{**hit, "neglog10_pval_EUR": 2}), "broken"])
    lines = lines.union(_delivery(spark, 1, [], name="QT-2.tsv.gz"))
    people = spark.createDataFrame([("QT-1", "continuous", "made up", 7, 9)],
                                   "phenocode string, trait_type string, description string, n_cases_CSA int, n_cases_EUR int")
    got = {r.phenocode: tuple(r)[1:] for r in I.delivered_divergence(lines, people).collect()}
    assert got["QT-1"] == ("continuous", "made up", 7, 9, 3, 2, 1, pytest.approx(2.0))
    assert got["QT-2"] == (None, None, None, None, 0, 0, 0, None)


def test_columns_of_an_unknown_layout_are_profiled(spark):
    lines = _delivery(spark, 1, ["1\tNaN\tx", "NA\t2.5\ty", "12\t-3\tNA", "short"], header="n\tvalue\tvalue")
    got = [tuple(r)[1:] for r in I.profile_columns(lines).orderBy("position").collect()]
    assert got == [(1, "n", "int", 2, 1, 1.0, 12.0), (2, "value", "double", 3, 0, -3.0, 2.5),
                   (3, "value", "string", 2, 1, None, None)]


def test_text_keeps_every_value(spark, out_dir):
    schema = layout_schema("quantitative")
    odd = [' a"b ', 7, "", "\\\"", math.nan, math.inf, 0.1 + 0.2, -0.0, 1e-300]
    rows = [tuple(odd + [None] * (len(schema) - len(odd))), tuple(["NA"] + [None] * (len(schema) - 1))]
    write_sumstats_text(spark.createDataFrame(rows, schema), f"{out_dir}/text")
    back = sorted((tuple(r) for r in read_sumstats(spark, f"{out_dir}/text", "quantitative").collect()), key=str)
    assert back[0][:4] == rows[0][:4] and math.isnan(back[0][4]) and back[0][5:] == rows[0][5:]
    assert back[1] == (None,) * len(schema)
    with pytest.raises(LayoutError):
        read_sumstats(spark, f"{out_dir}/text", "case_control")


def test_two_text_files_give_the_chromosome_summary(spark, sf_dir, out_dir):
    from gwasframe.divergence import main
    from gwasframe.sources.results import read_result
    for trait in TRAITS:
        write_sumstats_text(read_trait(spark, sf_dir, trait), f"{out_dir}/{trait}")
    main([f"{out_dir}/triglyceride", f"{out_dir}/diabetes", f"{out_dir}/out"])
    got = read_result(spark, f"{out_dir}/out/chromosome_summary", D.by_chr_schema())
    expected = D.divergence_by_chromosome(spark, sf_dir).collect()
    assert_same_rows(got.collect(), expected)
    pairs = D.divergence_by_chromosome_pair(spark, sf_dir, [("CSA", "EUR")])
    assert_same_rows(pairs.drop("pop_a", "pop_b").collect(), expected)


def test_population_tables(spark, sf_dir, out_dir):
    got = V.population_sumstats(spark, sf_dir, out_dir)
    people = spark.read.parquet(f"{sf_dir}/phenotypes.parquet").where("phenocode = 'CC-2001'").first()
    source = read_trait(spark, sf_dir, "diabetes").where("beta_EAS IS NOT NULL AND se_EAS IS NOT NULL")
    eas = got.where("trait = 'diabetes' AND population = 'EAS'")
    assert_same_rows(eas.select("chr", "pos", "other_allele", "effect_allele", "effect_af", "beta").collect(),
                     source.select("chr", "pos", "ref", "alt", "af_cases_EAS", "beta_EAS").collect())
    assert {r.n_samples for r in eas.select("n_samples").distinct().collect()} == {
        None if people.n_cases_EAS is None else people.n_cases_EAS + (people.n_controls_EAS or 0)}

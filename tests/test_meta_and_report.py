import math
import os

from gwasframe.plans import association as A
from gwasframe.plans import meta as M
from tests.helpers import assert_same_rows


def test_inverse_variance_check_by_hand(spark):
    pops = ["AFR", "CSA", "EUR"]
    cols = (["chr string", "pos int", "ref string", "alt string", "beta_meta_hq double", "se_meta_hq double"]
            + [f"beta_{p} double" for p in pops] + [f"se_{p} double" for p in pops])
    rows = [
        ("1", 10, "A", "G", 1.5, 1 / math.sqrt(2), 1.0, 9.0, 2.0, 1.0, 1.0, 1.0),   # CSA not in QC set
        ("1", 20, "A", "G", 5.0, 0.5, 1.0, 1.0, None, 0.0, 1.0, 1.0),               # AFR se 0, EUR missing
        ("1", 30, "A", "G", 1.0, 1.0, None, None, None, None, None, None),          # nothing to pool
    ]
    df = spark.createDataFrame(rows, ", ".join(cols))
    qc = spark.createDataFrame([(["AFR", "EUR"],)], "pops_pass_qc array<string>")
    got = {r.pos: r for r in M.inverse_variance_check(df, qc).collect()}
    assert got[10].n_pops_used == 2 and math.isclose(got[10].beta_ivw, 1.5)
    assert math.isclose(got[10].se_ivw, 1 / math.sqrt(2)) and got[10].disagrees is False
    assert got[20].n_pops_used == 0 and got[20].beta_ivw is None and got[20].disagrees is None
    assert got[30].beta_ivw is None


def test_inverse_variance_check_agrees_on_published_tables(spark, sf_dir):
    df = M.inverse_variance_meta_check(spark, sf_dir)
    counts = {(r.trait, r.disagrees): r["count"] for r in df.groupBy("trait", "disagrees").count().collect()}
    for trait in ("triglyceride", "diabetes"):
        agree = counts.get((trait, False), 0)
        assert agree > 0.9 * sum(v for (t, _), v in counts.items() if t == trait)


def test_association_report_writes_every_table(spark, sf_dir, out_dir):
    """The counts are those of the written files, and the files hold what the single jobs return."""
    summary = {(r.table, r.scale, r.trait, r.population): r for r in A.association_report(spark, sf_dir, out_dir).collect()}
    assert len(summary) == 4 * 2 * 2 * 2
    for (table, scale, trait, population), r in summary.items():
        assert r.path == f"{out_dir}/{table}_{scale}"
        written = spark.read.option("header", True).csv(r.path).where(f"trait = '{trait}' AND population = '{population}'")
        assert written.count() == r.n_rows > 0
    for name, job in (("manhattan_p", A.manhattan_points_pval), ("qq_neglog", A.qq_points_neglog)):
        single = job(spark, sf_dir)
        written = spark.read.schema(single.schema).option("header", True).csv(f"{out_dir}/{name}")
        assert_same_rows(written.collect(), single.collect())


def test_association_report_reads_each_trait_once(spark, sf_dir, monkeypatch):
    read = []
    monkeypatch.setattr(A, "read_trait", lambda spark, folder, trait, f=A.read_trait: read.append(trait) or f(spark, folder, trait))
    folders = {os.path.dirname(r.path) for r in A.association_report(spark, sf_dir).collect()}
    assert sorted(read) == ["diabetes", "triglyceride"] and len(folders) == 1

from gwasframe.operators.loci import greedy_clump, merge_regions
from gwasframe.plans import divergence as D
from gwasframe.plans import loci as L
from tests.helpers import assert_same_rows, compare_with_sql

W = 500_000
CHR_ORDER = {str(i): i for i in range(1, 23)} | {"X": 23}


def brute_clump(cands, window=W):
    """Greedy clumping exactly as stated: strongest remaining first, remove its window."""
    out = []
    for trait in sorted({c[0] for c in cands}):
        rest = sorted((c for c in cands if c[0] == trait),
                      key=lambda c: (-c[4], CHR_ORDER[c[1]], c[2], c[3]))
        while rest:
            lead = rest[0]
            removed = [c for c in rest if c[1] == lead[1] and abs(c[2] - lead[2]) <= window]
            out.append((trait, lead[1], lead[2], lead[3], lead[4], len(removed)))
            rest = [c for c in rest if c not in removed]
    return out


def test_regions_match_reference_sql(spark, any_dir, any_con):
    compare_with_sql(L.significant_loci_regions(spark, any_dir), any_con, L.SIGNIFICANT_LOCI_REGIONS_SQL)


def test_clumping_matches_greedy_loop(spark, any_dir, any_con):
    cands = any_con.execute(f"SELECT trait, chr, pos, variant_id, score FROM ({L.CANDIDATES_SQL}) c").fetchall()
    assert_same_rows(L.distance_clumping(spark, any_dir).collect(), brute_clump(cands))


def _cands(spark, rows):
    return spark.createDataFrame(rows, "trait string, chr string, pos int, variant_id string, score double")


def test_clumping_chain_needs_several_rounds(spark):
    # A falling chain of scores, each variant 300 kb from the next: greedy
    # keeps every second one, which takes one round per lead.
    rows = [("t", "1", 1_000_000 + i * 300_000, f"1:{1_000_000 + i * 300_000}:A:C", 100.0 - i) for i in range(9)]
    got = L.clump(_cands(spark, rows)).collect()
    assert_same_rows(got, brute_clump(rows))
    assert sorted(r.pos for r in got) == [1_000_000 + i * 600_000 for i in range(5)]


def test_clumping_ties_and_credit(spark):
    rows = [
        ("t", "2", 10, "2:10:A:C", 50.0), ("t", "2", 10, "2:10:A:G", 50.0),   # tie on score and pos
        ("t", "2", 500_010, "2:500010:A:C", 20.0),                            # exactly one window away
        ("t", "2", 900_000, "2:900000:T:C", 30.0),                            # its own lead
        ("t", "3", 400_000, "3:400000:G:A", 10.0),
    ]
    got = L.clump(_cands(spark, rows)).collect()
    assert_same_rows(got, brute_clump(rows))
    assert sum(r.n_clumped for r in got) == len(rows)


def test_regions_bridge_across_buckets(spark):
    rows = [("t", "1", p, f"1:{p}:A:C", 9.0) for p in (499_999, 999_998, 1_499_998, 2_100_000, 2_100_000)]
    df = merge_regions(_cands(spark, rows), ("trait", "chr"), W)
    starts = sorted((r.pos, r.region_start) for r in df.collect())
    assert starts == [(499_999, 499_999), (999_998, 499_999), (1_499_998, 499_999),
                      (2_100_000, 2_100_000), (2_100_000, 2_100_000)]


def test_greedy_clump_empty_input(spark):
    assert greedy_clump(_cands(spark, []), ("trait", "chr"), W).count() == 0


def test_lead_variant_divergence_matches_direct_join(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    cands = con.execute(f"SELECT trait, chr, pos, variant_id, score FROM ({L.CANDIDATES_SQL}) c "
                        "WHERE trait = 'triglyceride'").fetchall()
    leads = {r[3]: r for r in brute_clump(cands)}
    scores = con.execute(f"SELECT variant_id, z_triglyceride, z_diabetes FROM ({D.DIVERGENCE_VARIANT_SCORES_SQL}) s"
                         ).fetchall()
    best = {}
    for vid, zt, zd in scores:
        key = (zt is not None, zt if zt is not None else 0.0, zd is not None, zd if zd is not None else 0.0)
        if vid not in best or key > best[vid][0]:
            best[vid] = (key, zt, zd)
    expected = [(vid, lead[1], lead[2], lead[4], lead[5], best[vid][1], best[vid][2])
                for vid, lead in leads.items() if vid in best]
    assert_same_rows(L.lead_variant_divergence(spark, sf_dir).collect(), expected)


def test_shared_lead_loci_match_direct_pairing(spark, any_dir, any_con):
    sf_dir, con = any_dir, any_con
    cands = con.execute(f"SELECT trait, chr, pos, variant_id, score FROM ({L.CANDIDATES_SQL}) c").fetchall()
    leads = brute_clump(cands)
    tg = [x for x in leads if x[0] == "triglyceride"]
    db = [x for x in leads if x[0] == "diabetes"]
    expected = [(a[1], a[3], a[2], a[4], b[3], b[2], b[4], abs(a[2] - b[2]))
                for a in tg for b in db if a[1] == b[1] and abs(a[2] - b[2]) <= W]
    assert_same_rows(L.shared_lead_loci(spark, sf_dir).collect(), expected)


def test_lead_pairs_at_the_window_edge(spark):
    cols = "chr string, pos int, variant_id string, neglog10_pval_EUR double"
    tg = spark.createDataFrame([("1", 1_000_000, "a", 10.0), ("1", 2_600_000, "b", 9.0)], cols)
    db = spark.createDataFrame([("1", 1_500_000, "c", 8.0), ("1", 1_500_001, "d", 8.0), ("2", 1_000_000, "e", 8.0)],
                               cols)
    got = sorted((r.tg_variant_id, r.db_variant_id, r.distance) for r in L.lead_pairs(tg, db, W).collect())
    assert got == [("a", "c", 500_000)]


def test_divergence_by_locus_matches_direct_credit(spark, any_dir, any_con):
    con = any_con
    cands = con.execute(f"SELECT trait, chr, pos, variant_id, score FROM ({L.CANDIDATES_SQL}) c "
                        "WHERE trait = 'triglyceride'").fetchall()
    leads = brute_clump(cands)
    scored = con.execute(f"""
        SELECT s.chr, CAST(split_part(s.variant_id, ':', 2) AS INTEGER) AS pos, z_triglyceride, z_diabetes
        FROM ({D.DIVERGENCE_VARIANT_SCORES_SQL}) s""").fetchall()
    groups = {}
    for chr_, pos, zt, zd in scored:
        near = [ld for ld in leads if ld[1] == chr_ and abs(ld[2] - pos) <= W]
        if not near:
            continue
        best = min(near, key=lambda ld: (-ld[4], ld[2], ld[3]))
        groups.setdefault((chr_, best[3], best[2]), []).append((zt, zd))
    expected = []
    for (chr_, vid, pos), zs in groups.items():
        ts = [abs(z) for z, _ in zs if z is not None]
        ds = [abs(z) for _, z in zs if z is not None]
        expected.append((chr_, vid, pos, len(zs), sum(ts) / len(ts) if ts else None, sum(ds) / len(ds) if ds else None))
    assert_same_rows(L.divergence_by_locus(spark, any_dir).collect(), expected)


def test_credit_goes_to_the_strongest_lead(spark):
    leads = spark.createDataFrame([("1", 1_000_000, "a", 20.0), ("1", 1_600_000, "b", 30.0)],
                                  "chr string, pos int, variant_id string, neglog10_pval_EUR double")
    rows = spark.createDataFrame([("1", 1_300_000), ("1", 700_000), ("1", 2_200_000), ("2", 1_000_000)],
                                 "chr string, pos int")
    got = sorted((r.pos, r.lead_variant_id) for r in L.credit_to_leads(rows, leads, W).collect())
    assert got == [(700_000, "a"), (1_300_000, "b")]

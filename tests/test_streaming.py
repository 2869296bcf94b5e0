import os
import tempfile

from pyspark.sql import functions as F

from gwasframe.plans import ingest as I
from gwasframe.streaming import ingest as S
from tests.helpers import assert_same_rows


def _stage_deliveries(spark, sf_dir, landing, deliveries, start=0):
    """Land each delivery as its own Parquet file, in landing order."""
    lines = spark.read.parquet(f"{sf_dir}/sumstats_lines.parquet")
    staging = tempfile.mkdtemp(prefix="staging-")
    for i, (f, t) in enumerate(deliveries, start):
        one = lines.where((F.col("file_name") == f) & (F.col("landed_at") == t)).coalesce(1)
        folder = os.path.join(staging, f"d{i}")
        one.write.parquet(folder)
        part = [p for p in os.listdir(folder) if p.endswith(".parquet")][0]
        os.rename(os.path.join(folder, part), os.path.join(landing, f"delivery-{i:04d}.parquet"))


def _expected_status(con):
    return con.execute("""
        WITH d AS (SELECT file_name, landed_at FROM sumstats_lines GROUP BY ALL),
        f AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS n FROM d GROUP BY file_name)
        SELECT file_name, landed_at, n FROM f""").fetchall()


def _typed_now(spark, out):
    parts = [S.current_rows(spark, out, k).select(*[c for c in I.INGEST_COLUMNS])
             for k in ("quantitative", "case_control")]
    return parts[0].unionByName(parts[1])


def test_stream_over_table_equals_batch_ingest(spark, sf_dir, con, out_dir):
    status = S.incremental_file_ingest(spark, sf_dir, out_dir).collect()
    expected = {f: (t, n) for f, t, n in _expected_status(con)}
    assert {r.file_name for r in status} == set(expected)
    headers = {(r.file_name, r.landed_at): r.header_ok for r in I.header_validation(spark, sf_dir).collect()}
    batch_rows = I.ingest_sumstats_files(spark, sf_dir).collect()
    bad = I.quarantine_bad_lines(spark, sf_dir).collect()
    for r in status:
        assert r.n_deliveries == expected[r.file_name][1]
        assert r.header_ok == headers[(r.file_name, r.landed_at)]
        assert r.n_loaded == sum(1 for b in batch_rows if b.file_name == r.file_name)
        assert r.n_quarantined == sum(1 for b in bad if b.file_name == r.file_name)
    assert_same_rows(_typed_now(spark, out_dir).collect(), batch_rows)


def test_restart_neither_loses_nor_repeats(spark, sf_dir, con):
    root = tempfile.mkdtemp(prefix="landing-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    order = con.execute("SELECT DISTINCT file_name, landed_at FROM sumstats_lines ORDER BY landed_at").fetchall()
    half = len(order) // 2
    _stage_deliveries(spark, sf_dir, landing, order[:half])
    S.run_incremental_ingest(spark, S.lines_stream(spark, landing, max_files_per_trigger=2), out)
    first = S.ingest_status(spark, out).count()
    assert first == len({f for f, _ in order[:half]})
    # More deliveries land; the query restarts from its checkpoint.
    _stage_deliveries(spark, sf_dir, landing, order[half:], start=half)
    S.run_incremental_ingest(spark, S.lines_stream(spark, landing, max_files_per_trigger=2), out)
    status = {r.file_name: r for r in S.ingest_status(spark, out).collect()}
    expected = {f: (t, n) for f, t, n in _expected_status(con)}
    assert set(status) == set(expected)
    for f, (t, n) in expected.items():
        assert status[f].n_deliveries == n
    assert_same_rows(_typed_now(spark, out).collect(), I.ingest_sumstats_files(spark, sf_dir).collect())


def test_replayed_batch_changes_nothing(spark, sf_dir, out_dir):
    lines = spark.read.parquet(f"{sf_dir}/sumstats_lines.parquet")
    step = S.IngestBatch(out_dir)
    step(lines, 0)
    once = sorted(S.ingest_status(spark, out_dir).collect())
    step(lines, 0)
    assert sorted(S.ingest_status(spark, out_dir).collect()) == once


def test_daily_landing_counts(spark, sf_dir, con, out_dir):
    got = S.daily_landing_counts(spark, sf_dir, out_dir).collect()
    expected = con.execute("""
        SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT (file_name, landed_at)),
               count(DISTINCT file_name), count(*) FROM sumstats_lines GROUP BY 1""").fetchall()
    assert_same_rows(got, expected)


def test_significant_lines_per_file(spark, sf_dir, out_dir):
    got = S.significant_lines_per_file(spark, sf_dir, out_dir).collect()
    rows = I.ingest_sumstats_files(spark, sf_dir)
    accepted = [r.file_name for r in I.header_validation(spark, sf_dir).where("header_ok").collect()]
    counts = {r.file_name: (r.n, r.s) for r in rows.groupBy("file_name").agg(
        F.count("*").alias("n"),
        F.count_if((F.col("neglog10_pval_EUR") > 7.301) & ~F.isnan("neglog10_pval_EUR")
                   & (F.col("low_confidence_EUR") == F.lit(False))).alias("s")).collect()}
    latest_ok = {r.file_name for r in S.ingest_status(spark, out_dir).where("header_ok").collect()}
    assert set(r.file_name for r in got) == latest_ok
    assert latest_ok <= set(accepted)
    for r in got:
        assert (r.n_loaded, r.n_significant) == counts.get(r.file_name, (0, 0))


def test_stream_status_matches_reference_sql(spark, sf_dir, con, out_dir):
    from tests.helpers import compare_with_sql
    compare_with_sql(S.incremental_file_ingest(spark, sf_dir, out_dir), con, S.INCREMENTAL_FILE_INGEST_SQL)


def test_significant_lines_match_reference_sql(spark, sf_dir, con, out_dir):
    from tests.helpers import compare_with_sql
    compare_with_sql(S.significant_lines_per_file(spark, sf_dir, out_dir), con, S.SIGNIFICANT_LINES_PER_FILE_SQL)


def test_stream_reads_a_table_kept_as_a_folder(spark, sf_dir, con, out_dir):
    from tests.helpers import compare_with_sql
    folder = os.path.join(out_dir, "data")
    # The same delivered lines, written by Spark as a folder of part files.
    spark.read.parquet(f"{sf_dir}/sumstats_lines.parquet").repartition(3).write.parquet(
        f"{folder}/sumstats_lines.parquet")
    got = S.daily_landing_counts(spark, folder, os.path.join(out_dir, "counts"))
    compare_with_sql(got, con, S.DAILY_LANDING_COUNTS_SQL)


def test_delivery_split_over_landing_files_and_batches(spark, sf_dir, con):
    """The header lands last, and the query restarts in between."""
    root = tempfile.mkdtemp(prefix="landing-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    lines = spark.read.parquet(f"{sf_dir}/sumstats_lines.parquet")
    parts = [lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1 AND line_no > 1"), lines.where("line_no = 1")]
    for i, part in enumerate(parts):
        folder = os.path.join(root, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        name = [p for p in os.listdir(folder) if p.endswith(".parquet")][0]
        os.rename(os.path.join(folder, name), os.path.join(landing, f"part-{i}.parquet"))
        S.run_incremental_ingest(spark, S.lines_stream(spark, landing, max_files_per_trigger=1), out)
    assert_same_rows(_typed_now(spark, out).collect(), I.ingest_sumstats_files(spark, sf_dir).collect())
    bad = [r for k in ("quantitative", "case_control") for r in S.current_bad_lines(spark, out, k).collect()]
    assert_same_rows(bad, I.quarantine_bad_lines(spark, sf_dir).collect())

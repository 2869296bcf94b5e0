"""The delivery log against SQL over all lines, exact sets, and a stream that stops and starts again."""

import datetime as dt
import os
import random

import pytest

from gwasframe.streaming import deliveries as D
from gwasframe.streaming.ingest import lines_stream
from tests.helpers import compare_with_sql

SCHEMA = "file_name string, landed_at timestamp, line_no long, line string"
START = dt.datetime(2026, 2, 2, 12)


def test_sessions_match_reference_sql(spark, any_dir, any_con):
    compare_with_sql(D.delivery_sessions(spark, any_dir), any_con, D.DELIVERY_SESSIONS_SQL)


def test_shares_match_exact_sets(spark, any_dir, any_con):
    got = {(r.file_name, r.landed_at): r for r in D.redelivery_change(spark, any_dir).collect()}
    lines = {}
    for name, landed, number, line in any_con.execute("SELECT file_name, timezone('UTC', landed_at), line_no, line FROM sumstats_lines").fetchall():
        lines.setdefault((name, landed), []).extend([line] if number > 1 else [])
    pairs = [(a, max(b for b in lines if b[0] == a[0] and b < a)) for a in lines if any(b[0] == a[0] and b < a for b in lines)]
    assert len(got) == len(pairs) > 0
    for now, before in pairs:
        r, new, old = got[now], {*lines[now]}, {*lines[before]}
        assert (r.previous_landed_at, r.n_lines, r.n_previous_lines) == (before[1], len(lines[now]), len(lines[before]))
        assert r.share_kept == (pytest.approx(len(new & old) / len(old)) if old else None)
        assert r.share_known == (pytest.approx(len(new & old) / len(new)) if new else None)


def test_long_files_stay_within_tolerance(spark, out_dir):
    """More lines than a sketch holds; the second delivery has a tenth of the first and as much of its own."""
    first, second = range(1, 200_001), range(180_001, 220_001)
    rows = spark.range(2, 200_002).selectExpr("'f.tsv'", f"TIMESTAMP'{START}'", "id", "concat('line ', id - 1)").union(
        spark.range(2, 40_002).selectExpr("'f.tsv'", f"TIMESTAMP'{START + dt.timedelta(1)}'", "id", "concat('line ', id + 179999)"))
    rows.toDF("file_name", "landed_at", "line_no", "line").write.parquet(f"{out_dir}/landing")
    D.keep_log(lines_stream(spark, f"{out_dir}/landing"), f"{out_dir}/kept")
    r = D.changes(D.deliveries(spark, f"{out_dir}/kept")).first()
    shared = len({*first} & {*second})
    assert r.share_kept == pytest.approx(shared / len(first), abs=0.05) and r.share_known == pytest.approx(shared / len(second), abs=0.05)


def test_restart_and_late_delivery(spark, out_dir):
    """A delivery spread over batches counts once, and a late one joins two sessions."""
    days = {"a": 0, "b": 6, "d": 18, "c": 12}  # c arrives last
    rows = [(f"QT-1.{name}", START + dt.timedelta(day), n, f"{name}{n}") for name, day in days.items() for n in (1, 2, 3)]
    random.Random(1).shuffle(rows)
    late = [r for r in rows if r[0] == "QT-1.c"]
    for n, part in enumerate([rows[0::2], rows[1::2]]):
        spark.createDataFrame([r for r in part if r not in late], SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
        D.keep_log(lines_stream(spark, f"{out_dir}/landing", max_files_per_trigger=1), f"{out_dir}/kept")
    before = D.sessions(D.deliveries(spark, f"{out_dir}/kept")).collect()
    assert sorted((r.n_deliveries, r.n_lines) for r in before) == [(1, 3), (2, 6)]
    spark.createDataFrame(late, SCHEMA).write.mode("append").parquet(f"{out_dir}/landing")
    D.keep_log(lines_stream(spark, f"{out_dir}/landing"), f"{out_dir}/kept")
    after, = D.sessions(D.deliveries(spark, f"{out_dir}/kept")).collect()
    assert (after.phenocode, after.n_deliveries, after.n_files, after.n_lines) == ("QT-1", 4, 4, 12)
    assert after.session_end - after.session_start == dt.timedelta(18) and os.path.isdir(f"{out_dir}/kept/log")

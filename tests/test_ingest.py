import datetime as dt
import math
import re

import pytest

from gwasframe.plans import ingest as I
from gwasframe.schema import layout_columns, layout_schema
from tests.helpers import assert_same_rows, compare_with_sql

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _strip(s):
    return s[:-1] if s.endswith("\r") else s


def _layout(name):
    return "quantitative" if name.startswith("QT-") else "case_control" if name.startswith("CC-") else None


def reference_parse(rows):
    """Straightforward Python reading of the delivery rules, line by line."""
    latest = {}
    for f, t, n, line in rows:
        latest[f] = max(latest.get(f, t), t)
    by_file = {}
    for f, t, n, line in rows:
        if t == latest[f]:
            by_file.setdefault(f, {})[n] = line
    good, bad = [], []
    for f, lines in by_file.items():
        kind = _layout(f)
        if kind is None or 1 not in lines:
            continue
        header = "\t".join(layout_columns(kind))
        if _strip(lines[1]) != header:
            continue
        schema = layout_schema(kind)
        for n, line in lines.items():
            if n == 1:
                continue
            text = _strip(line)
            fields = text.split("\t")
            if text == header:
                bad.append((f, n, line, "repeated_header"))
                continue
            if len(fields) != len(schema.fields):
                bad.append((f, n, line, "field_count"))
                continue
            values, ok = {}, True
            for fld, v in zip(schema.fields, fields):
                name, typ = fld.name, fld.dataType.typeName()
                if v == "NA":
                    values[name] = None
                elif typ == "string":
                    values[name] = v
                elif typ == "integer":
                    ok = ok and bool(INT.match(v)) and -2**31 <= int(v) < 2**31
                    values[name] = int(v) if ok else None
                elif typ == "double":
                    ok = ok and (bool(DEC.match(v)) or v == "NaN")
                    values[name] = float(v) if ok else None
                else:
                    ok = ok and v in ("true", "false")
                    values[name] = v == "true"
            if not ok:
                bad.append((f, n, line, "bad_value"))
                continue
            good.append(tuple([f, f.split(".")[0], n] + [values[c] for c in I.INGEST_COLUMNS[3:]]))
    return good, bad


@pytest.fixture(scope="module")
def line_rows(any_con):
    return any_con.execute("SELECT file_name, landed_at, line_no, line FROM sumstats_lines").fetchall()


def test_ingest_matches_line_by_line_reading(spark, any_dir, line_rows):
    good, _ = reference_parse(line_rows)
    assert_same_rows(I.ingest_sumstats_files(spark, any_dir).collect(), good)


def test_quarantine_matches_line_by_line_reading(spark, any_dir, line_rows):
    _, bad = reference_parse(line_rows)
    assert_same_rows(I.quarantine_bad_lines(spark, any_dir).collect(), bad)


def test_header_validation_matches_sql(spark, sf_dir, con):
    compare_with_sql(I.header_validation(spark, sf_dir), con, I.HEADER_VALIDATION_SQL)


def test_sample_sizes_match_sql(spark, sf_dir, con):
    compare_with_sql(I.sample_size_by_population(spark, sf_dir), con, I.SAMPLE_SIZE_BY_POPULATION_SQL)


def test_file_coverage_matches_sql(spark, sf_dir, con):
    compare_with_sql(I.phenotype_file_coverage(spark, sf_dir), con, I.PHENOTYPE_FILE_COVERAGE_SQL)


def _reference_types(rows):
    latest = {}
    for f, t, n, line in rows:
        latest[f] = max(latest.get(f, t), t)
    files = {}
    for f, t, n, line in rows:
        if t == latest[f]:
            files.setdefault(f, {})[n] = _strip(line)
    out = []
    for f, lines in files.items():
        if 1 not in lines:
            continue
        names = lines[1].split("\t")
        cols = [[] for _ in names]
        for n, text in lines.items():
            if n == 1 or text == lines[1]:
                continue
            fields = text.split("\t")
            if len(fields) != len(names):
                continue
            for i, v in enumerate(fields):
                if v != "NA":
                    cols[i].append(v)
        for i, (name, vals) in enumerate(zip(names, cols)):
            if vals and all(INT.match(v) and -2**31 <= int(v) < 2**31 for v in vals):
                kind = "int"
            elif vals and all(DEC.match(v) or v == "NaN" for v in vals):
                kind = "double"
            elif vals and all(v.lower() in ("true", "false") for v in vals):
                kind = "boolean"
            else:
                kind = "string"
            out.append((f, i + 1, name, kind))
    return out


def test_infer_types_matches_reference(spark, any_dir, line_rows):
    assert_same_rows(I.infer_column_types(spark, any_dir).collect(), _reference_types(line_rows))


def test_hand_built_lines(spark):
    # Made-up delivery lines covering each rule.
    quant = layout_columns("quantitative")
    header = "\t".join(quant)
    good = "\t".join(["1", "100", "A", "G"] + ["1.5e-01"] * 34 + ["false"] * 6)
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [
        ("QT-0001.shard000-0.tsv.gz", t0, 1, header), ("QT-0001.shard000-0.tsv.gz", t0, 2, good[:20]),
        ("QT-0001.shard000-0.tsv.gz", t1, 1, header + "\r"), ("QT-0001.shard000-0.tsv.gz", t1, 2, good + "\r"),
        ("QT-0001.shard000-0.tsv.gz", t1, 3, header), ("QT-0001.shard000-0.tsv.gz", t1, 4, good + "\t"),
        ("QT-0001.shard000-0.tsv.gz", t1, 5, good.replace("false", "FALSE", 1)),
        ("QT-0001.shard000-0.tsv.gz", t1, 6, good.replace("1.5e-01", "nan", 1)),
        ("QT-0001.shard000-0.tsv.gz", t1, 7, good.replace("1.5e-01", "NaN", 1)),
        ("QT-0002.shard000-0.tsv.gz", t0, 1, header.replace("beta_EUR", "BETA_EUR")),
        ("QT-0002.shard000-0.tsv.gz", t0, 2, good),
    ]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no long, line string")
    bad = {(r.line_no, r.reason) for r in I.quarantine(lines).collect()}
    assert bad == {(3, "repeated_header"), (4, "field_count"), (5, "bad_value"), (6, "bad_value")}
    typed = I.ingest(lines).collect()
    assert sorted(r.line_no for r in typed) == [2, 7]
    assert all(r.file_name.startswith("QT-0001") for r in typed)
    nan_row = [r for r in typed if r.line_no == 7][0]
    assert math.isnan(nan_row.beta_CSA) or math.isnan(nan_row.se_CSA) or nan_row.pos == 100


@pytest.mark.parametrize("job,sql", [
    (I.ingest_sumstats_files, I.INGEST_SUMSTATS_FILES_SQL),
    (I.quarantine_bad_lines, I.QUARANTINE_BAD_LINES_SQL),
    (I.infer_column_types, I.INFER_COLUMN_TYPES_SQL),
], ids=["ingest", "quarantine", "infer"])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    compare_with_sql(job(spark, sf_dir), con, sql)

"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("quant_sumstats", "casecontrol_sumstats", "sumstats_lines", "phenotypes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None) -> None:
    """Multiset equality of two row lists; floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert _close(u, v), f"row {i} column {name}: {u!r} != {v!r}\n{x}\n{y}"


def compare_with_sql(df, con, sql: str) -> None:
    """Compare a DataFrame with the rows of a DuckDB query, column by column in order."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.execute(sql).description]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert_same_rows(df.collect(), expected, df.columns)

"""Delivered trait files as lines of text.

A delivery is one landing of a file: every line carries ``file_name``,
``landed_at`` and ``line_no`` (1-based, line 1 is the header).  The file
name starts with the trait code: ``QT-`` codes use the quantitative layout,
``CC-`` codes the case/control layout.  A file may land more than once (for
example a truncated delivery followed by a complete one); only its latest
delivery counts.

Parsing is expressed with Spark's own functions: ``split`` on tabs, one
validity test per column (regular expressions and ``try_cast``), then typed
columns.  Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasframe.schema import layout_columns, layout_schema

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Trait-code prefix of a file name and the layout it declares.
LAYOUT_BY_PREFIX = {"QT-": "quantitative", "CC-": "case_control"}

# Number syntax of the delivered text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
MISSING = "NA"


def strip_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, "\\r\\z", "")


def layout_of(file_name: Column) -> Column:
    """'quantitative' or 'case_control' from the file name's trait code; NULL otherwise."""
    out = F.lit(None).cast("string")
    for prefix, kind in reversed(list(LAYOUT_BY_PREFIX.items())):
        out = F.when(file_name.startswith(prefix), F.lit(kind)).otherwise(out)
    return out


def phenocode_of(file_name: Column) -> Column:
    """The trait code: the file name before its first '.'."""
    return F.substring_index(file_name, ".", 1)


def layout_header(kind: str) -> str:
    return "\t".join(layout_columns(kind))


def _layout_array(layout: Column, kind_to_names) -> Column:
    out = F.lit(None).cast("array<string>")
    for kind, names in kind_to_names.items():
        out = F.when(layout == F.lit(kind), F.array(*[F.lit(n) for n in names])).otherwise(out)
    return out


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with its header line (less one trailing CR) and line count.

    A single aggregate over the lines; no separate header lookup.
    """
    return lines.groupBy("file_name", "landed_at").agg(
        F.max(F.when(F.col("line_no") == 1, strip_cr(F.col("line")))).alias("header"),
        F.count(F.lit(1)).alias("n_lines"))


def check_headers(delivered: DataFrame) -> DataFrame:
    """Add layout, header_ok and the missing and unexpected column lists to deliveries."""
    layout = layout_of(F.col("file_name"))
    names = {k: layout_columns(k) for k in LAYOUT_BY_PREFIX.values()}
    expected = _layout_array(layout, names)
    found = F.coalesce(F.split(F.col("header"), "\t", -1), F.array().cast("array<string>"))
    expected_text = F.lit(None).cast("string")
    for kind in names:
        expected_text = F.when(layout == F.lit(kind), F.lit(layout_header(kind))).otherwise(expected_text)
    return delivered.select(
        "*", layout.alias("layout"),
        F.coalesce(F.col("header") == expected_text, F.lit(False)).alias("header_ok"),
        F.coalesce(F.filter(expected, lambda x: ~F.array_contains(found, x)),
                   F.array().cast("array<string>")).alias("missing_columns"),
        F.filter(found, lambda x: ~F.coalesce(F.array_contains(expected, x), F.lit(False))).alias(
            "unexpected_columns"))


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: layout, header_ok and the column differences."""
    return check_headers(deliveries(lines))


def latest_accepted(lines: DataFrame) -> DataFrame:
    """One row per file whose latest delivery has an accepted header: file_name, landed_at, layout."""
    checked = delivery_headers(lines)
    latest = checked.groupBy("file_name").agg(
        F.max_by(F.struct("landed_at", "layout", "header_ok"), "landed_at").alias("_d"))
    return latest.where(F.col("_d.header_ok")).select(
        "file_name", F.col("_d.landed_at").alias("landed_at"), F.col("_d.layout").alias("layout"))


def _field_pattern(dtype: T.DataType) -> str:
    """Regular expression of one field of the given type (``NA`` always allowed)."""
    if isinstance(dtype, T.StringType):
        return "[^\t]*"
    if isinstance(dtype, T.IntegerType):
        return "NA|[+-]?[0-9]+"
    if isinstance(dtype, T.DoubleType):
        return "NA|NaN|[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
    if isinstance(dtype, T.BooleanType):
        return "NA|true|false"
    raise TypeError(dtype)


def line_pattern(kind: str) -> str:
    """One anchored expression that a well-formed data line of a layout matches."""
    return "^" + "\t".join(f"(?:{_field_pattern(f.dataType)})" for f in layout_schema(kind).fields) + r"\z"


def _by_layout(values: dict) -> Column:
    out = None
    for kind, value in values.items():
        out = (F.when(F.col("layout") == F.lit(kind), value) if out is None
               else out.when(F.col("layout") == F.lit(kind), value))
    return out


def _sql_typed(field: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, T.BooleanType):
        return f"({field} = 'true')"
    return f"try_cast({field} AS {dtype.simpleString().upper()})"


def parse_lines(data_lines: DataFrame, columns: list[str], kinds=tuple(LAYOUT_BY_PREFIX.values())) -> DataFrame:
    """Parse data lines whose ``layout`` column names their declared layout.

    Returns ``file_name``, ``landed_at``, ``line_no``, ``line``, ``reason``
    (NULL for a good line; else 'repeated_header', 'field_count' or
    'bad_value', the first that applies) and ``columns`` typed; each column
    is taken from its position in the line's own layout.  ``NA`` is NULL in
    any column.  One pass handles every layout; the typed columns are
    written as SQL expression text so a wide layout is built in one call.
    """
    schemas = {k: layout_schema(k) for k in kinds}
    types = {f.name: f.dataType for k in kinds for f in schemas[k].fields}
    base = (data_lines.withColumn("_text", strip_cr(F.col("line")))
                      .withColumn("_f", F.split(F.col("_text"), "\t", -1)))
    pattern_ok = _by_layout({k: F.col("_text").rlike(line_pattern(k)) for k in kinds})
    typed, int_checks = [], []
    for name in columns:
        idx = "CASE layout " + " ".join(
            f"WHEN '{k}' THEN {layout_columns(k).index(name) + 1}" for k in kinds) + " END"
        field = f"try_element_at(_f, {idx})"
        typed.append(f"CASE WHEN {field} = '{MISSING}' THEN NULL ELSE {_sql_typed(field, types[name])} END "
                     f"AS `{name}`")
        if isinstance(types[name], T.IntegerType):
            int_checks.append(f"({field} = '{MISSING}' OR try_cast({field} AS INT) IS NOT NULL)")
    valid = pattern_ok
    if int_checks:
        valid = valid & F.expr(" AND ".join(int_checks))
    n_fields = _by_layout({k: F.lit(len(schemas[k].fields)) for k in kinds})
    header = _by_layout({k: F.lit(layout_header(k)) for k in kinds})
    reason = (F.when(F.col("_text") == header, F.lit("repeated_header"))
              .when(F.size(F.col("_f")) != n_fields, F.lit("field_count"))
              .when(~valid, F.lit("bad_value")))
    with_reason = base.withColumn("reason", reason)
    return with_reason.selectExpr("file_name", "landed_at", "line_no", "line", "reason", *typed)


def parse_delivery_lines(data_lines: DataFrame, kind: str) -> DataFrame:
    """Parse data lines of one layout into every column of that layout (see ``parse_lines``)."""
    return parse_lines(data_lines.withColumn("layout", F.lit(kind)), layout_columns(kind), (kind,))

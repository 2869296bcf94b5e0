"""Typed trait tables.

``read_sumstats`` accepts either a columnar copy (Parquet) or the delivered
delimited text (optionally gzip-compressed TSV).  In both cases the full
header is compared with the declared layout before any row is read: Spark's
own ``FAILFAST`` and ``enforceSchema=False`` only check the columns a query
touches, so they cannot stand in for this check.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasframe.schema import TRAITS, column_type, layout_columns, layout_schema


# Files whose first lines are fetched at the same time.
HEADERS_AT_ONCE = 64


class LayoutError(ValueError):
    """A file's header does not match its declared layout."""


def _is_text(path: str) -> bool:
    lower = str(path).lower()
    return any(lower.endswith(ext) for ext in (".tsv", ".tsv.gz", ".txt", ".txt.gz",
                                               ".csv", ".csv.gz", ".bgz"))


def check_header(found: list[str], kind: str, source: str) -> None:
    """Raise ``LayoutError`` unless ``found`` equals the layout's names in order."""
    expected = layout_columns(kind)
    if list(found) != expected:
        missing = [c for c in expected if c not in found]
        extra = [c for c in found if c not in expected]
        raise LayoutError(
            f"{source}: header does not match the {kind} layout "
            f"(missing {missing}, unexpected {extra}, "
            f"{len(found)} columns instead of {len(expected)})")


def _input_files(spark: SparkSession, path: str):
    """Hadoop paths of the data files matched by ``path`` (a file, folder or glob)."""
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(conf)
    files = []
    for status in fs.globStatus(fs_path) or []:
        children = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        files += [c.getPath() for c in children
                  if c.isFile() and not c.getPath().getName().startswith(("_", "."))]
    return fs, files


def file_headers(spark: SparkSession, path: str, sep: str = "\t") -> dict[str, list[str]]:
    """The header of every file matched by ``path`` (a file, folder or glob).

    Reads only the first line of each file through the cluster's Hadoop
    FileSystem (so object stores work), decompressing by file extension as
    Spark does.  The work is one line per file, like listing the files.
    """
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    fs, files = _input_files(spark, path)

    def first_line(f) -> str | None:
        stream = fs.open(f)
        codec = codecs.getCodec(f)
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        lines = list(pool.map(first_line, files))
    return {f.toString(): [] if line is None else line.rstrip("\r").split(sep) for f, line in zip(files, lines)}


def _header(spark: SparkSession, path: str, sep: str) -> list[str]:
    """The header shared by every file of ``path``; a file that differs raises."""
    headers = file_headers(spark, path, sep)
    if not headers:
        raise LayoutError(f"{path}: no input files")
    distinct = {tuple(h) for h in headers.values()}
    if len(distinct) > 1:
        first = next(iter(headers.values()))
        odd = [f for f, h in headers.items() if h != first]
        raise LayoutError(f"{path}: files disagree on the header, for example {odd[:3]}")
    return list(distinct.pop())


def read_undeclared(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited trait file whose layout is not declared.

    A header equal to a known layout is read with that layout.  Otherwise
    each column's type comes from its name (``pos`` integer, flags boolean,
    statistics double, keys text); where a name is unknown, one scan infers
    the type from the values.  ``df.schema`` then shows the types.
    """
    found = _header(spark, path, sep)
    for kind in ("quantitative", "case_control"):
        if found == layout_columns(kind):
            return read_sumstats(spark, path, kind, sep)
    known = {c for k in ("quantitative", "case_control") for c in layout_columns(k)}
    types = [column_type(c) for c in found]
    if not known.issuperset(found):
        values = spark.read.option("sep", sep).option("header", True).option("nullValue", "NA")
        inferred = values.option("inferSchema", True).csv(path).schema
        types = [t if c in known else f.dataType for c, t, f in zip(found, types, inferred)]
    return _read_text(spark, path, T.StructType([T.StructField(c, t) for c, t in zip(found, types)]), sep)


def _read_text(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Typed rows of delimited text with a header; a value or line that doesn't fit fails the job.

    ``NA`` is null. Other text is taken as it stands, empty text, quotes and
    white space included, which a CSV reader would change.
    """
    lines = spark.read.text(path).where((F.col("value") != sep.join(schema.names)) & (F.col("value") != ""))
    fields = F.split("value", re.escape(sep), -1)
    fits = F.size(fields) == len(schema)
    split = lines.select(F.when(fits, fields).otherwise(F.raise_error(F.concat(
        F.lit(f"{path}: not {len(schema)} fields: "), "value"))).alias("f"))

    def typed(i: int, dtype: T.DataType) -> str:
        value = f"f[{i}]"
        if not isinstance(dtype, T.StringType):
            value = f"coalesce(try_cast({value} AS {dtype.simpleString()}), raise_error('unreadable value: ' || {value}))"
        return f"CASE WHEN f[{i}] <> 'NA' THEN {value} END"

    names = [f.name.replace("`", "``") for f in schema]
    return split.selectExpr(*[f"{typed(i, f.dataType)} AS `{n}`" for i, (f, n) in enumerate(zip(schema, names))])


def write_sumstats_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Overwrite ``path`` with gzip-compressed delimited text that ``read_sumstats`` reads back unchanged.

    Null is ``NA``. Text must not hold the separator or line breaks.
    """
    (df.write.mode("overwrite").option("sep", sep).option("header", True).option("compression", "gzip")
       .option("nullValue", "NA").option("emptyValue", "").option("quote", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_sumstats(spark: SparkSession, path: str, kind: str | None, sep: str = "\t") -> DataFrame:
    """Read one trait table with its declared layout.

    ``kind`` is ``quantitative`` or ``case_control``; ``None`` reads a
    delimited file without a declared layout (see ``read_undeclared``).
    Text input (a file, folder or glob of ``.tsv``/``.txt``/``.csv``, gzip
    or not) is read with ``NA`` as NULL and the typed schema after every
    file's header has been checked; Parquet input is checked column by
    column.  A gzip file must be named ``.gz``: Spark picks the codec from
    the extension, and a ``.bgz`` name would be read as noise.
    """
    if path.lower().endswith(".parquet"):
        names = []
    elif path.lower().endswith(".bgz"):
        names = [path]
    else:
        names = [f.getName() for f in _input_files(spark, path)[1]]
    if any(n.lower().endswith(".bgz") for n in names):
        raise LayoutError(f"{path}: rename block-gzip files to .gz so Spark decodes them")
    if kind is None:
        return read_undeclared(spark, path, sep)
    schema = layout_schema(kind)
    if _is_text(path) or any(_is_text(n) for n in names):
        check_header(_header(spark, path, sep), kind, path)
        return _read_text(spark, path, schema, sep)
    df = spark.read.parquet(path)
    check_header(df.columns, kind, path)
    wrong = [f.name for f, g in zip(df.schema.fields, schema.fields)
             if f.dataType != g.dataType]
    if wrong:
        raise LayoutError(f"{path}: columns with unexpected types: {wrong}")
    return df


def trait_path(data_dir: str, trait: str) -> str:
    table, _ = TRAITS[trait]
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_trait(spark: SparkSession, data_dir: str, trait: str) -> DataFrame:
    """The typed table of one study trait (``triglyceride`` or ``diabetes``)."""
    _, kind = TRAITS[trait]
    return read_sumstats(spark, trait_path(data_dir, trait), kind)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

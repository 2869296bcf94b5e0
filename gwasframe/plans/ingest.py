"""Batch ingestion of delivered trait files and the trait manifest.

The jobs read the raw lines of every delivery (``sumstats_lines``), keep
each file's latest delivery, accept a file only when its header equals the
declared layout, parse its data lines into typed rows and set aside the
lines that cannot be read, with the reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import effect_z, is_confident, is_significant
from gwasframe.operators.joins import broadcast_if_small
from gwasframe.operators.reshape import melt_populations, union_all
from gwasframe.schema import DEFAULT_POPS, DIVERGENCE_CRITICAL_Z, QUANT_POPULATIONS
from gwasframe.sources.lines import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    LAYOUT_BY_PREFIX,
    deliveries,
    delivery_headers,
    latest_accepted,
    layout_of,
    parse_delivery_lines,
    parse_lines,
    phenocode_of,
    strip_cr,
)
from gwasframe.session import ensure_checkpoint_dir
from gwasframe.sources.tables import read_table

# Columns of the typed rows returned by the ingestion job.
INGEST_COLUMNS = ["file_name", "phenocode", "line_no", "chr", "pos", "ref", "alt",
                  "beta_CSA", "se_CSA", "neglog10_pval_CSA", "low_confidence_CSA",
                  "beta_EUR", "se_EUR", "neglog10_pval_EUR", "low_confidence_EUR"]


def header_checks(lines: DataFrame) -> DataFrame:
    """Every delivery's header compared with the layout its trait code declares."""
    return delivery_headers(lines).select("file_name", "landed_at", "layout", "header_ok",
                                          "missing_columns", "unexpected_columns")


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every delivery (file_name, landed_at)."""
    return header_checks(read_table(spark, data_dir, "sumstats_lines"))


def accepted_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1) of latest deliveries whose header is accepted, with ``layout``.

    The accepted-file table (one row per file) is measured and broadcast
    under the size limit, so the lines are not shuffled by file and a file
    holding a large share of all lines does not land in one task.
    """
    accepted = broadcast_if_small(latest_accepted(lines))
    return lines.where(F.col("line_no") > 1).join(accepted, ["file_name", "landed_at"])


def parse_accepted(lines: DataFrame) -> dict[str, DataFrame]:
    """Parsed data lines of accepted latest deliveries, one DataFrame per layout."""
    data = accepted_data_lines(lines)
    return {kind: parse_delivery_lines(data.where(F.col("layout") == F.lit(kind)).drop("layout"), kind)
            .withColumn("phenocode", phenocode_of(F.col("file_name")))
            for kind in LAYOUT_BY_PREFIX.values()}


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason", "line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_by_file(df: DataFrame, path: str, delivered: DataFrame) -> None:
    """Write rows split by ``file_name``, replacing those of every ``delivered`` file.

    Where an earlier delivery left rows and the new one has none, a row that
    holds nothing but the file's name takes their place; ``read_by_file``
    skips such rows.
    """
    try:
        old = df.sparkSession.read.schema("file_name string").parquet(path)
    except AnalysisException:  # nothing written so far
        old = None
    if old is not None:
        emptied = (old.distinct().join(delivered.select("file_name"), "file_name", "left_semi")
                   .join(df.select("file_name"), "file_name", "left_anti").checkpoint())
        df = df.unionByName(emptied, allowMissingColumns=True)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("file_name").parquet(path))


def read_by_file(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_by_file`` has left, of all files' latest deliveries."""
    return spark.read.parquet(path).where("line_no IS NOT NULL")


def ingest(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted file (the CSA and EUR columns).

    With ``output_dir``: all layout columns are written per layout under
    ``typed/<layout>`` and bad lines under ``quarantine``, each split by
    file so a new delivery replaces all rows of its own file and no others
    (see ``read_by_file``).
    """
    if output_dir:
        ensure_checkpoint_dir(lines.sparkSession)
        written = []
        for kind, df in parse_accepted(lines).items():
            delivered = lines.where(layout_of(F.col("file_name")) == kind)
            parsed = df.checkpoint()  # both outputs read it
            write_by_file(good_rows(parsed), f"{output_dir}/typed/{kind}", delivered)
            write_by_file(bad_lines(parsed), f"{output_dir}/quarantine/{kind}", delivered)
            written.append(good_rows(parsed).select(*INGEST_COLUMNS))
        return union_all(written)
    both = parse_lines(accepted_data_lines(lines), INGEST_COLUMNS[3:])
    return good_rows(both).withColumn("phenocode", phenocode_of(F.col("file_name"))).select(*INGEST_COLUMNS)


def ingest_sumstats_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed rows of the accepted delivered files (see ``ingest``)."""
    return ingest(read_table(spark, data_dir, "sumstats_lines"), output_dir)


def delivered_divergence(lines: DataFrame, phenotypes: DataFrame) -> DataFrame:
    """CSA-versus-EUR divergence at the EUR-significant variants of every delivered trait.

    One row per trait code with an accepted file, beside the manifest's
    sample sizes; a trait's header line brings it in even when no data line
    is good.
    """
    accepted = broadcast_if_small(latest_accepted(lines))
    pair = ["beta_CSA", "se_CSA", "beta_EUR", "se_EUR"]
    parsed = parse_lines(lines.join(accepted, ["file_name", "landed_at"]),
                         ["pos", *pair, "neglog10_pval_EUR", "low_confidence_CSA", "low_confidence_EUR"])
    good = F.col("reason").isNull() & (F.col("line_no") > 1)
    used = good & is_confident("low_confidence_CSA", "low_confidence_EUR") & is_significant("neglog10_pval_EUR")
    for c in pair:
        used &= F.col(c).isNotNull()
    z = effect_z(*pair)
    scored = parsed.select(phenocode_of(F.col("file_name")).alias("phenocode"), good.alias("good"), used.alias("used"),
                           F.when(used & ~F.isnan(z), F.abs(z)).alias("z"))
    found = scored.groupBy("phenocode").agg(
        F.count_if("good").alias("n_loaded"), F.count_if("used").alias("num_variants"),
        F.count_if(F.col("z") > DIVERGENCE_CRITICAL_Z).alias("n_divergent"), F.avg("z").alias("mean_abs_z"))
    # The manifest has one row per trait and does not grow with the data.
    manifest = phenotypes.select("phenocode", "trait_type", "description",
                                 *[F.col(f"n_cases_{p}").cast("long").alias(f"n_cases_{p}") for p in DEFAULT_POPS])
    return found.join(F.broadcast(manifest), "phenocode", "left").select(
        *manifest.columns, "n_loaded", "num_variants", "n_divergent", "mean_abs_z")


def divergence_delivered_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence test on every delivered trait, beside its sample sizes."""
    return delivered_divergence(read_table(spark, data_dir, "sumstats_lines"),
                                read_table(spark, data_dir, "phenotypes"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad data lines of accepted latest deliveries, with their reason."""
    return bad_lines(parse_lines(accepted_data_lines(lines), ["pos"]))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Data lines of accepted files that cannot be read, with the first reason that applies."""
    lines = read_table(spark, data_dir, "sumstats_lines")
    if output_dir:
        ingest(lines, output_dir)
    return quarantine(lines)


def _is_int(v):
    return v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()


def profile_columns(lines: DataFrame) -> DataFrame:
    """Each header column's inferred type, missing values and range in the latest delivery.

    Values come from lines with the header's field count that differ from
    the header; ``NA`` is missing.  All fields are exploded and reduced by
    one aggregate per file and position.  Ranges leave NaN out.
    """
    latest = deliveries(lines).groupBy("file_name").agg(
        F.max_by(F.struct("landed_at", "header"), "landed_at").alias("_d"))
    heads = latest.where(F.col("_d.header").isNotNull()).select(
        "file_name", F.col("_d.landed_at").alias("landed_at"), F.col("_d.header").alias("header"))
    heads = broadcast_if_small(heads.withColumn("_n", F.size(F.split("header", "\t", -1))))
    data = lines.where(F.col("line_no") > 1).join(heads, ["file_name", "landed_at"])
    text = strip_cr(F.col("line"))
    data = data.where((text != F.col("header")) & (F.size(F.split(text, "\t", -1)) == F.col("_n")))
    fields = data.select("file_name", F.posexplode(F.split(text, "\t", -1)).alias("_pos", "_field"))
    values = fields.withColumn("v", F.when(F.col("_field") != F.lit("NA"), F.col("_field")))
    v = F.col("v")
    number = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
    stats = values.groupBy("file_name", "_pos").agg(
        F.bool_and(F.when(v.isNotNull(), _is_int(v))).alias("_int"),
        F.bool_and(v.rlike(DECIMAL_PATTERN) | (v == F.lit("NaN"))).alias("_dec"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("_bool"),
        F.count(v).alias("n_values"), F.count_if(v.isNull()).alias("n_missing"),
        F.min(number).alias("_min"), F.max(number).alias("_max"))
    names = heads.select("file_name", F.posexplode(F.split("header", "\t", -1)).alias("_pos", "column_name"))
    out = names.join(stats, ["file_name", "_pos"], "left")
    kind = (F.when(F.col("_int"), "int").when(F.col("_dec"), "double").when(F.col("_bool"), "boolean")
            .otherwise("string"))
    is_number = F.coalesce(F.col("_int") | F.col("_dec"), F.lit(False))
    return out.select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name",
                      kind.alias("inferred_type"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_values", "n_missing")],
                      F.when(is_number, F.col("_min")).alias("min_value"),
                      F.when(is_number, F.col("_max")).alias("max_value"))


def infer_types(lines: DataFrame) -> DataFrame:
    """Each header column's type inferred from the values of the latest delivery."""
    return profile_columns(lines).select("file_name", "position", "column_name", "inferred_type")


def profile_undeclared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types, missing values and ranges of every delivered column, whether its layout is known or not."""
    return profile_columns(read_table(spark, data_dir, "sumstats_lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every column of every delivered file (latest delivery)."""
    return infer_types(read_table(spark, data_dir, "sumstats_lines"))


def file_coverage(phenotypes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest trait: files, deliveries and data lines of the latest deliveries."""
    per_delivery = lines.groupBy("file_name", "landed_at").agg(
        F.count_if(F.col("line_no") > 1).alias("_data_lines"))
    latest = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.max_by("_data_lines", "landed_at").alias("_data_lines"))
    per_code = latest.groupBy(phenocode_of(F.col("file_name")).alias("phenocode")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_deliveries").alias("n_deliveries"),
        F.sum("_data_lines").alias("n_data_lines"))
    # The manifest has one row per trait and does not grow with the data.
    out = F.broadcast(phenotypes.select("phenocode", "trait_type")).join(per_code, "phenocode", "left")
    return out.select("phenocode", "trait_type",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("n_files", "n_deliveries", "n_data_lines")])


def phenotype_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, deliveries and data lines delivered for each trait of the manifest."""
    return file_coverage(read_table(spark, data_dir, "phenotypes"), read_table(spark, data_dir, "sumstats_lines"))


def sample_sizes(phenotypes: DataFrame, pops=QUANT_POPULATIONS) -> DataFrame:
    """Per trait type and population: traits analysed, traits passing QC, total samples."""
    long = melt_populations(phenotypes, pops, {"cases": "n_cases_{pop}", "controls": "n_controls_{pop}"},
                            keep=["trait_type", "pops_pass_qc"])
    out = long.groupBy("trait_type", "population").agg(
        F.count("cases").alias("n_traits"),
        F.count_if(F.array_contains("pops_pass_qc", F.col("population"))).alias("n_pass_qc"),
        F.sum("cases").alias("total_cases"), F.sum("controls").alias("total_controls"))
    return out.where(F.col("n_traits") > 0)


def sample_size_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits analysed and total samples per trait type and population, from the manifest."""
    return sample_sizes(read_table(spark, data_dir, "phenotypes"))


# Reference SQL (DuckDB dialect) for the jobs above.

def _layout_case(expr: str, quant: str, cc: str) -> str:
    return f"CASE WHEN starts_with({expr}, 'QT-') THEN {quant} WHEN starts_with({expr}, 'CC-') THEN {cc} END"


def _names(kind: str) -> list[str]:
    from gwasframe.schema import layout_columns
    return layout_columns(kind)


_Q_LIST = "[" + ", ".join(f"'{c}'" for c in _names("quantitative")) + "]"
_C_LIST = "[" + ", ".join(f"'{c}'" for c in _names("case_control")) + "]"

HEADER_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, landed_at FROM sumstats_lines),
h AS (SELECT file_name, landed_at, regexp_replace(line, '\\r$', '') AS header FROM sumstats_lines WHERE line_no = 1),
x AS (SELECT d.file_name, d.landed_at, h.header,
             {_layout_case('d.file_name', "'quantitative'", "'case_control'")} AS layout,
             {_layout_case('d.file_name', _Q_LIST, _C_LIST)} AS expected,
             coalesce(string_split(h.header, chr(9)), []) AS found
      FROM d LEFT JOIN h USING (file_name, landed_at))
SELECT file_name, landed_at, layout, coalesce(header = array_to_string(expected, chr(9)), false) AS header_ok,
       coalesce(list_filter(expected, lambda c: NOT list_contains(found, c)), []) AS missing_columns,
       list_filter(found, lambda c: NOT coalesce(list_contains(expected, c), false)) AS unexpected_columns
FROM x
"""

SAMPLE_SIZE_BY_POPULATION_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT trait_type, '{p}' AS population, count(n_cases_{p}) AS n_traits, "
    f"count(*) FILTER (WHERE list_contains(pops_pass_qc, '{p}')) AS n_pass_qc, "
    f"CAST(sum(n_cases_{p}) AS BIGINT) AS total_cases, CAST(sum(n_controls_{p}) AS BIGINT) AS total_controls "
    f"FROM phenotypes GROUP BY trait_type" for p in QUANT_POPULATIONS) + ") s WHERE n_traits > 0"

PHENOTYPE_FILE_COVERAGE_SQL = """
WITH d AS (SELECT file_name, landed_at, count(*) FILTER (WHERE line_no > 1) AS dl FROM sumstats_lines GROUP BY ALL),
f AS (SELECT file_name, count(*) AS nd, arg_max(dl, landed_at) AS dl FROM d GROUP BY file_name),
c AS (SELECT split_part(file_name, '.', 1) AS phenocode, count(*) AS n_files, sum(nd) AS n_deliveries,
             sum(dl) AS n_data_lines FROM f GROUP BY 1)
SELECT p.phenocode, p.trait_type, CAST(coalesce(n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(n_deliveries, 0) AS BIGINT) AS n_deliveries, CAST(coalesce(n_data_lines, 0) AS BIGINT) AS n_data_lines
FROM phenotypes p LEFT JOIN c USING (phenocode)
"""


def _case_layout(values: dict) -> str:
    return "CASE layout " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in values.items()) + " END"


def _parsed_lines_sql() -> str:
    from gwasframe.schema import layout_schema
    from gwasframe.sources.lines import line_pattern
    kinds = ("quantitative", "case_control")
    header = {k: "'" + "\t".join(_names(k)) + "'" for k in kinds}
    n_fields = {k: len(_names(k)) for k in kinds}
    pattern = {k: "'" + line_pattern(k) + "'" for k in kinds}
    types = {f.name: f.dataType.typeName() for k in kinds for f in layout_schema(k).fields}
    cols = []
    for name in INGEST_COLUMNS[3:]:
        field = f"f[{_case_layout({k: _names(k).index(name) + 1 for k in kinds})}]"
        typed = {"string": field, "integer": f"TRY_CAST({field} AS INTEGER)",
                 "double": f"TRY_CAST({field} AS DOUBLE)", "boolean": f"({field} = 'true')"}[types[name]]
        cols.append(f"CASE WHEN {field} = 'NA' THEN NULL ELSE {typed} END AS {name}")
    pos = f"f[{_case_layout({k: _names(k).index('pos') + 1 for k in kinds})}]"
    return f"""
WITH d AS (SELECT file_name, landed_at,
                  max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\\r$', '') END) AS header
           FROM sumstats_lines GROUP BY ALL),
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM d GROUP BY file_name),
acc AS (SELECT d.file_name, d.landed_at, x.layout FROM d JOIN latest USING (file_name, landed_at),
        LATERAL (SELECT {_layout_case('d.file_name', "'quantitative'", "'case_control'")} AS layout) x
        WHERE d.header = {_layout_case('d.file_name', header['quantitative'], header['case_control'])}),
l AS (SELECT s.file_name, s.landed_at, s.line_no, s.line, acc.layout,
             regexp_replace(s.line, '\\r$', '') AS text,
             string_split(regexp_replace(s.line, '\\r$', ''), chr(9)) AS f
      FROM sumstats_lines s JOIN acc USING (file_name, landed_at) WHERE s.line_no > 1)
SELECT file_name, landed_at, line_no, line,
       CASE WHEN text = {_case_layout(header)} THEN 'repeated_header'
            WHEN len(f) <> {_case_layout(n_fields)} THEN 'field_count'
            WHEN NOT regexp_full_match(text, {_case_layout(pattern)})
                 OR ({pos} <> 'NA' AND TRY_CAST({pos} AS INTEGER) IS NULL) THEN 'bad_value' END AS reason,
       {', '.join(cols)}
FROM l
"""


PARSED_LINES_SQL = _parsed_lines_sql()

INGEST_SUMSTATS_FILES_SQL = f"""
SELECT file_name, split_part(file_name, '.', 1) AS phenocode, line_no, {', '.join(INGEST_COLUMNS[3:])}
FROM ({PARSED_LINES_SQL}) p WHERE reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({PARSED_LINES_SQL}) p WHERE reason IS NOT NULL
"""

INFER_COLUMN_TYPES_SQL = r"""
WITH d AS (SELECT file_name, landed_at,
                  max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END) AS header
           FROM sumstats_lines GROUP BY ALL),
h AS (SELECT d.file_name, d.landed_at, d.header, string_split(d.header, chr(9)) AS names
      FROM d JOIN (SELECT file_name, max(landed_at) AS landed_at FROM d GROUP BY file_name) m
      USING (file_name, landed_at) WHERE d.header IS NOT NULL),
v AS (SELECT h.file_name, u.pos, u.v
      FROM sumstats_lines s JOIN h USING (file_name, landed_at),
           LATERAL (SELECT string_split(regexp_replace(s.line, '\r$', ''), chr(9)) AS f) x,
           LATERAL (SELECT unnest(range(1, len(x.f) + 1)) AS pos, unnest(x.f) AS v) u
      WHERE s.line_no > 1 AND regexp_replace(s.line, '\r$', '') <> h.header AND len(x.f) = len(h.names)
        AND u.v <> 'NA'),
a AS (SELECT file_name, pos,
             bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
             bool_and(regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR v = 'NaN') AS is_dec,
             bool_and(lower(v) IN ('true', 'false')) AS is_bool
      FROM v GROUP BY ALL),
n AS (SELECT file_name, unnest(range(1, len(names) + 1)) AS pos, unnest(names) AS column_name FROM h)
SELECT n.file_name, CAST(n.pos AS INTEGER) AS position, n.column_name,
       CASE WHEN is_int THEN 'int' WHEN is_dec THEN 'double' WHEN is_bool THEN 'boolean' ELSE 'string' END
         AS inferred_type
FROM n LEFT JOIN a USING (file_name, pos)
"""

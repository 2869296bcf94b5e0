"""Continuous ingestion of delivered trait files with Structured Streaming.

Deliveries land as lines (``file_name``, ``landed_at``, ``line_no``,
``line``) in a landing folder.  A streaming query reads them and hands each
micro-batch to ``IngestBatch``, which

1. parses the batch's data lines under the layout that their file's name
   declares and writes them, good and bad, under ``lines/<layout>/batch=<id>``;
2. records one *fact* row per delivery seen in the batch (the header check,
   if the header was in it, and how many lines are good and bad) under
   ``facts/batch=<id>``.

A delivery may be spread over several landing files and batches, in any
order: which header counts, which delivery is the latest and what it holds
is decided when the results are read, from all batches together.  Every
write replaces its own batch only, so a batch replayed after a restart
rewrites exactly what it wrote before: with the query's checkpoint (which
records the files already read) no line is lost or counted twice.  Readers
see only the rows of each file's latest delivery, and none if its header is
rejected.

The landing counts deliberately use no event-time watermark: a delivery
that lands out of order must still count in its own day, however late.
Each micro-batch therefore writes its partial counts per delivery, and the
daily totals are summed from those partials; the kept state grows with the
number of deliveries, never with the number of lines.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasframe.functions import is_confident, is_significant
from gwasframe.operators.reshape import union_all
from gwasframe.plans.ingest import bad_lines, good_rows
from gwasframe.session import ensure_checkpoint_dir
from gwasframe.sources.lines import (
    LAYOUT_BY_PREFIX,
    LINES_SCHEMA,
    delivery_headers,
    layout_of,
    parse_delivery_lines,
    phenocode_of,
)


def lines_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of delivered lines from Parquet files in ``landing_dir``.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing what an earlier run of the same batch wrote."""
    _overwrite_partitions(df.withColumn("batch", F.lit(batch_id).cast("long")), path, ["batch"])


class IngestBatch:
    """The ``foreachBatch`` function of the incremental ingestion query."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        delivery = ["file_name", "landed_at"]
        lines = batch.select(*delivery, "line_no", "line")
        data = lines.where(F.col("line_no") > 1).withColumn("layout", layout_of(F.col("file_name")))
        counts = []
        for kind in LAYOUT_BY_PREFIX.values():
            parsed = parse_delivery_lines(data.where(F.col("layout") == F.lit(kind)).drop("layout"), kind)
            _write_batch(parsed.withColumn("phenocode", phenocode_of(F.col("file_name")))
                         .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))),
                         f"{self.output_dir}/lines/{kind}", batch_id)
            written = _read_or_none(batch.sparkSession, f"{self.output_dir}/lines/{kind}")
            if written is not None:
                counts.append(written.where(F.col("batch") == batch_id).groupBy(*delivery).agg(
                    F.count_if(F.col("reason").isNull()).alias("n_loaded"),
                    F.count_if(F.col("reason").isNotNull()).alias("n_quarantined")))
        facts = delivery_headers(lines).select(
            *delivery, F.when(F.col("header").isNotNull(), F.col("header_ok")).alias("header_ok"))
        if counts:
            facts = facts.join(union_all(counts), delivery, "left")
        else:
            facts = facts.withColumns({n: F.lit(0) for n in ("n_loaded", "n_quarantined")})
        _write_batch(facts.select(*delivery, "header_ok", *(
            F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("n_loaded", "n_quarantined"))),
            f"{self.output_dir}/facts", batch_id)


def ingest_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per file: its latest delivery, the header check, loaded and quarantined lines, deliveries seen.

    Lines of a delivery whose header is missing or rejected count as neither.
    """
    facts = spark.read.parquet(f"{output_dir.rstrip('/')}/facts")
    ok = F.coalesce(F.max("header_ok"), F.lit(False))
    deliveries = facts.groupBy("file_name", "landed_at").agg(
        ok.alias("header_ok"), *(F.when(ok, F.sum(n)).otherwise(0).alias(n) for n in ("n_loaded", "n_quarantined")))
    latest = F.struct("landed_at", "header_ok", "n_loaded", "n_quarantined")
    return deliveries.groupBy("file_name").agg(
        F.max_by(latest, "landed_at").alias("_latest"), F.count(F.lit(1)).alias("n_deliveries")).select(
        "file_name", "_latest.*", "n_deliveries")


def _current_lines(spark: SparkSession, output_dir: str, kind: str) -> DataFrame | None:
    status = ingest_status(spark, output_dir).where(F.col("header_ok")).select("file_name", "landed_at")
    lines = _read_or_none(spark, f"{output_dir.rstrip('/')}/lines/{kind}")
    return None if lines is None else lines.drop("batch").join(status, ["file_name", "landed_at"], "left_semi")


def current_rows(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """Typed rows of each file's current accepted delivery, for one layout."""
    lines = _current_lines(spark, output_dir, kind)
    return spark.createDataFrame([], "file_name string") if lines is None else good_rows(lines)


def current_bad_lines(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """Unreadable lines of each file's current accepted delivery, with the reason, for one layout."""
    lines = _current_lines(spark, output_dir, kind)
    if lines is None:
        return spark.createDataFrame([], "file_name string, line_no long, line string, reason string")
    return bad_lines(lines)


def run_incremental_ingest(spark: SparkSession, stream: DataFrame, output_dir: str,
                           checkpoint: str | None = None, available_now: bool = True):
    """Start the ingestion query; with ``available_now`` it stops when caught up.

    Returns the StreamingQuery (already finished when ``available_now``).
    """
    checkpoint = checkpoint or f"{output_dir.rstrip('/')}/_checkpoint"
    writer = stream.writeStream.foreachBatch(IngestBatch(output_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def table_stream(spark: SparkSession, data_dir: str, name: str = "sumstats_lines") -> DataFrame:
    """Stream a table of delivered lines kept as ``<name>.parquet`` under ``data_dir``.

    The table may be a single Parquet file or a folder of part files: the
    path is given as a pattern matching exactly that name, which Spark's
    file source expands either way.
    """
    return spark.readStream.schema(LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def _output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    if output_dir:
        return output_dir
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def incremental_file_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest ``sumstats_lines`` as a stream and return the per-file status.

    Without ``output_dir`` the state goes to a fresh folder inside the
    session's checkpoint folder.
    """
    out = _output_dir(spark, output_dir, "incremental-ingest")
    run_incremental_ingest(spark, table_stream(spark, data_dir), out)
    return ingest_status(spark, out)


def significant_per_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per accepted file: loaded rows and confident EUR genome-wide significant rows."""
    status = ingest_status(spark, output_dir).where(F.col("header_ok")).select("file_name")
    parts = []
    for kind in LAYOUT_BY_PREFIX.values():
        rows = current_rows(spark, output_dir, kind)
        if "neglog10_pval_EUR" in rows.columns:
            parts.append(rows.select("file_name", "neglog10_pval_EUR", "low_confidence_EUR"))
    sig = is_significant("neglog10_pval_EUR") & is_confident("low_confidence_EUR")
    if parts:
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_loaded"),
                                               F.count_if(sig).alias("n_significant"))
        out = status.join(counts, "file_name", "left")
    else:
        out = status.withColumn("n_loaded", F.lit(None)).withColumn("n_significant", F.lit(None))
    return out.select("file_name", F.coalesce(F.col("n_loaded"), F.lit(0)).cast("long").alias("n_loaded"),
                      F.coalesce(F.col("n_significant"), F.lit(0)).cast("long").alias("n_significant"))


def significant_lines_per_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the deliveries in, then count loaded and significant rows per accepted file."""
    out = _output_dir(spark, output_dir, "significant-lines")
    run_incremental_ingest(spark, table_stream(spark, data_dir), out)
    return significant_per_file(spark, out)


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


class LandingCountsBatch:
    """``foreachBatch`` function: per-batch line counts per delivery and day."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(utc_day(F.col("landed_at")).alias("day"), "file_name", "landed_at").agg(
            F.count(F.lit(1)).alias("n_lines")).withColumn("batch", F.lit(batch_id).cast("long"))
        _overwrite_partitions(partial, f"{self.output_dir}/partials", ["batch"])


def landing_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per UTC day: deliveries, distinct files and lines, from the per-batch partials."""
    partials = spark.read.parquet(f"{output_dir.rstrip('/')}/partials")
    per_delivery = partials.groupBy("day", "file_name", "landed_at").agg(F.sum("n_lines").alias("n_lines"))
    return per_delivery.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_distinct("file_name").alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"))


def daily_landing_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliveries, files and lines landed per UTC day, computed over the delivery stream."""
    out = _output_dir(spark, output_dir, "landing-counts")
    stream = table_stream(spark, data_dir)
    query = (stream.writeStream.foreachBatch(LandingCountsBatch(out))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return landing_counts(spark, out)


# Reference SQL (DuckDB dialect) for the daily landing counts.
DAILY_LANDING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(DISTINCT (file_name, landed_at)) AS n_deliveries,
       count(DISTINCT file_name) AS n_files, count(*) AS n_lines
FROM sumstats_lines GROUP BY 1
"""


def _status_sql() -> str:
    from gwasframe.plans.ingest import HEADER_VALIDATION_SQL, PARSED_LINES_SQL
    return f"""
WITH h AS ({HEADER_VALIDATION_SQL}),
f AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS n_deliveries FROM h GROUP BY file_name),
p AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
             count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined FROM ({PARSED_LINES_SQL}) x GROUP BY file_name)
SELECT f.file_name, f.landed_at, h.header_ok, CAST(coalesce(p.n_loaded, 0) AS BIGINT) AS n_loaded,
       CAST(coalesce(p.n_quarantined, 0) AS BIGINT) AS n_quarantined, f.n_deliveries
FROM f JOIN h USING (file_name, landed_at) LEFT JOIN p USING (file_name)
"""


INCREMENTAL_FILE_INGEST_SQL = _status_sql()


def _significant_sql() -> str:
    from gwasframe.plans.ingest import INGEST_SUMSTATS_FILES_SQL
    return f"""
WITH s AS ({INCREMENTAL_FILE_INGEST_SQL}),
r AS (SELECT file_name, count(*) AS n,
             count(*) FILTER (WHERE neglog10_pval_EUR > 7.301 AND NOT isnan(neglog10_pval_EUR)
                               AND low_confidence_EUR = false) AS k
      FROM ({INGEST_SUMSTATS_FILES_SQL}) i GROUP BY file_name)
SELECT s.file_name, CAST(coalesce(r.n, 0) AS BIGINT) AS n_loaded, CAST(coalesce(r.k, 0) AS BIGINT) AS n_significant
FROM s LEFT JOIN r USING (file_name) WHERE s.header_ok
"""


SIGNIFICANT_LINES_PER_FILE_SQL = _significant_sql()

"""A log of deliveries kept from the stream of their lines, and what it tells.

Each micro-batch adds a row for every delivery it saw: how many lines, and a
sketch of the set of data lines, which stays small however long the file is. A
delivery spread over several batches is put together when the log is read. A batch
that runs again after a restart replaces its own rows, so nothing is lost or
counted twice, and lines may arrive in any order: no watermark drops a late one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasframe.session import new_shared_folder
from gwasframe.sources.lines import phenocode_of
from gwasframe.streaming.ingest import table_stream

# Sketches hold 2 ** SKETCH_BITS hashes (at most 128 kB). Up to so many different
# lines they are exact; a share of a file a tenth as long as the other is then off by about 0.01.
SKETCH_BITS = 14
# A delivery that lands so much later than the one before opens a new session.
SESSION_GAP = "INTERVAL 7 DAYS"


class LogBatch:
    """The ``foreachBatch`` function that keeps the log."""

    def __init__(self, output_dir: str):
        self.path = f"{output_dir.rstrip('/')}/log"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        data = F.when(F.col("line_no") > 1, F.col("line"))
        seen = batch.groupBy("file_name", "landed_at").agg(
            F.count("*").alias("n_lines"), F.count(data).alias("n_data_lines"),
            F.theta_sketch_agg(data, SKETCH_BITS).alias("sketch"))
        (seen.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path))


def keep_log(stream: DataFrame, output_dir: str) -> None:
    """Bring the log in ``output_dir`` up to date with a stream of delivered lines, from where the last call ended."""
    (stream.writeStream.foreachBatch(LogBatch(output_dir)).option("checkpointLocation", f"{output_dir.rstrip('/')}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per logged delivery: ``file_name``, ``landed_at``, ``n_lines``, ``n_data_lines`` and ``sketch``."""
    log = spark.read.parquet(f"{output_dir.rstrip('/')}/log")
    return log.groupBy("file_name", "landed_at").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_data_lines").alias("n_data_lines"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))


def sessions(log: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Bursts of ``deliveries`` per trait: each lands less than ``gap`` after the one before."""
    rows = log.select(phenocode_of(F.col("file_name")).alias("phenocode"), "file_name", "landed_at", "n_lines")
    along = Window.partitionBy("phenocode").orderBy("landed_at")
    goes_on = F.col("landed_at") < F.lag("landed_at").over(along) + F.expr(gap)
    opened = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("landed_at"))
    return (rows.withColumn("session_start", opened).withColumn("session_start", F.max("session_start").over(along))
            .groupBy("phenocode", "session_start").agg(
                F.max("landed_at").alias("session_end"), F.count("*").alias("n_deliveries"),
                F.count_distinct("file_name").alias("n_files"), F.sum("n_lines").alias("n_lines")))


def changes(log: DataFrame) -> DataFrame:
    """For every delivery of a file that was delivered before: how far the two share their data lines.

    ``share_kept`` is the part of the previous delivery's different lines that came again, ``share_known``
    the part of this one's that had come before; null where there are none. Only the sketches are compared.
    """
    along = Window.partitionBy("file_name").orderBy("landed_at")
    pairs = log.select("file_name", "landed_at", F.lag("landed_at").over(along).alias("previous_landed_at"),
                       F.col("n_data_lines").alias("n_lines"), F.lag("n_data_lines").over(along).alias("n_previous_lines"),
                       "sketch", F.lag("sketch").over(along).alias("previous")).where("previous_landed_at IS NOT NULL")
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "previous"))

    def share(sketch: str) -> Column:
        size = F.theta_sketch_estimate(sketch)
        return F.when(size > 0, F.least(both / size, F.lit(1.0)))

    return pairs.select("file_name", "landed_at", "previous_landed_at", "n_lines", "n_previous_lines",
                        share("previous").alias("share_kept"), share("sketch").alias("share_known"))


def _logged(spark: SparkSession, data_dir: str, output_dir: str | None) -> DataFrame:
    folder = output_dir or new_shared_folder(spark)
    keep_log(table_stream(spark, data_dir), folder)
    return deliveries(spark, folder)


def delivery_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bursts of deliveries per trait. The log goes to ``output_dir``, by default a new folder on shared storage."""
    return sessions(_logged(spark, data_dir, output_dir))


def redelivery_change(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How much of its previous delivery each redelivered file keeps, from the logged sketches alone."""
    return changes(_logged(spark, data_dir, output_dir))


DELIVERY_SESSIONS_SQL = """
WITH d AS (SELECT split_part(file_name, '.', 1) AS phenocode, file_name, landed_at, count(*) AS n FROM sumstats_lines GROUP BY ALL),
s AS (SELECT *, CASE WHEN landed_at < lag(landed_at) OVER w + INTERVAL 7 DAY THEN 0 ELSE 1 END AS opens
      FROM d WINDOW w AS (PARTITION BY phenocode ORDER BY landed_at)),
t AS (SELECT *, sum(opens) OVER (PARTITION BY phenocode ORDER BY landed_at) AS session FROM s)
SELECT phenocode, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS n_deliveries,
       count(DISTINCT file_name) AS n_files, CAST(sum(n) AS BIGINT) AS n_lines
FROM t GROUP BY phenocode, session
"""

"""Requests per minute and status class from a stream of log lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import new_run_dir
from tidemark.sources.access_log import PARSED_REQUESTS_SQL, with_parsed_fields
from tidemark.sources.tables import schema_of
from tidemark.streaming.common import (commit_batch, new_attempt, read_batches, read_stream,
                                       write_batch)

_DELTA = ("minute_start TIMESTAMP_NTZ, status_class STRING, "
                            "n_requests BIGINT, n_bytes BIGINT, max_response_seconds DOUBLE")
_QUARANTINE = "line_no BIGINT, server STRING, line STRING"


def status_class(status):
    """'2xx' .. '5xx' by the first digit, else 'other'."""
    first = F.floor(status / 100)
    return (F.when(first.isin(2, 3, 4, 5), F.concat(first.cast("string"), F.lit("xx")))
            .otherwise(F.lit("other")))


class AccessStatusStream:
    """Per-minute request counts by status class, kept as streaming state.

    Two queries read the same lines.  The counting query parses them and
    runs a native streaming aggregation per (minute, status class) in
    update mode: the running counts live in the checkpoint's state store,
    a late line simply updates its minute, and each micro-batch appends
    the rows it changed (as a committed attempt).  The table is the latest
    row per key.  The quarantine query appends lines that do not parse to
    a Parquet file sink, which is exactly-once through its own log.  Line
    numbers are unique in the log, and the source's offsets in the
    checkpoints make sure every line is read once.
    """

    def __init__(self, spark: SparkSession, source: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.max_files = max_files_per_trigger
        self.out = out_dir
        self.paths = {n: os.path.join(out_dir, n) for n in (
            "updates", "quarantine", "_checkpoint", "_checkpoint_quarantine")}

    def _parsed(self) -> DataFrame:
        lines = read_stream(self.spark, self.source, schema_of("access_log"), self.max_files)
        return with_parsed_fields(lines)

    def _counting(self) -> DataFrame:
        ok = self._parsed().filter(F.col("_ok"))
        return ok.groupBy(F.date_trunc("minute", "request_time").cast("timestamp_ntz")
                          .alias("minute_start"),
                          status_class(F.col("status")).alias("status_class")).agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
            F.max("response_seconds").alias("max_response_seconds"))

    def _handle(self, updated: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        write_batch(updated, self.paths["updates"], batch_id, attempt)
        commit_batch(self.spark, self.out, batch_id, attempt)

    def _queries(self, trigger: dict):
        counts = (self._counting().writeStream.outputMode("update")
                  .foreachBatch(self._handle)
                  .option("checkpointLocation", self.paths["_checkpoint"])
                  .trigger(**trigger).start())
        quarantine = (self._parsed().filter(~F.col("_ok")).select("line_no", "server", "line")
                      .writeStream.format("parquet").outputMode("append")
                      .option("path", self.paths["quarantine"])
                      .option("checkpointLocation", self.paths["_checkpoint_quarantine"])
                      .trigger(**trigger).start())
        return counts, quarantine

    def run(self) -> None:
        """Process all lines available now in both queries, then stop."""
        for q in self._queries({"availableNow": True}):
            q.awaitTermination()

    def start(self, interval: str = "1 minute"):
        """Keep both queries running; returns them (stop each with
        ``.stop()``; starting again resumes from the checkpoints)."""
        return self._queries({"processingTime": interval})

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(StructType.fromDDL(_QUARANTINE)).parquet(
            self.paths["quarantine"])

    def counts(self) -> DataFrame:
        d = read_batches(self.spark, self.out, "updates", StructType.fromDDL(_DELTA))
        last = Window.partitionBy("minute_start", "status_class").orderBy(
            F.col("batch_id").desc())
        return (d.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
                .select("minute_start", "status_class", "n_requests", "n_bytes",
                        "max_response_seconds"))


def stream_access_status_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    job = AccessStatusStream(spark, f"{root}/access_log.parquet",
                             new_run_dir(spark, "stream_access_status_minutes"))
    job.run()
    return job.counts()


STREAM_ACCESS_STATUS_MINUTES_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT date_trunc('minute', request_time) AS minute_start,
       CASE WHEN status // 100 IN (2, 3, 4, 5) THEN CAST(status // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       count(*) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes,
       max(response_seconds) AS max_response_seconds
FROM parsed GROUP BY 1, 2"""

"""Replay-free running totals per user over the shared event stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import first_copy
from tidemark.session import new_run_dir
from tidemark.sources.tables import schema_of
from tidemark.streaming.common import (commit_batch, new_attempt, read_batches, read_stream,
                                       run_until_caught_up, start_continuous,
                                       write_batch)

_SEEN = "event_id BIGINT"
_DELTA = ("user_id BIGINT, type_key STRING, n BIGINT, total_value DOUBLE, "
                            "n_value BIGINT, last_ts TIMESTAMP_NTZ")


class EventDedupStream:
    """Drop rows repeating an earlier event_id (the first row in stream
    order wins) and keep per-user totals as per-batch deltas."""

    def __init__(self, spark: SparkSession, source: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.max_files = max_files_per_trigger
        self.out = out_dir
        self.paths = {n: os.path.join(out_dir, n) for n in ("seen", "deltas", "_checkpoint")}

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        first = first_copy(batch, ["event_id"], ["_pos"])
        attempt = new_attempt()
        seen = (read_batches(self.spark, self.out, "seen", StructType.fromDDL(_SEEN))
                .filter(F.col("batch_id") < batch_id).select("event_id"))
        kept = first.join(seen, "event_id", "left_anti")
        key = F.coalesce(F.col("event_type"), F.lit("null"))
        deltas = kept.groupBy("user_id", key.alias("type_key")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("value").alias("total_value"),
            F.count("value").alias("n_value"), F.max("ts").alias("last_ts"))
        write_batch(deltas, self.paths["deltas"], batch_id, attempt)
        write_batch(first.select("event_id"), self.paths["seen"], batch_id, attempt)
        commit_batch(self.spark, self.out, batch_id, attempt)

    def _stream(self) -> DataFrame:
        """The events with their position in stream order: files by age, then
        the rows of each file.  One micro-batch may hold several files."""
        stream = read_stream(self.spark, self.source, schema_of("events"), self.max_files)
        return stream.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path",
                                           "_metadata.row_index").alias("_pos"))

    def run(self) -> None:
        stream = self._stream()
        run_until_caught_up(stream, self._handle, self.paths["_checkpoint"])

    def start(self, interval: str = "1 minute"):
        """Keep processing new files every ``interval``; returns the
        running query (stop it with ``.stop()``, restart with ``start``)."""
        stream = self._stream()
        return start_continuous(stream, self._handle, self.paths["_checkpoint"], interval)

    def totals(self) -> DataFrame:
        d = read_batches(self.spark, self.out, "deltas", StructType.fromDDL(_DELTA))
        per_type = d.groupBy("user_id", "type_key").agg(
            F.sum("n").alias("n"), F.sum("total_value").alias("v"),
            F.sum("n_value").alias("nv"), F.max("last_ts").alias("t"))
        return per_type.groupBy("user_id").agg(
            F.sum("n").cast("bigint").alias("n_events"),
            F.map_from_entries(F.collect_list(F.struct("type_key", F.col("n").cast("bigint"))))
            .alias("n_by_type"),
            F.when(F.sum("nv") > 0, F.sum("v")).alias("total_value"),
            F.max("t").alias("last_ts"))


def stream_dedup_events_job(spark: SparkSession, root: str) -> DataFrame:
    job = EventDedupStream(spark, f"{root}/events.parquet",
                           new_run_dir(spark, "stream_dedup_events"))
    job.run()
    return job.totals()

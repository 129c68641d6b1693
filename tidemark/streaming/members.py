"""Apply the member change feed as it streams in.

Each micro-batch stores its (distinct) changes, then recomputes the
members it touches from the snapshot and all of their changes received so
far, in (seq, change_time, change_id) order.  A late change with a lower
seq therefore lands where it belongs instead of overwriting newer values,
and a replayed batch recomputes the same rows.  The member table is the
snapshot overlaid with the latest recomputed row of every touched member.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.plans.members import MEMBER_COLUMNS, apply_member_changes, distinct_changes
from tidemark.session import new_run_dir
from tidemark.sources.tables import schema_of
from tidemark.streaming.common import (commit_batch, new_attempt, read_batches, read_stream,
                                       run_until_caught_up, start_continuous,
                                       write_batch)


def _member_row_schema() -> StructType:
    s = StructType.fromDDL(
        "member_id BIGINT, display_name STRING, email STRING, country STRING, tier STRING, "
        "birth_year INT, marketing_opt_in BOOLEAN, signup_time TIMESTAMP_NTZ, version BIGINT, "
        "updated_time TIMESTAMP_NTZ, exists BOOLEAN")
    return s


class MemberChangeStream:
    def __init__(self, spark: SparkSession, members_path: str, source: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.members_path = members_path
        self.source = source
        self.max_files = max_files_per_trigger
        self.out = out_dir
        self.paths = {n: os.path.join(out_dir, n) for n in ("changes", "rows", "_checkpoint")}

    def _snapshot(self) -> DataFrame:
        return self.spark.read.schema(schema_of("members")).parquet(self.members_path)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        attempt = new_attempt()
        mine = distinct_changes(batch)
        write_batch(mine, self.paths["changes"], batch_id, attempt)
        touched = batch.select("member_id").distinct()
        earlier = (read_batches(spark, self.out, "changes", schema_of("member_updates"))
                   .filter(F.col("batch_id") < batch_id).drop("batch_id")
                   .join(touched, "member_id", "left_semi"))
        changes = earlier.unionByName(mine)
        snap = self._snapshot().join(touched, "member_id", "left_semi")
        current = apply_member_changes(snap, changes).withColumn("exists", F.lit(True))
        gone = (touched.join(current, "member_id", "left_anti")
                .select("member_id", F.lit(False).alias("exists")))
        rows = current.unionByName(gone, allowMissingColumns=True)
        write_batch(rows, self.paths["rows"], batch_id, attempt)
        commit_batch(spark, self.out, batch_id, attempt)

    def run(self) -> None:
        stream = read_stream(self.spark, self.source, schema_of("member_updates"),
                             self.max_files)
        run_until_caught_up(stream, self._handle, self.paths["_checkpoint"])

    def start(self, interval: str = "1 minute"):
        """Keep processing new files every ``interval``; returns the
        running query (stop it with ``.stop()``, restart with ``start``)."""
        stream = read_stream(self.spark, self.source, schema_of("member_updates"), self.max_files)
        return start_continuous(stream, self._handle, self.paths["_checkpoint"], interval)

    def member_table(self) -> DataFrame:
        rows = read_batches(self.spark, self.out, "rows", _member_row_schema())
        latest = rows.groupBy("member_id").agg(F.max("batch_id").alias("_last"))
        newest = rows.join(latest, (rows.member_id == latest.member_id)
                           & (rows.batch_id == latest._last), "left_semi")
        untouched = (self._snapshot().join(latest, "member_id", "left_anti")
                     .withColumn("version", F.lit(1).cast("bigint"))
                     .withColumn("updated_time", F.lit(None).cast("timestamp_ntz")))
        return (newest.filter(F.col("exists")).select(*MEMBER_COLUMNS)
                .unionByName(untouched.select(*MEMBER_COLUMNS)))


def stream_member_changes_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    job = MemberChangeStream(spark, f"{root}/members.parquet",
                             f"{root}/member_updates.parquet",
                             new_run_dir(spark, "stream_member_changes_upsert"))
    job.run()
    return job.member_table()

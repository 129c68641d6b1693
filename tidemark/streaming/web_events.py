"""Streaming ingest of the web-event stream and live reports on it.

All jobs share one micro-batch step: the first-received copy of every
event.  Within a batch the earliest copy of each event wins; copies whose
event was already handled by an earlier batch are dropped by an anti-join
with the ``seen`` table (event ids with their receive date).  Where a feed
promises that redeliveries arrive within some days of the first copy, only
the seen ids of those receive dates are read (partition pruning); without
such a promise an id is never forgotten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.money import cents
from tidemark.operators.dedup import first_copy
from tidemark.plans.web_events import (CLEAN_COLUMNS, VALID_EVENTS_SQL,
                                       normalise_columns, reject_reason)
from tidemark.session import new_run_dir
from tidemark.sources.tables import schema_of
from tidemark.streaming.common import (commit_batch, new_attempt, read_batches, read_stream,
                                       run_until_caught_up, start_continuous,
                                       write_batch)

# The clean table's feed redelivers at most this many days after the first copy.
REDELIVERY_DAYS = 2
_SEEN_DDL = "event_id BIGINT, received_time TIMESTAMP_NTZ, received_date DATE"
_SUPERSEDED_DDL = "event_id BIGINT, superseded_batch BIGINT"
# Live hourly counts ignore events received more than this late.
HOURLY_MAX_LATE_HOURS = 2


def _first_copies(spark: SparkSession, batch: DataFrame, batch_id: int,
                  out_dir: str, redelivery_days: int | None) -> DataFrame:
    """Events of this batch whose earliest copy is earlier than any copy
    handled before.  ``_replaces`` names the earlier batch whose kept copy
    this one supersedes (a copy received earlier can land in a later file
    when files do not arrive in receive order); NULL for new events."""
    first = first_copy(batch, ["event_id"], ["received_time"])
    lo = batch.agg(F.min("received_time")).first()[0]
    if lo is None:
        return first.withColumn("_replaces", F.lit(None).cast("bigint")).limit(0)
    seen = (read_batches(spark, out_dir, "seen", StructType.fromDDL(_SEEN_DDL),
                         ["received_date"])
            .filter(F.col("batch_id") < batch_id))
    if redelivery_days is not None:     # one more day: batches straddle midnight
        seen = seen.filter(F.col("received_date") >= F.date_sub(F.lit(lo.date()), redelivery_days + 1))
    best = seen.groupBy(F.col("event_id").alias("_sid")).agg(
        F.min_by(F.struct(F.col("received_time").alias("t"), F.col("batch_id").alias("b")),
                 F.col("received_time")).alias("_seen"))
    joined = first.join(best, first.event_id == best._sid, "left")
    earlier = F.col("_seen").isNull() | (F.col("received_time") < F.col("_seen.t"))
    return (joined.filter(earlier)
            .withColumn("_replaces", F.col("_seen.b")).drop("_sid", "_seen"))


def _closing():
    """When an hour's last event in time must have been received."""
    return F.col("window_start") + F.expr(f"INTERVAL {HOURLY_MAX_LATE_HOURS + 1} HOURS")


class WebEventStream:
    """One streaming query over the raw events feeding several outputs.

    ``outputs`` names what to maintain: 'clean' (clean and quarantine
    tables), 'hourly' (hourly counts of events at most two hours late) and
    'member_totals'.  ``redelivery_days`` is how long after an
    event's first copy others may arrive; None: any time.
    """

    def __init__(self, spark: SparkSession, source: str, out_dir: str,
                 outputs: tuple[str, ...] = ("clean",),
                 max_files_per_trigger: int | None = None,
                 redelivery_days: int | None = None):
        self.spark = spark
        self.redelivery_days = redelivery_days
        self.source = source
        self.out = out_dir
        self.outputs = outputs
        self.max_files = max_files_per_trigger
        self.paths = {name: os.path.join(out_dir, name) for name in
                      ("seen", "clean", "quarantine", "superseded", "hourly_rows", "hourly", "hourly_progress",
                       "member_deltas", "member_totals",
                       "_checkpoint")}

    # -- micro-batch step -------------------------------------------------
    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        attempt = new_attempt()
        new = _first_copies(spark, batch, batch_id, self.out, self.redelivery_days).persist()
        try:
            reason = reject_reason(F.col("event_time"), F.col("received_time"),
                                   F.col("event_type"))
            tagged = new.withColumn("reason", reason)
            kept_valid = normalise_columns(tagged.filter(F.col("reason").isNull()))
            if "clean" in self.outputs:
                self._write(kept_valid.select(*CLEAN_COLUMNS), "clean", batch_id, attempt,
                            ["event_date"])
                self._write(tagged.filter(F.col("reason").isNotNull())
                            .select("event_id", "reason", "event_time", "received_time",
                                    "event_type"), "quarantine", batch_id, attempt)
                self._write(new.filter(F.col("_replaces").isNotNull())
                            .select("event_id", F.col("_replaces").alias("superseded_batch")),
                            "superseded", batch_id, attempt)
            # Live reports count an event once, with the copy first handled.
            valid = kept_valid.filter(F.col("_replaces").isNull()).select(*CLEAN_COLUMNS)
            if "hourly" in self.outputs:
                # Hours count distinct event ids, so a superseding copy
                # never counts twice and adds events first seen rejected.
                self._hourly(kept_valid.select(*CLEAN_COLUMNS), batch, batch_id, attempt)
            if "member_totals" in self.outputs:
                self._member_deltas(valid, batch_id, attempt)
            self._write(new.select("event_id", "received_time",
                                   F.to_date("received_time").alias("received_date")),
                        "seen", batch_id, attempt, ["received_date"])
            commit_batch(spark, self.out, batch_id, attempt)
        finally:
            new.unpersist()

    def _write(self, df: DataFrame, name: str, batch_id: int, attempt: str,
               partition_by=()) -> None:
        write_batch(df, self.paths[name], batch_id, attempt, partition_by)

    def _committed(self, name: str, ddl: str, partition_by=()) -> DataFrame:
        schema = _clean_schema() if name == "clean" else StructType.fromDDL(ddl)
        return read_batches(self.spark, self.out, name, schema, partition_by)

    # -- hourly counts ----------------------------------------------------
    def _hourly(self, valid: DataFrame, batch: DataFrame, batch_id: int,
                attempt: str) -> None:
        """Keep (hour, type, visitor, event) rows of events at most two
        hours late, then emit every hour that can no longer change: an
        event of hour [s, s+1h) must be received by s+3h."""
        late = F.col("received_time") - F.col("event_time")
        rows = (valid.filter(late <= F.expr(f"INTERVAL {HOURLY_MAX_LATE_HOURS} HOURS"))
                .select(F.date_trunc("hour", "event_time").cast("timestamp_ntz")
                        .alias("window_start"), "event_type", "anon_id", "event_id")
                .withColumn("window_date", F.to_date("window_start")))
        self._write(rows, "hourly_rows", batch_id, attempt, ["window_date"])
        before = (self._committed("hourly_progress", _PROGRESS_DDL).filter(F.col("batch_id") < batch_id)
                  .agg(F.max("received_upto")).first()[0])
        newest = batch.agg(F.max("received_time")).first()[0]
        upto = max((t for t in (before, newest) if t is not None), default=None)
        if upto is None:
            return
        self._write(self.spark.createDataFrame([(upto,)], _PROGRESS_DDL), "hourly_progress",
                    batch_id, attempt)
        stored = self._hourly_rows(batch_id)
        if before is not None:      # hours that closed by then were emitted then
            stored = stored.filter((F.col("window_date") >= F.date_sub(F.lit(before.date()), 1))
                                   & (_closing() >= F.lit(before)))
        ready = stored.unionByName(rows).filter(_closing() < F.lit(upto))
        self._write(self._count_hours(ready, batch_id), "hourly", batch_id, attempt)

    def _hourly_rows(self, before_batch: int | None = None) -> DataFrame:
        rows = self._committed("hourly_rows", _HOURLY_ROWS_DDL, ["window_date"])
        if before_batch is not None:
            rows = rows.filter(F.col("batch_id") < before_batch)
        return rows.drop("batch_id").withColumn("window_date", F.col("window_date").cast("date"))

    def _count_hours(self, rows: DataFrame, before_batch: int | None = None) -> DataFrame:
        """Counts of those hours that no earlier batch has emitted."""
        done = self._committed("hourly", _HOURLY_DDL)
        if before_batch is not None:
            done = done.filter(F.col("batch_id") < before_batch)
        return (rows.join(done.select("window_start").distinct(), "window_start", "left_anti")
                .groupBy("window_start", "event_type")
                .agg(F.countDistinct("event_id").alias("n_events"),
                     F.countDistinct("anon_id").alias("n_visitors"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                        .alias("window_end"), "event_type", "n_events", "n_visitors"))

    # -- member totals ----------------------------------------------------
    def _member_deltas(self, valid: DataFrame, batch_id: int, attempt: str) -> None:
        """Per-member partial totals of this batch; totals merge them."""
        et = F.col("event_type")
        money = et.isin("purchase", "refund") & F.col("amount").isNotNull()
        deltas = (valid.filter(F.col("member_id").isNotNull()).groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.count(F.when(et == "purchase", 1)).alias("n_purchases"),
                       F.sum(F.when(money, cents(F.col("amount")))).alias("net_cents"),
                       F.min("event_time").alias("first_event_time"),
                       F.max("event_time").alias("last_event_time")))
        self._write(deltas, "member_deltas", batch_id, attempt)
        # Updated totals of the members this batch touched: their latest
        # totals so far merged with this batch's partial totals.
        before = (self._latest_totals(batch_id)
                  .join(deltas.select("member_id"), "member_id", "left_semi"))
        merged = (before.unionByName(deltas).groupBy("member_id").agg(
            F.sum("n_events").cast("bigint").alias("n_events"),
            F.sum("n_purchases").cast("bigint").alias("n_purchases"),
            F.sum("net_cents").cast("bigint").alias("net_cents"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time")))
        self._write(merged, "member_totals", batch_id, attempt)

    def _latest_totals(self, before_batch: int | None = None) -> DataFrame:
        t = self._committed("member_totals", _DELTA_DDL)
        if before_batch is not None:
            t = t.filter(F.col("batch_id") < before_batch)
        last = Window.partitionBy("member_id").orderBy(F.col("batch_id").desc())
        return (t.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
                .drop("_r", "batch_id"))

    # -- running ----------------------------------------------------------
    def run(self) -> None:
        """Process all files available now (resuming from the checkpoint)."""
        stream = read_stream(self.spark, self.source, schema_of("web_events"), self.max_files)
        run_until_caught_up(stream, self._handle, self.paths["_checkpoint"])

    def start(self, interval: str = "1 minute"):
        """Keep processing new files every ``interval``; returns the
        running query (stop it with ``.stop()``, restart with ``start``)."""
        stream = read_stream(self.spark, self.source, schema_of("web_events"), self.max_files)
        return start_continuous(stream, self._handle, self.paths["_checkpoint"], interval)

    # -- reading results --------------------------------------------------
    def _clean_rows(self) -> DataFrame:
        """Committed clean rows (with batch_id) not superseded by a copy
        received earlier."""
        rows = (self._committed("clean", "", ["event_date"])
                .withColumn("event_date", F.col("event_date").cast("date")))
        gone = self._committed("superseded", _SUPERSEDED_DDL).select(
            F.col("event_id").alias("_gid"), F.col("superseded_batch").alias("_gb"))
        return rows.join(gone, (rows.event_id == gone._gid) & (rows.batch_id == gone._gb),
                         "left_anti")

    def clean_table(self) -> DataFrame:
        """The clean table: kept copies not superseded by an earlier copy."""
        return self._clean_rows().select(*CLEAN_COLUMNS)

    def quarantine_table(self) -> DataFrame:
        """Rejected kept copies not superseded by an earlier copy."""
        rows = self._committed("quarantine", "event_id BIGINT, reason STRING, "
                               "event_time TIMESTAMP_NTZ, received_time TIMESTAMP_NTZ, "
                               "event_type STRING")
        gone = self._committed("superseded", _SUPERSEDED_DDL).select(
            F.col("event_id").alias("_gid"), F.col("superseded_batch").alias("_gb"))
        return rows.join(gone, (rows.event_id == gone._gid) & (rows.batch_id == gone._gb),
                         "left_anti").drop("batch_id")

    def hourly_counts(self, include_open: bool = False) -> DataFrame:
        """Hourly counts that can no longer change; with ``include_open`` also
        what has been counted so far in the hours that still can."""
        closed = self._committed("hourly", _HOURLY_DDL).drop("batch_id")
        return closed.unionByName(self._count_hours(self._hourly_rows())) if include_open else closed

    def member_totals(self) -> DataFrame:
        """Current totals per member: the latest updated row of each."""
        t = self._latest_totals()
        return t.select("member_id", "n_events", "n_purchases",
                        F.coalesce("net_cents", F.lit(0)).cast("bigint").alias("net_cents"),
                        "first_event_time", "last_event_time")


def _clean_schema() -> StructType:
    return schema_of("web_events").add("event_date", "date")


_HOURLY_ROWS_DDL = ("window_start TIMESTAMP_NTZ, event_type STRING, anon_id STRING, "
                    "event_id BIGINT")
_PROGRESS_DDL = "received_upto TIMESTAMP_NTZ"
_HOURLY_DDL = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, event_type STRING, "
               "n_events BIGINT, n_visitors BIGINT")
_DELTA_DDL = ("member_id BIGINT, n_events BIGINT, n_purchases BIGINT, net_cents BIGINT, "
              "first_event_time TIMESTAMP_NTZ, last_event_time TIMESTAMP_NTZ")


# ------------------------------------------------------------ job entries --

def stream_ingest_web_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event files into the clean table; return the table."""
    job = WebEventStream(spark, f"{root}/web_events.parquet",
                         new_run_dir(spark, "stream_ingest_web_events"), ("clean",),
                         redelivery_days=REDELIVERY_DAYS)
    job.run()
    return job.clean_table()


def stream_hourly_event_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Live hourly counts; after the input ends the open hours are emitted."""
    job = WebEventStream(spark, f"{root}/web_events.parquet",
                         new_run_dir(spark, "stream_hourly_event_counts"), ("hourly",))
    job.run()
    return job.hourly_counts(include_open=True)


def stream_member_totals_job(spark: SparkSession, root: str) -> DataFrame:
    job = WebEventStream(spark, f"{root}/web_events.parquet",
                         new_run_dir(spark, "stream_member_totals"), ("member_totals",))
    job.run()
    return job.member_totals()


HOURLY_EVENT_COUNTS_STREAM_SQL_TAIL = f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events, count(DISTINCT anon_id) AS n_visitors
FROM valid WHERE received_time - event_time <= INTERVAL {HOURLY_MAX_LATE_HOURS} HOUR
GROUP BY 1, 2, 3"""

MEMBER_TOTALS_SQL_TAIL = """
SELECT member_id, count(*) AS n_events,
       count(CASE WHEN event_type = 'purchase' THEN 1 END) AS n_purchases,
       CAST(coalesce(sum(CASE WHEN event_type IN ('purchase', 'refund') AND amount IS NOT NULL
                         THEN CAST(round(amount * 100) AS BIGINT) END), 0) AS BIGINT) AS net_cents,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM valid WHERE member_id IS NOT NULL GROUP BY 1"""


# DuckDB statements of what the streams end with (the batch rules).

STREAM_HOURLY_EVENT_COUNTS_SQL = "WITH " + VALID_EVENTS_SQL + HOURLY_EVENT_COUNTS_STREAM_SQL_TAIL
STREAM_MEMBER_TOTALS_SQL = "WITH " + VALID_EVENTS_SQL + MEMBER_TOTALS_SQL_TAIL

"""Clean event table: deduplicated, validated and normalised web events.

The raw stream repeats events (identical copies, and redeliveries with a
later ``received_time``), carries device-clock errors and inconsistent
spelling.  Every event report starts from the same rules:

* per ``event_id`` keep the copy received first;
* it is valid when ``event_time`` is known, at most 7 days before and at
  most 1 day after ``received_time``, and its type is a known one;
* ``event_type`` and ``device`` are trimmed and lower-cased, ``currency``
  trimmed and upper-cased.

Rejected events keep the first reason that applies.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import lower_trim, upper_trim
from tidemark.operators.dedup import first_copy
from tidemark.session import new_run_dir
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import latest_version_path, write_version

# The event types the shop emits.
KNOWN_EVENT_TYPES = ("view", "click", "search", "add_to_cart", "purchase",
                     "refund", "error", "signup")
# Accepted device clock error relative to the server's receive time.
MAX_EARLY_DAYS = 7
MAX_LATE_DAYS = 1

CLEAN_COLUMNS = ["event_id", "event_time", "received_time", "member_id", "anon_id",
                 "device", "event_type", "page", "referrer", "product_id", "amount",
                 "currency", "order_ref", "props", "tags", "event_date"]


def clean_schema():
    """Schema of the clean event table: the raw columns plus event_date."""
    return schema_of("web_events").add("event_date", "date")

REJECT_COLUMNS = ["event_id", "reason", "event_time", "received_time", "event_type",
                  "n_copies"]


def kept_copies(raw: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_time."""
    return first_copy(raw, ["event_id"], ["received_time"])


def reject_reason(event_time: Column, received_time: Column,
                  event_type: Column) -> Column:
    """First failed check ('missing_time', 'bad_time', 'bad_type') or NULL."""
    norm_type = lower_trim(event_type)
    too_early = event_time < received_time - F.expr(f"INTERVAL {MAX_EARLY_DAYS} DAYS")
    too_late = event_time > received_time + F.expr(f"INTERVAL {MAX_LATE_DAYS} DAYS")
    return (F.when(event_time.isNull(), "missing_time")
            .when(too_early | too_late, "bad_time")
            .when(norm_type.isNull() | ~norm_type.isin(*KNOWN_EVENT_TYPES), "bad_type"))


def normalise_columns(df: DataFrame) -> DataFrame:
    """event_type and device trimmed and lower-cased, currency trimmed and
    upper-cased, and event_date added."""
    return (df.withColumn("event_type", lower_trim(F.col("event_type")))
            .withColumn("device", lower_trim(F.col("device")))
            .withColumn("currency", upper_trim(F.col("currency")))
            .withColumn("event_date", F.to_date("event_time")))


def valid_events(raw: DataFrame) -> DataFrame:
    """The clean event table: kept copies that pass every check, normalised."""
    kept = kept_copies(raw)
    ok = kept.filter(reject_reason(F.col("event_time"), F.col("received_time"),
                                   F.col("event_type")).isNull())
    return normalise_columns(ok).select(*CLEAN_COLUMNS)


def checked_copies(raw: DataFrame) -> DataFrame:
    """Kept copy of every event with ``n_copies`` (all delivered rows of
    the id) and ``reason`` (NULL when the event is valid)."""
    w = Window.partitionBy("event_id").orderBy("received_time")
    ranked = (raw.withColumn("_n", F.row_number().over(w))
              .withColumn("n_copies", F.count(F.lit(1)).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    reason = reject_reason(F.col("event_time"), F.col("received_time"), F.col("event_type"))
    return ranked.filter(F.col("_n") == 1).drop("_n").withColumn("reason", reason)


def _rejects_of(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _valid_of(checked: DataFrame) -> DataFrame:
    return normalise_columns(checked.filter(F.col("reason").isNull())).select(*CLEAN_COLUMNS)


def web_event_rejects(raw: DataFrame) -> DataFrame:
    """Events the clean table leaves out, with the first failed check and
    the number of delivered copies."""
    return _rejects_of(checked_copies(raw))


def ingest_web_events(spark: SparkSession, raw_path: str, out_dir: str) -> dict[str, str]:
    """Write the clean table (partitioned by event_date) and the quarantine
    below ``out_dir``.

    The raw files are read with the declared schema.  Each run adds a new
    version of both tables (nothing is deleted), and readers see the newest
    one, so running the job again over the same input leaves what they see
    unchanged.
    """
    raw = spark.read.schema(schema_of("web_events")).parquet(raw_path)
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    # Both tables come from one deduplication: kept on executors (memory,
    # spilling to disk) between the two writes instead of shuffling twice.
    checked = checked_copies(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_version(_valid_of(checked), clean_path, ["event_date"])
        write_version(_rejects_of(checked), quarantine_path)
    finally:
        checked.unpersist()
    return {"clean": clean_path, "quarantine": quarantine_path}


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the newest version of a clean event table."""
    return (spark.read.schema(clean_schema()).parquet(latest_version_path(spark, clean_path))
            .select(*CLEAN_COLUMNS))


def ingest_web_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest into a fresh folder and return the written clean table."""
    out = new_run_dir(spark, "ingest_web_events")
    paths = ingest_web_events(spark, f"{root.rstrip('/')}/web_events.parquet", out)
    return read_clean(spark, paths["clean"])


def web_event_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return web_event_rejects(Tables(spark, root).web_events)


# DuckDB statement of the same rules, used to check the Spark plans.
VALID_EVENTS_SQL = f"""
kept AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_time) = 1
),
checked AS (
  SELECT *,
    CASE WHEN event_time IS NULL THEN 'missing_time'
         WHEN event_time < received_time - INTERVAL {MAX_EARLY_DAYS} DAY
           OR event_time > received_time + INTERVAL {MAX_LATE_DAYS} DAY THEN 'bad_time'
         WHEN lower(trim(event_type)) IS NULL
           OR lower(trim(event_type)) NOT IN ({", ".join(f"'{t}'" for t in KNOWN_EVENT_TYPES)})
           THEN 'bad_type'
    END AS reason
  FROM kept
),
valid AS (
  SELECT event_id, event_time, received_time, member_id, anon_id,
         lower(trim(device)) AS device, lower(trim(event_type)) AS event_type,
         page, referrer, product_id, amount, upper(trim(currency)) AS currency,
         order_ref, props, tags, CAST(event_time AS DATE) AS event_date
  FROM checked WHERE reason IS NULL
)"""

INGEST_WEB_EVENTS_SQL = "WITH " + VALID_EVENTS_SQL + "\nSELECT * FROM valid"

WEB_EVENT_REJECTS_SQL = "WITH " + VALID_EVENTS_SQL + """
, copies AS (SELECT event_id, count(*) AS n_copies FROM web_events GROUP BY event_id)
SELECT c.event_id, c.reason, c.event_time, c.received_time, c.event_type,
       CAST(n.n_copies AS BIGINT) AS n_copies
FROM checked c JOIN copies n USING (event_id)
WHERE c.reason IS NOT NULL"""

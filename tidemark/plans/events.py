"""Jobs over the shared ``events`` table (event_id, ts, user_id,
event_type, value, props)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.timefns import seconds_between
from tidemark.operators.sequence import assign_sessions, carry_forwards, with_time_bucket
from tidemark.sources.tables import Tables

LATEST_VIEW_COLUMNS = ["event_id", "user_id", "ts", "view_event_id", "view_ts", "view_value",
                       "seconds_since_view"]


def latest_view_before_purchase(events: DataFrame) -> DataFrame:
    """For every purchase row, the same user's latest view at or before it
    (as-of join).

    Views and purchases of a user are merged into one time line; each
    purchase takes the last view carried forward to it.  Views sort before
    purchases at the same instant, and among themselves by (ts, event_id,
    value), so the carried view is the greatest of those at or before the
    purchase.  Linear in the number of rows, and spread over (user, day).
    """
    et, ts, uid = F.col("event_type"), F.col("ts"), F.col("user_id")
    purchases = events.filter(et == "purchase")
    timed = purchases.filter(ts.isNotNull() & uid.isNotNull())
    untimed = purchases.filter(ts.isNull() | uid.isNull())
    views = events.filter((et == "view") & ts.isNotNull() & uid.isNotNull())
    view_struct = F.struct(F.col("event_id").alias("id"), ts.alias("ts"),
                           F.col("value").alias("value"))
    rows = (views.select("user_id", "ts", F.lit(0).alias("_kind"), "event_id", "value",
                         view_struct.alias("_view"))
            .unionByName(timed.select("user_id", "ts", F.lit(1).alias("_kind"), "event_id",
                                      "value", F.lit(None).cast(
                                          "struct<id:bigint,ts:timestamp_ntz,value:double>")
                                      .alias("_view"))))
    rows = with_time_bucket(rows, "ts", "day")
    order = [ts, F.col("_kind"), F.col("event_id").asc_nulls_first(),
             F.col("value").asc_nulls_first()]
    rows = carry_forwards(rows, ["user_id"], order, {"_last": F.col("_view")})
    matched = rows.filter(F.col("_kind") == 1).select(
        "event_id", "user_id", "ts", F.col("_last.id").alias("view_event_id"),
        F.col("_last.ts").alias("view_ts"), F.col("_last.value").alias("view_value"),
        seconds_between(F.col("_last.ts"), ts).alias("seconds_since_view"))
    missing = untimed.select(
        "event_id", "user_id", "ts", F.lit(None).cast("bigint").alias("view_event_id"),
        F.lit(None).cast("timestamp_ntz").alias("view_ts"),
        F.lit(None).cast("double").alias("view_value"),
        F.lit(None).cast("double").alias("seconds_since_view"))
    return matched.unionByName(missing)


LATEST_VIEW_BEFORE_PURCHASE_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, * FROM events WHERE event_type = 'purchase'),
v AS (SELECT * FROM events WHERE event_type = 'view'),
c AS (
  SELECT p.rid, p.event_id, p.user_id, p.ts, v.event_id AS view_event_id, v.ts AS view_ts,
         v.value AS view_value,
         row_number() OVER (PARTITION BY p.rid ORDER BY v.ts DESC NULLS LAST,
                            v.event_id DESC NULLS LAST, v.value DESC NULLS LAST) AS r
  FROM p LEFT JOIN v ON v.user_id = p.user_id AND v.ts <= p.ts)
SELECT event_id, user_id, ts, view_event_id, view_ts, view_value,
       (epoch_us(ts) - epoch_us(view_ts)) / 1000000.0 AS seconds_since_view
FROM c WHERE r = 1"""


def events_props_k_stats(events: DataFrame) -> DataFrame:
    """The integer ``k`` of the JSON properties, summarised per event type."""
    k = J.get_integer(J.parse_object(F.col("props")), "$.k")
    return (events.withColumn("_k", k).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("_k").alias("n_with_k"),
                 F.sum("_k").alias("sum_k"), F.min("_k").alias("min_k"),
                 F.max("_k").alias("max_k"), F.avg("value").alias("avg_value")))


EVENTS_PROPS_K_STATS_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT'
                     THEN props END END AS pj FROM events),
k AS (SELECT *, CASE WHEN json_type(pj, '$.k') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(pj, '$.k') AS BIGINT) END AS k FROM p)
SELECT event_type, count(*) AS n_rows, count(k) AS n_with_k, CAST(sum(k) AS BIGINT) AS sum_k,
       min(k) AS min_k, max(k) AS max_k, avg(value) AS avg_value
FROM k GROUP BY 1"""


def user_sessions_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user (30-minute inactivity gap) over distinct rows."""
    rows = events.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).distinct()
    rows = assign_sessions(with_time_bucket(rows, "ts", "hour"), ["user_id"], "ts",
                           gap_minutes)
    return (rows.groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("event_type") == "purchase", 1)).alias("n_purchases"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value")))


USER_SESSIONS_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS ns FROM d),
n AS (SELECT *, sum(ns) OVER (PARTITION BY user_id ORDER BY ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(CASE WHEN event_type = 'purchase' THEN 1 END) AS n_purchases,
       coalesce(sum(value), 0.0) AS total_value
FROM n GROUP BY user_id, sno"""


def latest_view_before_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_view_before_purchase(Tables(spark, root).events)


def events_props_k_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return events_props_k_stats(Tables(spark, root).events)


def user_sessions_events_job(spark: SparkSession, root: str) -> DataFrame:
    return user_sessions_events(Tables(spark, root).events)

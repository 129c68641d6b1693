"""What happens around the guest checkout page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.text import lower_trim
from tidemark.operators.nearby import labels_nearby
from tidemark.sources.tables import Tables

CHECKOUT_PAGE = "/checkout"
ERROR_MINUTES = 10
PURCHASE_MINUTES = 30


def checkout_error_impact(raw: DataFrame, error_minutes: int = ERROR_MINUTES,
                          purchase_minutes: int = PURCHASE_MINUTES) -> DataFrame:
    """Visits of the checkout page and their purchase rate by the error codes
    that the visitor met shortly before.

    A visit counts under every code of its preceding ``error_minutes`` and once
    under 'any'; visits without an error count under 'none'.  A visit bought if a
    purchase follows within ``purchase_minutes``.  Errors and purchases meet
    visits through their times per visitor and time bucket, never in pairs, so
    a monitor that sends events all day costs no more than its rows.
    """
    events = raw.dropDuplicates(["event_id"]).select(
        "event_id", "anon_id", "event_time", lower_trim(F.col("event_type")).alias("event_type"), "page", "props")
    code = F.coalesce(J.get_integer(J.parse_object(F.col("props")), "$.code").cast("string"), F.lit("unknown"))
    is_visit = (F.col("event_type") == "view") & (F.substring_index("page", "?", 1) == CHECKOUT_PAGE)
    visits = events.filter(is_visit).select("event_id", "anon_id", "event_time")
    errors = events.filter("event_type = 'error'").select("event_id", "anon_id", "event_time", code.alias("code"))
    purchases = events.filter("event_type = 'purchase'").select("anon_id", "event_time")

    seen = labels_nearby(visits, errors, ["anon_id"], "event_time", error_minutes, F.col("code"), "codes", later=False)
    seen = labels_nearby(seen, purchases, ["anon_id"], "event_time", purchase_minutes, F.lit(1), "bought", later=True)
    groups = F.when(F.size("codes") > 0, F.concat("codes", F.array(F.lit("any")))).otherwise(F.array(F.lit("none")))
    by_visit = seen.select(F.explode(groups).alias("error_code"), (F.size("bought") > 0).cast("long").alias("bought"),
                           F.lit(1).alias("visit"), F.lit(0).alias("error"))

    hitting = labels_nearby(errors, visits, ["anon_id"], "event_time", error_minutes, F.lit(1), "visits", later=True)
    by_error = hitting.filter(F.size("visits") > 0).select(
        F.explode(F.array("code", F.lit("any"))).alias("error_code"), F.lit(0).cast("long").alias("bought"),
        F.lit(0).alias("visit"), F.lit(1).alias("error"))
    always = raw.sparkSession.sql("SELECT explode(array('any', 'none')) AS error_code, 0L AS bought, 0 AS visit, 0 AS error")
    counts = by_visit.unionByName(by_error).unionByName(always).groupBy("error_code").agg(
        F.sum("error").alias("n_errors"), F.sum("visit").alias("n_visits"), F.sum("bought").alias("n_bought"))
    return counts.withColumn("purchase_rate", F.when(F.col("n_visits") > 0, F.col("n_bought") / F.col("n_visits")))


CHECKOUT_ERROR_IMPACT_SQL = f"""
WITH e AS (
  SELECT event_id, anon_id, event_time, lower(trim(event_type)) AS event_type, page,
    coalesce(CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT'
      THEN CASE WHEN json_type(props, '$.code') IN ('BIGINT', 'UBIGINT')
      THEN json_extract_string(props, '$.code') END END END, 'unknown') AS code
  FROM checkout_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
v AS (SELECT * FROM e WHERE event_type = 'view' AND split_part(page, '?', 1) = '{CHECKOUT_PAGE}'),
v2 AS (SELECT v.event_id, bool_or(p.event_id IS NOT NULL) AS bought FROM v LEFT JOIN e p
  ON p.event_type = 'purchase' AND p.anon_id = v.anon_id
  AND p.event_time BETWEEN v.event_time AND v.event_time + INTERVAL {PURCHASE_MINUTES} MINUTE GROUP BY 1),
hits AS (SELECT x.event_id AS error_id, v.event_id, x.code FROM v JOIN e x
  ON x.event_type = 'error' AND x.anon_id = v.anon_id
  AND v.event_time BETWEEN x.event_time AND x.event_time + INTERVAL {ERROR_MINUTES} MINUTE),
named AS (
  SELECT code AS error_code, error_id, event_id FROM hits
  UNION ALL SELECT 'any', error_id, event_id FROM hits
  UNION ALL SELECT 'none', NULL, event_id FROM v WHERE event_id NOT IN (SELECT event_id FROM hits)
  UNION ALL SELECT unnest(['any', 'none']), NULL, NULL)
SELECT error_code, count(DISTINCT error_id) AS n_errors, count(DISTINCT event_id) AS n_visits,
  count(DISTINCT CASE WHEN bought THEN event_id END) AS n_bought,
  count(DISTINCT CASE WHEN bought THEN event_id END) / nullif(count(DISTINCT event_id), 0) AS purchase_rate
FROM named LEFT JOIN v2 USING (event_id) GROUP BY 1"""


def checkout_error_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return checkout_error_impact(Tables(spark, root).checkout_events)

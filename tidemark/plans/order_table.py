"""The shop's order table, built from purchase and refund events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import cents
from tidemark.functions.text import lower_trim
from tidemark.plans.web_events import VALID_EVENTS_SQL, valid_events
from tidemark.session import new_run_dir, shared_dir
from tidemark.sources.tables import Tables
from tidemark.sources.versioned import read_latest, write_version

_BUYER = ["order_time", "member_id", "anon_id", "product_id"]
_ORDER_COLUMNS = ["order_ref", *_BUYER, "category", "currency", "gross_cents", "refund_cents", "n_refunds",
                  "n_foreign_refunds", "first_refund_time"]


def orders_and_refunds(events: DataFrame) -> DataFrame:
    """One row per order reference, from its valid purchases and refunds.

    Events are first summed per reference and currency, so an order with very
    many events costs no more than its rows, and the order's own currency, that
    of its earliest purchase with one, then picks its sums.
    """
    is_purchase, is_refund = F.col("event_type") == "purchase", F.col("event_type") == "refund"
    position = F.struct("event_time", "event_id")
    first = F.struct(F.col("event_time").alias("order_time"), *_BUYER[1:])
    value = F.coalesce(cents(F.col("amount")), F.lit(0))
    by_currency = (events.filter((is_purchase | is_refund) & F.col("order_ref").isNotNull())
                   .groupBy("order_ref", "currency").agg(
        F.min(F.when(is_purchase, position)).alias("position"),
        F.min_by(first, F.when(is_purchase, position)).alias("first"),
        F.sum(F.when(is_purchase, value).otherwise(0)).alias("gross"),
        F.sum(F.when(is_refund, value).otherwise(0)).alias("refund"),
        F.count_if(is_refund).alias("n_refunds"), F.min(F.when(is_refund, F.col("event_time"))).alias("first_refund")))
    sums = F.collect_list(F.struct("currency", "gross", "refund", "n_refunds"))
    return by_currency.groupBy("order_ref").agg(
        F.min_by("first", "position").alias("first"), F.min("position").alias("position"),
        F.min_by("currency", F.when(F.col("currency").isNotNull(), F.col("position"))).alias("currency"),
        sums.alias("sums"), F.sum("n_refunds").alias("n_refunds"), F.min("first_refund").alias("first_refund_time"))


def order_table(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of `orders_and_refunds` that have a purchase, with their product's category."""
    def total(name: str, own: bool):
        same = lambda s: s["currency"].eqNullSafe(F.col("currency"))
        other = lambda s: s["currency"].isNotNull() & ~same(s)
        return F.aggregate(F.filter("sums", same if own else other), F.lit(0).cast("bigint"), lambda a, s: a + s[name])
    category = F.regexp_replace(lower_trim(F.col("category")), "/+$", "")
    return (orders.filter("position IS NOT NULL").select("*", "first.*")
            .join(products.select("product_id", category.alias("category")), "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown")))
            .withColumn("gross_cents", total("gross", True)).withColumn("refund_cents", -total("refund", True))
            .withColumn("n_foreign_refunds", total("n_refunds", False)).select(*_ORDER_COLUMNS))


def build_order_table(raw: DataFrame, products: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the order table and, apart, the refunds that match no order."""
    shared_dir(raw.sparkSession)
    paths = {"orders": os.path.join(out_dir, "orders"), "unmatched": os.path.join(out_dir, "unmatched_refunds")}
    found = orders_and_refunds(valid_events(raw)).checkpoint()
    write_version(order_table(found, products), paths["orders"])
    write_version(found.filter("position IS NULL").select(
        "order_ref", F.explode("sums").alias("s"), "first_refund_time").select(
        "order_ref", "s.currency", (-F.col("s.refund")).alias("refund_cents"), "s.n_refunds", "first_refund_time"), paths["unmatched"])
    return paths


def build_order_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return read_latest(spark, build_order_table(t.web_events, t.products, new_run_dir(spark, "order-table"))["orders"])


BUILD_ORDER_TABLE_SQL = "WITH " + VALID_EVENTS_SQL + """
, e AS (
  SELECT *, coalesce(CAST(round(amount * 100) AS BIGINT), 0) AS c FROM valid
  WHERE order_ref IS NOT NULL AND event_type IN ('purchase', 'refund')
),
firsts AS (
  SELECT * FROM e WHERE event_type = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY event_time, event_id) = 1
),
paid AS (
  SELECT order_ref, currency FROM e WHERE event_type = 'purchase' AND currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY event_time, event_id) = 1
)
SELECT f.order_ref, f.event_time AS order_time, f.member_id, f.anon_id, f.product_id,
       coalesce((SELECT rtrim(lower(trim(category)), '/') FROM products p WHERE p.product_id = f.product_id), 'unknown') AS category,
       paid.currency,
       CAST(coalesce(sum(e.c) FILTER (e.event_type = 'purchase' AND e.currency IS NOT DISTINCT FROM paid.currency), 0) AS BIGINT) AS gross_cents,
       CAST(-coalesce(sum(e.c) FILTER (e.event_type = 'refund' AND e.currency IS NOT DISTINCT FROM paid.currency), 0) AS BIGINT) AS refund_cents,
       count(*) FILTER (e.event_type = 'refund') AS n_refunds,
       count(*) FILTER (e.event_type = 'refund' AND e.currency IS NOT NULL AND e.currency IS DISTINCT FROM paid.currency) AS n_foreign_refunds,
       min(e.event_time) FILTER (e.event_type = 'refund') AS first_refund_time
FROM firsts f LEFT JOIN paid USING (order_ref) JOIN e USING (order_ref)
GROUP BY ALL"""

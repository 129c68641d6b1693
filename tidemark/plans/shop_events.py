"""Reports over the clean web-event table.

All of them start from ``valid_events`` (first-received copy per event,
checked and normalised).  The product catalogue is a fixed-size lookup
table (a few thousand rows that do not grow with traffic) and is
broadcast; the member table grows with the business, so event rows are
aggregated per member before they meet it.  That also folds the load-test
account, which sends a tenth of all events, into a handful of rows before
any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.money import cents
from tidemark.functions.text import (category_key, form_decode, lower_trim,
                                     query_param, upper_trim, whitespace_tokens)
from tidemark.functions.timefns import micros_between
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.web_events import (KNOWN_EVENT_TYPES, MAX_EARLY_DAYS,
                                       MAX_LATE_DAYS, VALID_EVENTS_SQL,
                                       kept_copies, valid_events)
from tidemark.sources.tables import Tables

# Member id of the internal load-test account.
LOAD_TEST_MEMBER = 1000
# The checkout experiment compared by ab_test_conversion.
CHECKOUT_EXPERIMENT = "checkout_v2"

_W = "WITH " + VALID_EVENTS_SQL
_CENTS_SQL = "CAST(round(amount * 100) AS BIGINT)"
_CATEGORY_SQL = "coalesce(rtrim(lower(trim(p.category)), '/'), 'unknown')"


def _catalogue(products: DataFrame) -> DataFrame:
    return F.broadcast(products.select(
        F.col("product_id").alias("_pid"), category_key(F.col("category")).alias("_cat")))


def _with_category(events: DataFrame, products: DataFrame) -> DataFrame:
    cat = _catalogue(products)
    return (events.join(cat, events.product_id == cat._pid, "left")
            .withColumn("category", F.coalesce("_cat", F.lit("unknown")))
            .drop("_pid", "_cat"))


def _money_events(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("event_type").isin("purchase", "refund")
                        & F.col("amount").isNotNull())


# ----------------------------------------------------------------- money --

def category_revenue_daily(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Daily gross sales, refunds and orders per category and currency."""
    ev = _with_category(_money_events(valid_events(raw)), products)
    is_p = F.col("event_type") == "purchase"
    c = cents(F.col("amount"))
    return (ev.groupBy("event_date", "category", "currency")
            .agg(F.coalesce(F.sum(F.when(is_p, c)), F.lit(0)).cast("bigint").alias("gross_cents"),
                 F.coalesce(-F.sum(F.when(~is_p, c)), F.lit(0)).cast("bigint").alias("refund_cents"),
                 F.countDistinct(F.when(is_p, F.col("order_ref"))).alias("n_orders")))


CATEGORY_REVENUE_DAILY_SQL = _W + f"""
SELECT event_date, {_CATEGORY_SQL} AS category, v.currency,
  CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN {_CENTS_SQL} END), 0) AS BIGINT) AS gross_cents,
  CAST(coalesce(-sum(CASE WHEN event_type = 'refund' THEN {_CENTS_SQL} END), 0) AS BIGINT) AS refund_cents,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN order_ref END) AS n_orders
FROM valid v LEFT JOIN products p ON v.product_id = p.product_id
WHERE event_type IN ('purchase', 'refund') AND amount IS NOT NULL
GROUP BY 1, 2, 3"""


def refund_rate_by_category(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Share of purchase orders per category that were refunded."""
    valid = valid_events(raw).filter(F.col("order_ref").isNotNull())
    orders = (_with_category(valid.filter(F.col("event_type") == "purchase"), products)
              .select("order_ref", "category").distinct())
    refunded = (valid.filter(F.col("event_type") == "refund")
                .select(F.col("order_ref").alias("_ref")).distinct()
                .withColumn("_refunded", F.lit(True)))
    j = orders.join(refunded, orders.order_ref == refunded._ref, "left")
    out = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.col("_refunded")).alias("n_refunded"))
    return out.withColumn("refund_rate", F.col("n_refunded") / F.col("n_orders"))


REFUND_RATE_BY_CATEGORY_SQL = _W + f"""
, o AS (SELECT DISTINCT order_ref, {_CATEGORY_SQL} AS category
        FROM valid v LEFT JOIN products p ON v.product_id = p.product_id
        WHERE event_type = 'purchase' AND order_ref IS NOT NULL),
r AS (SELECT DISTINCT order_ref FROM valid WHERE event_type = 'refund' AND order_ref IS NOT NULL)
SELECT category, count(*) AS n_orders, count(r.order_ref) AS n_refunded,
       count(r.order_ref) / count(*) AS refund_rate
FROM o LEFT JOIN r USING (order_ref) GROUP BY 1"""


def revenue_by_country_daily(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Daily net revenue per member country; anonymous buyers apart."""
    ev = _money_events(valid_events(raw))
    is_p = F.col("event_type") == "purchase"
    per_member = ev.groupBy("member_id", "event_date", "currency").agg(
        F.sum(cents(F.col("amount"))).alias("_net"),
        F.sum(F.when(is_p, 1).otherwise(0)).alias("_np"))
    m = members.select(F.col("member_id").alias("_mid"),
                       upper_trim(F.col("country")).alias("_country"))
    j = per_member.join(m, per_member.member_id == m._mid, "left")
    country = (F.when(F.col("member_id").isNull(), "anonymous")
               .when(F.col("_country").isNull() | (F.col("_country") == ""), "unknown")
               .otherwise(F.col("_country")))
    return (j.groupBy("event_date", country.alias("country"), "currency")
            .agg(F.sum("_net").cast("bigint").alias("net_cents"),
                 F.countDistinct(F.when(F.col("_np") > 0, F.col("member_id"))).alias("n_buyers"),
                 F.sum("_np").cast("bigint").alias("n_purchases")))


REVENUE_BY_COUNTRY_DAILY_SQL = _W + f"""
SELECT event_date,
  CASE WHEN v.member_id IS NULL THEN 'anonymous'
       WHEN m.country IS NULL OR upper(trim(m.country)) = '' THEN 'unknown'
       ELSE upper(trim(m.country)) END AS country,
  currency,
  CAST(sum({_CENTS_SQL}) AS BIGINT) AS net_cents,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN v.member_id END) AS n_buyers,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS n_purchases
FROM valid v LEFT JOIN members m ON v.member_id = m.member_id
WHERE event_type IN ('purchase', 'refund') AND amount IS NOT NULL
GROUP BY 1, 2, 3"""


# --------------------------------------------------------------- lookups --

def known_member_ids(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Member ids from the snapshot or created by an insert in the feed."""
    inserted = member_updates.filter(F.col("op") == "insert").select("member_id")
    return members.select("member_id").unionByName(inserted).distinct()


def events_unknown_members(raw: DataFrame, members: DataFrame,
                           member_updates: DataFrame) -> DataFrame:
    """Member ids seen in events but unknown to the snapshot and the feed."""
    seen = (raw.filter(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.countDistinct("event_id").alias("n_events"),
                 F.min("received_time").alias("first_seen"),
                 F.max("received_time").alias("last_seen")))
    known = known_member_ids(members, member_updates)
    return seen.join(known, "member_id", "left_anti")


EVENTS_UNKNOWN_MEMBERS_SQL = """
SELECT member_id, count(DISTINCT event_id) AS n_events,
       min(received_time) AS first_seen, max(received_time) AS last_seen
FROM web_events
WHERE member_id IS NOT NULL
  AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  AND member_id NOT IN (SELECT member_id FROM member_updates
                        WHERE op = 'insert' AND member_id IS NOT NULL)
GROUP BY 1"""


def products_never_viewed(products: DataFrame, raw: DataFrame) -> DataFrame:
    """Catalogue products no valid view event touched."""
    viewed = (valid_events(raw).filter(F.col("event_type") == "view")
              .select("product_id").distinct())
    return (products.join(viewed, "product_id", "left_anti")
            .select("product_id", "sku", "category", "active"))


PRODUCTS_NEVER_VIEWED_SQL = _W + """
SELECT product_id, sku, category, active FROM products p
WHERE NOT EXISTS (SELECT 1 FROM valid v
                  WHERE v.event_type = 'view' AND v.product_id = p.product_id)"""


def top_products_per_category(raw: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed catalogue products in each category."""
    views = (valid_events(raw).filter(F.col("event_type") == "view")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_views")))
    cat = _catalogue(products)
    j = views.join(cat, views.product_id == cat._pid).withColumnRenamed("_cat", "category")
    top = top_k_per_group(j, ["category"], [F.col("n_views").desc(),
                                            F.col("product_id").asc()], k)
    return top.select("category", F.col("rank").cast("int"), "product_id", "n_views")


TOP_PRODUCTS_PER_CATEGORY_SQL = _W + f"""
, c AS (SELECT p.product_id, {_CATEGORY_SQL} AS category, count(*) AS n_views
        FROM valid v JOIN products p ON v.product_id = p.product_id
        WHERE v.event_type = 'view' GROUP BY 1, 2)
SELECT category, rank, product_id, n_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
                 ORDER BY n_views DESC, product_id) AS INTEGER) AS rank FROM c)
WHERE rank <= 3"""


# ------------------------------------------------------------ properties --

PROPS_COLUMNS = ["event_id", "event_type", "props_ok", "q", "results", "pos", "list",
                 "qty", "code", "ab_exp", "ab_arm"]


def flatten_props(events: DataFrame) -> DataFrame:
    """Typed columns from the JSON ``props`` of each event."""
    v = J.parse_object(F.col("props"))
    return (events.withColumn("_v", v)
            .withColumn("props_ok", F.col("_v").isNotNull())
            .select("event_id", "event_type", "props_ok",
                    J.get_string(F.col("_v"), "$.q").alias("q"),
                    J.get_integer(F.col("_v"), "$.results").alias("results"),
                    J.get_integer(F.col("_v"), "$.pos").alias("pos"),
                    J.get_string(F.col("_v"), "$.list").alias("list"),
                    J.get_integer_or_digits(F.col("_v"), "$.qty").alias("qty"),
                    J.get_integer(F.col("_v"), "$.code").alias("code"),
                    J.get_string(F.col("_v"), "$.ab.exp").alias("ab_exp"),
                    J.get_string(F.col("_v"), "$.ab.arm").alias("ab_arm")))


def web_event_props(raw: DataFrame) -> DataFrame:
    """Typed JSON properties of every valid event."""
    return flatten_props(valid_events(raw))


# props when it is a JSON object, else NULL (nested CASE: DuckDB evaluates
# both sides of AND, and json_type fails on malformed text).
_PJ = ("CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' "
       "THEN props END END")
_OBJ = "(pj IS NOT NULL)"
_VALID_PJ = ", vp AS (SELECT *, " + _PJ + " AS pj FROM valid)"


def _sql_int(path: str) -> str:
    return (f"CASE WHEN json_type(pj, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(pj, '{path}') AS BIGINT) END")


def _sql_str(path: str) -> str:
    return (f"CASE WHEN json_type(pj, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(pj, '{path}') END")


WEB_EVENT_PROPS_SQL = _W + _VALID_PJ + f"""
SELECT event_id, event_type, {_OBJ} AS props_ok,
  {_sql_str('$.q')} AS q, {_sql_int('$.results')} AS results, {_sql_int('$.pos')} AS pos,
  {_sql_str('$.list')} AS list,
  coalesce({_sql_int('$.qty')},
           CASE WHEN regexp_full_match({_sql_str('$.qty')}, '[0-9]+')
                THEN TRY_CAST({_sql_str('$.qty')} AS BIGINT) END) AS qty,
  {_sql_int('$.code')} AS code, {_sql_str('$.ab.exp')} AS ab_exp,
  {_sql_str('$.ab.arm')} AS ab_arm
FROM vp"""


def ab_test_conversion(raw: DataFrame, experiment: str = CHECKOUT_EXPERIMENT) -> DataFrame:
    """Purchase conversion of visitors per arm of an experiment."""
    valid = valid_events(raw)
    v = J.parse_object(F.col("props"))
    exposed = (valid.withColumn("_v", v)
               .filter(J.get_string(F.col("_v"), "$.ab.exp") == experiment)
               .select("anon_id", J.get_string(F.col("_v"), "$.ab.arm").alias("arm"))
               .filter(F.col("arm").isNotNull()).distinct())
    buyers = (valid.filter(F.col("event_type") == "purchase")
              .select(F.col("anon_id").alias("_buyer")).distinct())
    j = exposed.join(buyers, exposed.anon_id == buyers._buyer, "left")
    out = j.groupBy("arm").agg(F.count(F.lit(1)).alias("n_visitors"),
                               F.count("_buyer").alias("n_buyers"))
    return out.withColumn("conversion", F.col("n_buyers") / F.col("n_visitors"))


AB_TEST_CONVERSION_SQL = _W + _VALID_PJ + f"""
, e AS (SELECT DISTINCT anon_id, {_sql_str('$.ab.arm')} AS arm FROM vp
        WHERE {_sql_str('$.ab.exp')} = 'checkout_v2' AND {_sql_str('$.ab.arm')} IS NOT NULL),
b AS (SELECT DISTINCT anon_id FROM valid WHERE event_type = 'purchase')
SELECT arm, count(*) AS n_visitors, count(b.anon_id) AS n_buyers,
       count(b.anon_id) / count(*) AS conversion
FROM e LEFT JOIN b USING (anon_id) GROUP BY 1"""


# ------------------------------------------------------------ text parts --

def tag_counts(raw: DataFrame) -> DataFrame:
    """Valid events and distinct members per normalised tag."""
    tags = F.array_distinct(F.filter(F.transform("tags", lambda t: lower_trim(t)),
                                     lambda t: t.isNotNull() & (t != "")))
    ex = valid_events(raw).select("member_id", F.explode(tags).alias("tag"))
    return ex.groupBy("tag").agg(F.count(F.lit(1)).alias("n_events"),
                                 F.countDistinct("member_id").alias("n_members"))


TAG_COUNTS_SQL = _W + """
, t AS (SELECT DISTINCT event_id, member_id, lower(trim(unnest(tags))) AS tag FROM valid)
SELECT tag, count(*) AS n_events, count(DISTINCT member_id) AS n_members
FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1"""


def search_terms(valid: DataFrame) -> DataFrame:
    """One row per term occurrence in the ``q`` parameter of valid searches."""
    q = form_decode(query_param(F.col("page"), "q"))
    return (valid.filter(F.col("event_type") == "search")
            .select("event_id", "anon_id",
                    F.explode(whitespace_tokens(F.lower(q))).alias("term")))


def search_term_counts(raw: DataFrame) -> DataFrame:
    """Occurrences, searches and visitors per search term."""
    terms = search_terms(valid_events(raw))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_occurrences"),
                                     F.countDistinct("event_id").alias("n_searches"),
                                     F.countDistinct("anon_id").alias("n_visitors"))


# ----------------------------------------------------------- activity ----

def daily_active_members(raw: DataFrame, load_test_member: int = LOAD_TEST_MEMBER) -> DataFrame:
    """Daily distinct members and visitors; the load-test account's events
    are also shown on their own."""
    return (valid_events(raw).groupBy("event_date")
            .agg(F.countDistinct("member_id").alias("n_members"),
                 F.countDistinct("anon_id").alias("n_visitors"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("member_id") == load_test_member, 1))
                 .alias("load_test_events")))


DAILY_ACTIVE_MEMBERS_SQL = _W + """
SELECT event_date, count(DISTINCT member_id) AS n_members, count(DISTINCT anon_id) AS n_visitors,
       count(*) AS n_events, count(CASE WHEN member_id = 1000 THEN 1 END) AS load_test_events
FROM valid GROUP BY 1"""


def approx_daily_visitors(raw: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct visitors per day and device (HyperLogLog sketches).

    With 2^14 buckets the standard error is below 1%, far inside the promised
    5%; small groups are counted exactly.  Sketches merge map-side, so no
    visitor ids shuffle.
    """
    return (valid_events(raw).groupBy("event_date", "device")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("anon_id", log_buckets)).cast("double")
                 .alias("est_visitors")))


def hourly_event_counts(raw: DataFrame) -> DataFrame:
    """Valid events, visitors and members per hour and event type."""
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz")
    return (valid_events(raw).groupBy(hour.alias("hour_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("anon_id").alias("n_visitors"),
                 F.countDistinct("member_id").alias("n_members")))


HOURLY_EVENT_COUNTS_SQL = _W + """
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS n_events,
       count(DISTINCT anon_id) AS n_visitors, count(DISTINCT member_id) AS n_members
FROM valid GROUP BY 1, 2"""


def funnel_daily(raw: DataFrame) -> DataFrame:
    """Daily visitors reaching view, then add-to-cart, then purchase.

    Per (day, visitor): step 2 needs a cart at or after the first view;
    step 3 a purchase at or after such a cart, i.e. some cart between the
    first view and the last purchase.  Only cart rows are joined back to
    the per-visitor summary.
    """
    valid = valid_events(raw)
    t, et = F.col("event_time"), F.col("event_type")
    per = valid.groupBy("event_date", "anon_id").agg(
        F.min(F.when(et == "view", t)).alias("_first_view"),
        F.max(F.when(et == "add_to_cart", t)).alias("_last_cart"),
        F.max(F.when(et == "purchase", t)).alias("_last_purchase"))
    carts = valid.filter(et == "add_to_cart").select(
        F.col("event_date").alias("_d"), F.col("anon_id").alias("_a"), t.alias("_ct"))
    bridged = (carts.join(per, (carts._d == per.event_date) & (carts._a == per.anon_id))
               .filter((F.col("_ct") >= F.col("_first_view"))
                       & (F.col("_ct") <= F.col("_last_purchase")))
               .select("_d", "_a").distinct().withColumn("_step3", F.lit(True)))
    j = per.join(bridged, (per.event_date == bridged._d) & (per.anon_id == bridged._a), "left")
    out = j.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.count("_first_view").alias("n_view"),
        F.count(F.when(F.col("_last_cart") >= F.col("_first_view"), 1)).alias("n_cart"),
        F.count("_step3").alias("n_purchase"))
    def rate(c: str):
        return F.when(F.col("n_view") > 0, F.col(c) / F.col("n_view"))

    return out.withColumn("cart_rate", rate("n_cart")).withColumn("purchase_rate",
                                                                  rate("n_purchase"))


FUNNEL_DAILY_SQL = _W + """
, per AS (
  SELECT event_date, anon_id,
         min(CASE WHEN event_type = 'view' THEN event_time END) AS fv,
         max(CASE WHEN event_type = 'add_to_cart' THEN event_time END) AS lc
  FROM valid GROUP BY 1, 2),
steps AS (
  SELECT per.*, EXISTS (
      SELECT 1 FROM valid c JOIN valid p
        ON c.event_date = p.event_date AND c.anon_id = p.anon_id
      WHERE c.event_date = per.event_date AND c.anon_id = per.anon_id
        AND c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
        AND c.event_time >= per.fv AND p.event_time >= c.event_time) AS s3
  FROM per)
SELECT event_date, count(*) AS n_visitors, count(fv) AS n_view,
       count(CASE WHEN lc >= fv THEN 1 END) AS n_cart,
       count(CASE WHEN s3 THEN 1 END) AS n_purchase,
       CASE WHEN count(fv) > 0 THEN count(CASE WHEN lc >= fv THEN 1 END) / count(fv) END AS cart_rate,
       CASE WHEN count(fv) > 0 THEN count(CASE WHEN s3 THEN 1 END) / count(fv) END AS purchase_rate
FROM steps GROUP BY 1"""


def weekly_retention_cohorts(raw: DataFrame) -> DataFrame:
    """Members first active in a week and how many return in later weeks."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = (valid_events(raw).filter(F.col("member_id").isNotNull())
              .select("member_id", week.alias("week")).distinct())
    cohort = active.groupBy("member_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offs = (active.join(cohort, "member_id")
            .withColumn("week_offset",
                        (F.datediff("week", "cohort_week") / 7).cast("int"))
            .groupBy("cohort_week", "week_offset")
            .agg(F.count(F.lit(1)).alias("n_active")))
    return (offs.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("retention")))


WEEKLY_RETENTION_COHORTS_SQL = _W + """
, a AS (SELECT DISTINCT member_id, CAST(date_trunc('week', event_time) AS DATE) AS week
        FROM valid WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS n_active, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (member_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, a.week, s.cohort_size"""


# --------------------------------------------------------------- quality --

QUALITY_CHECKS = ["rows", "exact_repeats", "redelivered_events", "missing_time", "bad_time",
                  "bad_type", "invalid_props", "unknown_product", "unknown_member",
                  "missing_amount"]


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, n)")


def event_quality_report(raw: DataFrame, products: DataFrame, members: DataFrame,
                         member_updates: DataFrame) -> DataFrame:
    """Counts of each defect of the raw event table; all checks always
    appear.  Each count is one aggregate, and the per-check rows are a
    union of single-row results (no cross joins)."""
    # Rows equal in (event_id, received_time) are copies of one delivery,
    # so distinct rows are distinct (event_id, received_time) pairs: one
    # narrow aggregation gives rows, exact repeats and redeliveries.
    deliveries = raw.groupBy("event_id", "received_time").agg(F.count(F.lit(1)).alias("_c"))
    rows = deliveries.agg(F.sum("_c").alias("rows"),
                          (F.sum("_c") - F.count(F.lit(1))).alias("exact_repeats"))
    redelivered = (deliveries.groupBy("event_id").agg(F.count(F.lit(1)).alias("_r"))
                   .agg(F.count(F.when(F.col("_r") >= 2, 1)).alias("redelivered_events")))
    kept = kept_copies(raw)
    et, rt = F.col("event_time"), F.col("received_time")
    ntype = lower_trim(F.col("event_type"))
    bad_time = et.isNotNull() & (
        (et < rt - F.expr(f"INTERVAL {MAX_EARLY_DAYS} DAYS"))
        | (et > rt + F.expr(f"INTERVAL {MAX_LATE_DAYS} DAYS")))
    flags = kept.agg(
        F.count(F.when(et.isNull(), 1)).alias("missing_time"),
        F.count(F.when(bad_time, 1)).alias("bad_time"),
        F.count(F.when(ntype.isNull() | ~ntype.isin(*KNOWN_EVENT_TYPES), 1)).alias("bad_type"),
        F.count(F.when(F.col("props").isNotNull() & J.parse_object(F.col("props")).isNull(),
                       1)).alias("invalid_props"),
        F.count(F.when(ntype.isin("purchase", "refund") & F.col("amount").isNull(), 1))
        .alias("missing_amount"))
    per_product = (kept.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("_c")))
    unknown_product = (per_product.join(products.select("product_id"), "product_id", "left_anti")
                       .agg(F.sum("_c").alias("unknown_product")))
    per_member = (kept.filter(F.col("member_id").isNotNull())
                  .groupBy("member_id").agg(F.count(F.lit(1)).alias("_c")))
    unknown_member = (per_member.join(known_member_ids(members, member_updates),
                                      "member_id", "left_anti")
                      .agg(F.sum("_c").alias("unknown_member")))
    return (_stack(rows, ["rows", "exact_repeats"])
            .unionByName(_stack(redelivered, ["redelivered_events"]))
            .unionByName(_stack(flags, ["missing_time", "bad_time", "bad_type",
                                        "invalid_props", "missing_amount"]))
            .unionByName(_stack(unknown_product, ["unknown_product"]))
            .unionByName(_stack(unknown_member, ["unknown_member"])))


EVENT_QUALITY_REPORT_SQL = f"""
WITH kept AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_time) = 1),
known AS (SELECT member_id FROM members UNION SELECT member_id FROM member_updates WHERE op = 'insert')
SELECT 'rows' AS check_name, count(*) AS n FROM web_events
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM web_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events))
UNION ALL SELECT 'redelivered_events', count(*) FROM (
  SELECT event_id FROM web_events GROUP BY 1 HAVING count(DISTINCT received_time) >= 2)
UNION ALL SELECT 'missing_time', count(*) FROM kept WHERE event_time IS NULL
UNION ALL SELECT 'bad_time', count(*) FROM kept WHERE event_time < received_time - INTERVAL {MAX_EARLY_DAYS} DAY
                                             OR event_time > received_time + INTERVAL {MAX_LATE_DAYS} DAY
UNION ALL SELECT 'bad_type', count(*) FROM kept WHERE lower(trim(event_type)) IS NULL
    OR lower(trim(event_type)) NOT IN ({", ".join(f"'{t}'" for t in KNOWN_EVENT_TYPES)})
UNION ALL SELECT 'invalid_props', count(*) FROM kept
    WHERE props IS NOT NULL AND ({_PJ}) IS NULL
UNION ALL SELECT 'unknown_product', count(*) FROM kept
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'unknown_member', count(*) FROM kept
    WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM known WHERE member_id IS NOT NULL)
UNION ALL SELECT 'missing_amount', count(*) FROM kept
    WHERE lower(trim(event_type)) IN ('purchase', 'refund') AND amount IS NULL"""


# ------------------------------------------------------------ job entries --

def category_revenue_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_revenue_daily(t.web_events, t.products)


def refund_rate_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refund_rate_by_category(t.web_events, t.products)


def revenue_by_country_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_country_daily(t.web_events, t.members)


def events_unknown_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return events_unknown_members(t.web_events, t.members, t.member_updates)


def products_never_viewed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return products_never_viewed(t.products, t.web_events)


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_products_per_category(t.web_events, t.products)


def web_event_props_job(spark: SparkSession, root: str) -> DataFrame:
    return web_event_props(Tables(spark, root).web_events)


def ab_test_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return ab_test_conversion(Tables(spark, root).web_events)


def tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_counts(Tables(spark, root).web_events)


def search_term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return search_term_counts(Tables(spark, root).web_events)


def daily_active_members_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_members(Tables(spark, root).web_events)


def approx_daily_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_visitors(Tables(spark, root).web_events)


def hourly_event_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_event_counts(Tables(spark, root).web_events)


def funnel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return funnel_daily(Tables(spark, root).web_events)


def weekly_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention_cohorts(Tables(spark, root).web_events)


def event_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return event_quality_report(t.web_events, t.products, t.members, t.member_updates)


SEARCH_TERM_COUNTS_SQL = _W + r"""
, s AS (
  SELECT event_id, anon_id,
         url_decode(replace(regexp_extract(page, '[?&]q=([^&]*)', 1), '+', ' ')) AS q
  FROM valid WHERE event_type = 'search' AND regexp_matches(page, '[?&]q=')),
t AS (SELECT event_id, anon_id, unnest(regexp_split_to_array(lower(q), '\s+')) AS term FROM s)
SELECT term, count(*) AS n_occurrences, count(DISTINCT event_id) AS n_searches,
       count(DISTINCT anon_id) AS n_visitors
FROM t WHERE term <> '' GROUP BY 1"""


def product_conversion_rates(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: visitors who viewed it, and how many of those
    same visitors also added it to the cart or bought it (any time in the
    period), with the two rates."""
    et = F.col("event_type")
    per_visitor = (valid_events(raw)
                   .filter(et.isin("view", "add_to_cart", "purchase")
                           & F.col("product_id").isNotNull())
                   .groupBy("product_id", "anon_id")
                   .agg(F.max(et == "view").alias("_v"), F.max(et == "add_to_cart").alias("_c"),
                        F.max(et == "purchase").alias("_p")))
    viewers = per_visitor.filter(F.col("_v"))
    out = viewers.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_viewers"),
        F.count(F.when(F.col("_c"), 1)).alias("n_viewers_carted"),
        F.count(F.when(F.col("_p"), 1)).alias("n_viewers_bought"))
    cat = _catalogue(products)
    return (out.join(cat, out.product_id == cat._pid)
            .select("product_id", F.col("_cat").alias("category"), "n_viewers",
                    "n_viewers_carted", "n_viewers_bought",
                    (F.col("n_viewers_carted") / F.col("n_viewers")).alias("cart_rate"),
                    (F.col("n_viewers_bought") / F.col("n_viewers")).alias("purchase_rate")))


PRODUCT_CONVERSION_RATES_SQL = _W + f"""
, f AS (
  SELECT product_id, anon_id, bool_or(event_type = 'view') AS v,
         bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'purchase') AS b
  FROM valid WHERE event_type IN ('view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL
  GROUP BY 1, 2)
SELECT p.product_id, {_CATEGORY_SQL} AS category, count(*) AS n_viewers,
       count(CASE WHEN c THEN 1 END) AS n_viewers_carted,
       count(CASE WHEN b THEN 1 END) AS n_viewers_bought,
       count(CASE WHEN c THEN 1 END) / count(*) AS cart_rate,
       count(CASE WHEN b THEN 1 END) / count(*) AS purchase_rate
FROM f JOIN products p ON f.product_id = p.product_id
WHERE v GROUP BY 1, 2"""


def product_conversion_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_conversion_rates(t.web_events, t.products)


def refund_lag_by_category(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Days from a purchase to its refund (same order_ref; the earliest
    valid purchase and earliest valid refund of the order), per product
    category of that earliest purchase (ties: smallest category): number of refunded orders and the exact
    median and 90th percentile of the lag (linear interpolation)."""
    valid = valid_events(raw).filter(F.col("order_ref").isNotNull())
    t = F.col("event_time")
    buys = (_with_category(valid.filter(F.col("event_type") == "purchase"), products)
            .groupBy("order_ref").agg(F.min_by("category", F.struct(t, F.col("category")))
                                      .alias("category"),
                                      F.min(t).alias("_bought")))
    refunds = (valid.filter(F.col("event_type") == "refund")
               .groupBy(F.col("order_ref").alias("_ref")).agg(F.min(t).alias("_refunded")))
    lags = (buys.join(refunds, buys.order_ref == refunds._ref)
            .select("category", (micros_between(F.col("_bought"), F.col("_refunded"))
                                 .cast("double") / F.lit(86_400_000_000.0)).alias("lag_days")))
    counts = lags.groupBy("category").agg(F.count(F.lit(1)).alias("n_refunded"))
    q = exact_quantiles(lags, ["category"], "lag_days", {"p50_days": 0.5, "p90_days": 0.9})
    return counts.join(q, "category").select("category", "n_refunded", "p50_days", "p90_days")


REFUND_LAG_BY_CATEGORY_SQL = _W + f"""
, b AS (
  SELECT order_ref, arg_min({_CATEGORY_SQL}, (event_time, {_CATEGORY_SQL})) AS category,
         min(event_time) AS bought
  FROM valid v LEFT JOIN products p ON v.product_id = p.product_id
  WHERE event_type = 'purchase' AND order_ref IS NOT NULL GROUP BY 1),
r AS (SELECT order_ref, min(event_time) AS refunded FROM valid
      WHERE event_type = 'refund' AND order_ref IS NOT NULL GROUP BY 1),
l AS (SELECT category, (epoch_us(refunded) - epoch_us(bought)) / 86400000000.0 AS x
      FROM b JOIN r USING (order_ref)),
v2 AS (SELECT category, x, row_number() OVER (PARTITION BY category ORDER BY x) - 1 AS i,
              count(*) OVER (PARTITION BY category) AS n FROM l),
q AS (SELECT * FROM (VALUES ('p50', 0.5), ('p90', 0.9)) t(name, q)),
h AS (SELECT DISTINCT category, name, CAST(q AS DOUBLE) * CAST(n - 1 AS DOUBLE) AS h FROM v2, q),
pk AS (
  SELECT h.category, name, h.h - floor(h.h) AS f,
         max(CASE WHEN i = CAST(floor(h.h) AS BIGINT) THEN x END) AS lo,
         max(CASE WHEN i = CAST(floor(h.h) AS BIGINT) + 1 THEN x END) AS hi
  FROM h JOIN v2 ON h.category = v2.category GROUP BY 1, 2, 3),
val AS (SELECT category, name, CASE WHEN f = 0 OR hi IS NULL THEN lo ELSE lo + f * (hi - lo) END AS value
        FROM pk)
SELECT category, (SELECT count(*) FROM l WHERE l.category = val.category) AS n_refunded,
       max(CASE WHEN name = 'p50' THEN value END) AS p50_days,
       max(CASE WHEN name = 'p90' THEN value END) AS p90_days
FROM val GROUP BY category"""


def refund_lag_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refund_lag_by_category(t.web_events, t.products)


def zero_result_searches(raw: DataFrame) -> DataFrame:
    """Search terms of valid searches whose ``results`` property is the
    integer 0, per event date: zero-result searches containing the term,
    distinct visitors, and the share of all valid searches that day."""
    valid = valid_events(raw)
    searches = valid.filter(F.col("event_type") == "search")
    per_day = searches.groupBy(F.col("event_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"))
    results = J.get_integer(J.parse_object(F.col("props")), "$.results")
    zero = searches.filter(results == 0)
    terms = search_terms(zero).join(zero.select(F.col("event_id").alias("_e"), "event_date"),
                                    F.col("event_id") == F.col("_e"))
    out = terms.groupBy("event_date", "term").agg(
        F.countDistinct("event_id").alias("n_zero_searches"),
        F.countDistinct("anon_id").alias("n_visitors"))
    return (out.join(per_day, out.event_date == per_day._d)
            .select("event_date", "term", "n_zero_searches", "n_visitors",
                    (F.col("n_zero_searches") / F.col("_n")).alias("share_of_searches")))


ZERO_RESULT_SEARCHES_SQL = _W + _VALID_PJ + r"""
, s AS (
  SELECT event_id, anon_id, event_date,
         url_decode(replace(regexp_extract(page, '[?&]q=([^&]*)', 1), '+', ' ')) AS q
  FROM vp WHERE event_type = 'search' AND regexp_matches(page, '[?&]q=')
    AND json_type(pj, '$.results') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(pj, '$.results') AS BIGINT) = 0),
t AS (SELECT event_id, anon_id, event_date,
             unnest(regexp_split_to_array(lower(q), '\s+')) AS term FROM s),
d AS (SELECT event_date, count(*) AS n FROM valid WHERE event_type = 'search' GROUP BY 1)
SELECT t.event_date, term, count(DISTINCT event_id) AS n_zero_searches,
       count(DISTINCT anon_id) AS n_visitors,
       count(DISTINCT event_id) / any_value(d.n) AS share_of_searches
FROM t JOIN d ON t.event_date = d.event_date
WHERE term <> '' GROUP BY 1, 2"""


def zero_result_searches_job(spark: SparkSession, root: str) -> DataFrame:
    return zero_result_searches(Tables(spark, root).web_events)

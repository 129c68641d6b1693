"""Reports over the order star schema (orders, lineitem, customer, part,
supplier, nation, region).

Money is summed as integer cents (``cents``).  Fact tables are
pre-aggregated on their join key before they meet a dimension, so joins
and shuffles carry one row per key instead of one per fact row.  ``nation``
and ``region`` are fixed lookup tables (25 and 5 rows) and are broadcast;
``customer``, ``part`` and ``supplier`` grow with the data and are joined by
shuffle, leaving adaptive execution to broadcast them when they are
measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import cents, discounted_cents, round_div_half_away
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import positions_in_groups
from tidemark.operators.sequence import BUCKET, previous_row, running_totals, with_time_bucket
from tidemark.operators.topk import top_k, top_k_per_group
from tidemark.sources.tables import Tables


def _customer_geo(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    geo = F.broadcast(nation.join(F.broadcast(region),
                                  nation.n_regionkey == region.r_regionkey))
    return customer.join(geo, customer.c_nationkey == geo.n_nationkey)


def _year_start(year: int):
    return F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")


# ---------------------------------------------------------------- regions --

def orders_by_region_year(orders, customer, nation, region) -> DataFrame:
    """Number and value of fulfilled (status F) orders per customer region
    and order year."""
    joined = (orders.filter(F.col("o_orderstatus") == "F")
              .join(_customer_geo(customer, nation, region), F.col("o_custkey") == F.col("c_custkey")))
    return (joined.groupBy("r_name", F.year("o_orderdate").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(cents(F.col("o_totalprice"))).alias("total_cents")))


ORDERS_BY_REGION_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY 1, 2"""


def order_value_rollup_region_nation(orders, customer, nation, region) -> DataFrame:
    """Order value per nation with region subtotals and a grand total;
    ``level`` 0, 1, 2 tells detail, region and total rows apart."""
    per_cust = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("o_totalprice"))).alias("c"))
    joined = per_cust.join(_customer_geo(customer, nation, region),
                           per_cust.o_custkey == F.col("c_custkey"))
    return (joined.rollup("r_name", "n_name")
            .agg((F.grouping("r_name") + F.grouping("n_name")).cast("int").alias("level"),
                 F.sum("n").cast("bigint").alias("n_orders"),
                 F.sum("c").cast("bigint").alias("total_cents"))
            .select("r_name", "n_name", "level", "n_orders", "total_cents"))


ORDER_VALUE_ROLLUP_REGION_NATION_SQL = """
SELECT r_name, n_name,
       CAST(grouping(r_name) + grouping(n_name) AS INTEGER) AS level,
       count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name)"""


def order_value_cube_segment_priority(orders, customer) -> DataFrame:
    """Order counts and value for every combination of market segment and
    order priority, with all subtotals (``grouping_mask`` 0..3)."""
    per_pair = (orders.join(customer, orders.o_custkey == customer.c_custkey)
                .groupBy("c_mktsegment", "o_orderpriority")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("o_totalprice"))).alias("c")))
    out = (per_pair.cube("c_mktsegment", "o_orderpriority")
           .agg(F.grouping_id().cast("int").alias("grouping_mask"),
                F.sum("n").cast("bigint").alias("n_orders"),
                F.sum("c").cast("bigint").alias("total_cents")))
    return out.withColumn("avg_cents", F.col("total_cents") / F.col("n_orders")) \
        .select("c_mktsegment", "o_orderpriority", "grouping_mask", "n_orders",
                "total_cents", "avg_cents")


ORDER_VALUE_CUBE_SEGMENT_PRIORITY_SQL = """
SELECT c_mktsegment, o_orderpriority,
       CAST(grouping(c_mktsegment, o_orderpriority) AS INTEGER) AS grouping_mask,
       count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents,
       sum(CAST(round(o_totalprice * 100) AS BIGINT)) / count(*) AS avg_cents
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY CUBE (c_mktsegment, o_orderpriority)"""


def order_status_pivot_by_year(orders) -> DataFrame:
    """Order value per year with one column per order status (F, O, P)."""
    c = cents(F.col("o_totalprice"))
    st = F.col("o_orderstatus")

    def status_sum(s: str):
        return F.coalesce(F.sum(F.when(st == s, c)), F.lit(0)).cast("bigint")

    return (orders.groupBy(F.year("o_orderdate").alias("order_year"))
            .agg(status_sum("F").alias("f_cents"), status_sum("O").alias("o_cents"),
                 status_sum("P").alias("p_cents"),
                 F.count(F.lit(1)).alias("n_orders")))


ORDER_STATUS_PIVOT_BY_YEAR_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year,
  CAST(coalesce(sum(CASE WHEN o_orderstatus = 'F' THEN CAST(round(o_totalprice*100) AS BIGINT) END), 0) AS BIGINT) AS f_cents,
  CAST(coalesce(sum(CASE WHEN o_orderstatus = 'O' THEN CAST(round(o_totalprice*100) AS BIGINT) END), 0) AS BIGINT) AS o_cents,
  CAST(coalesce(sum(CASE WHEN o_orderstatus = 'P' THEN CAST(round(o_totalprice*100) AS BIGINT) END), 0) AS BIGINT) AS p_cents,
  count(*) AS n_orders
FROM orders GROUP BY 1"""


# --------------------------------------------------------------- lineitem --

def discounted_lineitems_1997(lineitem) -> DataFrame:
    """Line items shipped in 1997 with at least 5% discount, with their
    discounted revenue in cents."""
    ship = F.col("l_shipdate")
    disc_pct = F.round(F.col("l_discount") * 100).cast("int")
    price = cents(F.col("l_extendedprice"))
    rows = (lineitem.filter((ship >= _year_start(1997)) & (ship < _year_start(1998)))
            .filter(F.col("l_discount").isNotNull())
            .withColumn("disc_pct", disc_pct)
            .filter(F.col("disc_pct") >= 5)
            .withColumn("price_cents", price))
    return rows.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate",
        "disc_pct", "price_cents",
        round_div_half_away(F.col("price_cents") * (100 - F.col("disc_pct")), 100)
        .alias("revenue_cents"))


def _sql_half_away_div100(expr: str) -> str:
    return (f"CAST(CASE WHEN ({expr}) >= 0 THEN (({expr}) + 50) // 100 "
            f"ELSE -((-({expr}) + 50) // 100) END AS BIGINT)")


_REV_SQL = _sql_half_away_div100(
    "CAST(round(l_extendedprice*100) AS BIGINT) * (100 - CAST(round(l_discount*100) AS BIGINT))")

DISCOUNTED_LINEITEMS_1997_SQL = f"""
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_shipdate,
       CAST(round(l_discount*100) AS INTEGER) AS disc_pct,
       CAST(round(l_extendedprice*100) AS BIGINT) AS price_cents,
       {_REV_SQL} AS revenue_cents
FROM lineitem
WHERE year(l_shipdate) = 1997 AND l_discount IS NOT NULL
  AND CAST(round(l_discount*100) AS INTEGER) >= 5"""


def lineitem_summary_by_flag(lineitem) -> DataFrame:
    """Quantity, revenue, discount and distinct parts per return flag and
    line status."""
    rev = discounted_cents(F.col("l_extendedprice"), F.col("l_discount"))
    return (lineitem.groupBy("l_returnflag", "l_linestatus")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("l_quantity").alias("sum_qty"),
                 F.sum(cents(F.col("l_extendedprice"))).cast("bigint").alias("base_cents"),
                 F.sum(rev).cast("bigint").alias("revenue_cents"),
                 F.avg("l_discount").alias("avg_discount"),
                 F.countDistinct("l_partkey").alias("n_parts")))


LINEITEM_SUMMARY_BY_FLAG_SQL = f"""
SELECT l_returnflag, l_linestatus, count(*) AS n_lines, sum(l_quantity) AS sum_qty,
       CAST(sum(CAST(round(l_extendedprice*100) AS BIGINT)) AS BIGINT) AS base_cents,
       CAST(sum({_REV_SQL}) AS BIGINT) AS revenue_cents,
       avg(l_discount) AS avg_discount, count(DISTINCT l_partkey) AS n_parts
FROM lineitem GROUP BY 1, 2"""


def brand_revenue_by_supplier_nation(lineitem, part, supplier, nation) -> DataFrame:
    """Discounted revenue per part brand and supplier nation."""
    rev = discounted_cents(F.col("l_extendedprice"), F.col("l_discount"))
    sup = supplier.join(F.broadcast(nation), supplier.s_nationkey == nation.n_nationkey)
    joined = (lineitem.join(part, lineitem.l_partkey == part.p_partkey)
              .join(sup, lineitem.l_suppkey == sup.s_suppkey))
    return (joined.groupBy("p_brand", "n_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(rev).alias("revenue_cents"),
                 F.countDistinct("s_suppkey").alias("n_suppliers")))


BRAND_REVENUE_BY_SUPPLIER_NATION_SQL = f"""
SELECT p_brand, n_name, count(*) AS n_lines,
       CAST(sum({_REV_SQL}) AS BIGINT) AS revenue_cents,
       count(DISTINCT s_suppkey) AS n_suppliers
FROM lineitem JOIN part ON l_partkey = p_partkey
JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
GROUP BY 1, 2"""


def weighted_price_by_type(lineitem, part) -> DataFrame:
    """Quantity-weighted average unit price per part type."""
    q = F.col("l_quantity")
    ok = lineitem.filter(q.isNotNull() & (q > 0) & F.col("l_extendedprice").isNotNull())
    per_part = ok.groupBy("l_partkey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("l_extendedprice").alias("p"), F.sum(q).alias("q"))
    joined = per_part.join(part, per_part.l_partkey == part.p_partkey)
    out = joined.groupBy("p_type").agg(
        (F.sum("p") / F.sum("q")).alias("weighted_avg_price"),
        F.sum("n").cast("bigint").alias("n_lines"), F.sum("q").alias("total_qty"))
    return out


WEIGHTED_PRICE_BY_TYPE_SQL = """
SELECT p_type, sum(l_extendedprice) / sum(l_quantity) AS weighted_avg_price,
       count(*) AS n_lines, sum(l_quantity) AS total_qty
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE l_quantity IS NOT NULL AND l_quantity > 0 AND l_extendedprice IS NOT NULL
GROUP BY 1"""


# ---------------------------------------------------------- orders x items --

def order_lineitem_reconciliation(orders, lineitem) -> DataFrame:
    """Order totals next to the sum of their line items, for every key on
    either side."""
    items = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(F.col("l_extendedprice"))).cast("bigint").alias("line_cents"))
    o = orders.select("o_orderkey", cents(F.col("o_totalprice")).alias("order_cents"))
    j = o.join(items, o.o_orderkey == items.l_orderkey, "full_outer")
    return j.select(
        F.coalesce("o_orderkey", "l_orderkey").alias("orderkey"),
        F.col("o_orderkey").isNotNull().alias("in_orders"),
        F.col("l_orderkey").isNotNull().alias("in_lineitem"),
        "order_cents",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_lines"),
        "line_cents",
        (F.col("order_cents") - F.col("line_cents")).alias("diff_cents"))


ORDER_LINEITEM_RECONCILIATION_SQL = """
WITH items AS (
  SELECT l_orderkey, count(*) AS n,
         CAST(sum(CAST(round(l_extendedprice*100) AS BIGINT)) AS BIGINT) AS line_cents
  FROM lineitem GROUP BY 1)
SELECT coalesce(o_orderkey, l_orderkey) AS orderkey,
       o_orderkey IS NOT NULL AS in_orders, l_orderkey IS NOT NULL AS in_lineitem,
       CAST(round(o_totalprice*100) AS BIGINT) AS order_cents,
       CAST(coalesce(n, 0) AS BIGINT) AS n_lines, line_cents,
       CAST(round(o_totalprice*100) AS BIGINT) - line_cents AS diff_cents
FROM orders FULL OUTER JOIN items ON o_orderkey = l_orderkey"""


def orders_without_lineitems(orders, lineitem) -> DataFrame:
    """Orders no line item refers to (a NULL key never matches)."""
    keys = lineitem.select(F.col("l_orderkey")).distinct()
    return (orders.join(keys, orders.o_orderkey == keys.l_orderkey, "left_anti")
            .select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate",
                    "o_totalprice"))


ORDERS_WITHOUT_LINEITEMS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate, o_totalprice
FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)"""


def customers_without_orders(customer, orders) -> DataFrame:
    """Customers who never placed an order."""
    keys = orders.select("o_custkey").distinct()
    return (customer.join(keys, customer.c_custkey == keys.o_custkey, "left_anti")
            .select("c_custkey", "c_name", "c_nationkey", "c_mktsegment"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer
WHERE NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey)"""


# ---------------------------------------------------------------- ranking --

def _spend(orders) -> DataFrame:
    return (orders.filter(F.col("o_custkey").isNotNull())
            .groupBy("o_custkey")
            .agg(F.sum(cents(F.col("o_totalprice"))).cast("bigint").alias("total_cents"),
                 F.count(F.lit(1)).alias("n_orders")))


def top_customers_by_spend(orders, customer, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total order value."""
    spend = _spend(orders).join(customer, F.col("o_custkey") == customer.c_custkey)
    top = top_k(spend, [F.col("total_cents").desc(), F.col("c_custkey").asc()], k)
    return top.select(F.col("rank").cast("int"), "c_custkey", "c_name", "total_cents",
                      "n_orders")


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (
  SELECT c_custkey, c_name,
         CAST(sum(CAST(round(o_totalprice*100) AS BIGINT)) AS BIGINT) AS total_cents,
         count(*) AS n_orders
  FROM orders JOIN customer ON o_custkey = c_custkey GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_cents DESC, c_custkey) AS INTEGER) AS rank,
         c_custkey, c_name, total_cents, n_orders FROM s)
WHERE rank <= 10"""


def top3_orders_per_customer(orders, k: int = 3) -> DataFrame:
    """Each customer's ``k`` largest orders."""
    ranked = top_k_per_group(
        orders.filter(F.col("o_custkey").isNotNull()), ["o_custkey"],
        [F.col("o_totalprice").desc(), F.col("o_orderdate").asc(),
         F.col("o_orderkey").asc()], k, rank_col="pos")
    return ranked.select("o_custkey", F.col("pos").cast("int"), "o_orderkey",
                         "o_totalprice", "o_orderdate")


TOP3_ORDERS_PER_CUSTOMER_SQL = """
SELECT o_custkey, pos, o_orderkey, o_totalprice, o_orderdate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY o_custkey
      ORDER BY o_totalprice DESC, o_orderdate, o_orderkey) AS INTEGER) AS pos
  FROM orders WHERE o_custkey IS NOT NULL)
WHERE pos <= 3"""


def customer_spend_deciles(orders, n_groups: int = 10) -> DataFrame:
    """Split ordering customers, by spend, into ``n_groups`` consecutive
    groups whose sizes differ by at most one, larger groups first."""
    spend = _spend(orders).select("o_custkey", "total_cents")
    pos = positions_in_groups(spend, [], [F.col("total_cents").desc(),
                                          F.col("o_custkey").asc()],
                              out="_pos", size_col="_n")
    n, r = F.col("_n"), F.col("_pos")
    q = F.floor(n / n_groups)
    rem = n - q * n_groups
    big = rem * (q + 1)
    decile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((r - big - 1) / q) + 1)
    return pos.select("o_custkey", "total_cents", decile.cast("int").alias("decile"))


CUSTOMER_SPEND_DECILES_SQL = """
WITH s AS (
  SELECT o_custkey, CAST(sum(CAST(round(o_totalprice*100) AS BIGINT)) AS BIGINT) AS total_cents
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT o_custkey, total_cents,
       CAST(ntile(10) OVER (ORDER BY total_cents DESC, o_custkey) AS INTEGER) AS decile
FROM s"""


def running_customer_spend(orders) -> DataFrame:
    """Each order with the customer's running spend and order count.

    Computed per (customer, order month) with month-to-month carries, so a
    customer with a huge order history is still spread over many tasks.
    """
    base = with_time_bucket(orders.filter(F.col("o_custkey").isNotNull()),
                            "o_orderdate", "month")
    base = base.select("o_orderkey", "o_custkey", "o_orderdate", BUCKET, cents(F.col("o_totalprice")).alias("_c"))
    # Orders without a date come after the dated ones.
    order = [F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey")]
    out = running_totals(base, ["o_custkey"], order, {"order_seq": F.lit(1), "running_cents": F.col("_c")})
    out = previous_row(out, ["o_custkey"], order, ["o_orderdate"])
    return out.select(
        "o_orderkey", "o_custkey", "o_orderdate", "order_seq", "running_cents",
        F.datediff(F.to_date("o_orderdate"), F.to_date("prev_o_orderdate"))
        .cast("int").alias("days_since_prev"))


RUNNING_CUSTOMER_SPEND_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
  row_number() OVER w AS order_seq,
  CAST(sum(CAST(round(o_totalprice*100) AS BIGINT)) OVER w AS BIGINT) AS running_cents,
  CAST(date_diff('day', CAST(lag(o_orderdate) OVER w AS DATE), CAST(o_orderdate AS DATE)) AS INTEGER) AS days_since_prev
FROM orders WHERE o_custkey IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS LAST, o_orderkey
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# ------------------------------------------------------------ calendar ----

def monthly_order_value(orders) -> DataFrame:
    """Order count, value and distinct customers per calendar month."""
    month = F.to_date(F.date_trunc("month", "o_orderdate"))
    return (orders.groupBy(month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(cents(F.col("o_totalprice"))).cast("bigint").alias("total_cents"),
                 F.countDistinct("o_custkey").alias("n_customers")))


MONTHLY_ORDER_VALUE_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month_start, count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice*100) AS BIGINT)) AS BIGINT) AS total_cents,
       count(DISTINCT o_custkey) AS n_customers
FROM orders GROUP BY 1"""


def revenue_7day_moving(orders, days: int = 7) -> DataFrame:
    """Daily order value over a gap-free calendar with a trailing total.

    Each day's value is sent to the ``days`` dates whose trailing window
    contains it and summed there: no window over the whole calendar.
    """
    d = F.to_date("o_orderdate")
    daily = (orders.filter(F.col("o_orderdate").isNotNull())
             .groupBy(d.alias("order_date"))
             .agg(F.sum(cents(F.col("o_totalprice"))).cast("bigint").alias("day_cents")))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    spread = (daily.select(F.explode(F.sequence(
        F.col("order_date"), F.date_add("order_date", days - 1))).alias("order_date"),
        "day_cents"))
    trailing = spread.groupBy("order_date").agg(F.sum("day_cents").alias("trailing_7d_cents"))
    return (calendar.join(daily, "order_date", "left")
            .join(trailing, "order_date", "left")
            .select("order_date",
                    F.coalesce("day_cents", F.lit(0)).cast("bigint").alias("day_cents"),
                    F.coalesce("trailing_7d_cents", F.lit(0)).cast("bigint")
                    .alias("trailing_7d_cents")))


REVENUE_7DAY_MOVING_SQL = """
WITH d AS (
  SELECT CAST(o_orderdate AS DATE) AS order_date,
         sum(CAST(round(o_totalprice*100) AS BIGINT)) AS day_cents
  FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d)
SELECT cal.order_date, CAST(coalesce(day_cents, 0) AS BIGINT) AS day_cents,
       CAST(sum(coalesce(day_cents, 0)) OVER (ORDER BY cal.order_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_7d_cents
FROM cal LEFT JOIN d USING (order_date)"""


def customer_year_overlap(orders, first: int = 1996, second: int = 1997) -> DataFrame:
    """Customers ordering in one or both of two calendar years."""
    od = F.col("o_orderdate")
    in_range = orders.filter(F.col("o_custkey").isNotNull()
                             & (od >= _year_start(first)) & (od < _year_start(second + 1)))
    y = F.year(od)
    per = in_range.groupBy("o_custkey").agg(
        F.max(y == first).alias(f"in_{first}"), F.max(y == second).alias(f"in_{second}"))
    a, b = F.col(f"in_{first}"), F.col(f"in_{second}")
    cls = F.when(a & b, "both").when(a, f"only_{first}").otherwise(f"only_{second}")
    return per.withColumn("class", cls)


CUSTOMER_YEAR_OVERLAP_SQL = """
SELECT o_custkey, bool_or(year(o_orderdate) = 1996) AS in_1996,
       bool_or(year(o_orderdate) = 1997) AS in_1997,
       CASE WHEN bool_or(year(o_orderdate) = 1996) AND bool_or(year(o_orderdate) = 1997) THEN 'both'
            WHEN bool_or(year(o_orderdate) = 1996) THEN 'only_1996' ELSE 'only_1997' END AS class
FROM orders WHERE o_custkey IS NOT NULL AND year(o_orderdate) IN (1996, 1997)
GROUP BY 1"""


def order_value_median_by_priority(orders) -> DataFrame:
    """Exact quartiles of order value per order priority (linear
    interpolation), without collecting a priority's values in one task."""
    counts = orders.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("n_orders"))
    q = exact_quantiles(orders, ["o_orderpriority"], "o_totalprice",
                        {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (counts.join(q, counts.o_orderpriority.eqNullSafe(q.o_orderpriority), "left")
            .select(counts.o_orderpriority, "n_orders", "p25", "p50", "p75"))


ORDER_VALUE_MEDIAN_BY_PRIORITY_SQL = """
WITH v AS (
  SELECT o_orderpriority, o_totalprice AS x,
         row_number() OVER (PARTITION BY o_orderpriority ORDER BY o_totalprice) - 1 AS i,
         count(*) OVER (PARTITION BY o_orderpriority) AS n
  FROM orders WHERE o_totalprice IS NOT NULL),
q AS (SELECT * FROM (VALUES ('p25', 0.25), ('p50', 0.5), ('p75', 0.75)) t(name, q)),
h AS (
  SELECT DISTINCT o_orderpriority, name, CAST(q AS DOUBLE) * CAST(n - 1 AS DOUBLE) AS h, n FROM v, q),
pick AS (
  SELECT h.o_orderpriority, name, h.h - floor(h.h) AS f,
         max(CASE WHEN i = CAST(floor(h.h) AS BIGINT) THEN x END) AS lo,
         max(CASE WHEN i = CAST(floor(h.h) AS BIGINT) + 1 THEN x END) AS hi
  FROM h JOIN v ON h.o_orderpriority IS NOT DISTINCT FROM v.o_orderpriority
  GROUP BY 1, 2, 3),
val AS (
  SELECT o_orderpriority, name,
         CASE WHEN f = 0 OR hi IS NULL THEN lo ELSE lo + f * (hi - lo) END AS value FROM pick),
c AS (SELECT o_orderpriority, count(*) AS n_orders FROM orders GROUP BY 1)
SELECT c.o_orderpriority, c.n_orders,
       max(CASE WHEN name = 'p25' THEN value END) AS p25,
       max(CASE WHEN name = 'p50' THEN value END) AS p50,
       max(CASE WHEN name = 'p75' THEN value END) AS p75
FROM c LEFT JOIN val ON c.o_orderpriority IS NOT DISTINCT FROM val.o_orderpriority
GROUP BY 1, 2"""


# ------------------------------------------------------------ job entries --

def orders_by_region_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_by_region_year(t.orders, t.customer, t.nation, t.region)


def order_value_rollup_region_nation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_value_rollup_region_nation(t.orders, t.customer, t.nation, t.region)


def order_value_cube_segment_priority_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_value_cube_segment_priority(t.orders, t.customer)


def order_status_pivot_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_pivot_by_year(Tables(spark, root).orders)


def discounted_lineitems_1997_job(spark: SparkSession, root: str) -> DataFrame:
    return discounted_lineitems_1997(Tables(spark, root).lineitem)


def lineitem_summary_by_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return lineitem_summary_by_flag(Tables(spark, root).lineitem)


def brand_revenue_by_supplier_nation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_revenue_by_supplier_nation(t.lineitem, t.part, t.supplier, t.nation)


def weighted_price_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weighted_price_by_type(t.lineitem, t.part)


def order_lineitem_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_lineitem_reconciliation(t.orders, t.lineitem)


def orders_without_lineitems_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_without_lineitems(t.orders, t.lineitem)


def customers_without_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_without_orders(t.customer, t.orders)


def top_customers_by_spend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers_by_spend(t.orders, t.customer)


def top3_orders_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return top3_orders_per_customer(Tables(spark, root).orders)


def customer_spend_deciles_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_deciles(Tables(spark, root).orders)


def running_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return running_customer_spend(Tables(spark, root).orders)


def monthly_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_order_value(Tables(spark, root).orders)


def revenue_7day_moving_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_7day_moving(Tables(spark, root).orders)


def customer_year_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_year_overlap(Tables(spark, root).orders)


def order_value_median_by_priority_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_median_by_priority(Tables(spark, root).orders)


# ------------------------------------------------------ format round trip --

def _exact_rows(df: DataFrame) -> DataFrame:
    """Columns compared exactly: doubles by their shortest exact text, so
    that -0.0 and 0.0 (or any two bit patterns) never compare equal."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def table_format_roundtrip(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write ``orders`` as Parquet, ORC, CSV and JSON partitioned by
    o_orderstatus, read each back with the declared schema and count rows,
    mismatches (multiset difference both ways) and partition folders."""
    from tidemark.sources.formats import (FORMATS, format_paths, partition_folders,
                                          read_table, write_table)
    schema = orders.schema
    paths = format_paths(out_dir)
    original = _exact_rows(orders)
    results = []
    for fmt in FORMATS:
        write_table(orders, paths[fmt], fmt, "o_orderstatus")
        back = read_table(spark, paths[fmt], fmt, schema)
        exact = _exact_rows(back)
        tagged = (exact.withColumn("_b", F.lit(1)).withColumn("_o", F.lit(0))
                  .unionByName(original.withColumn("_b", F.lit(0)).withColumn("_o", F.lit(1))))
        per_row = tagged.groupBy(*schema.fieldNames()).agg(F.sum("_b").alias("b"),
                                                           F.sum("_o").alias("o"))
        folders = partition_folders(back, "o_orderstatus").scalar()
        results.append(per_row.agg(
            F.lit(fmt).alias("format"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.abs(F.col("b") - F.col("o"))), F.lit(0)).cast("bigint")
            .alias("n_mismatched"),
            folders.alias("n_partitions")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def table_format_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import new_run_dir
    out = new_run_dir(spark, "table_format_roundtrip")
    return table_format_roundtrip(spark, Tables(spark, root).orders, out)


TABLE_FORMAT_ROUNDTRIP_SQL = """
SELECT f AS format, CAST((SELECT count(*) FROM orders) AS BIGINT) AS n_rows,
       CAST(0 AS BIGINT) AS n_mismatched,
       CAST((SELECT count(*) FROM (SELECT DISTINCT o_orderstatus FROM orders)) AS INTEGER) AS n_partitions
FROM (VALUES ('parquet'), ('orc'), ('csv'), ('json')) v(f)"""

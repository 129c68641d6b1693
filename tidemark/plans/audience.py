"""Member segments and purchase forecasts for marketing."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import cents
from tidemark.plans.web_events import valid_events
from tidemark.session import shared_dir
from tidemark.sources.tables import Tables

REPORT_TIME = "2026-04-01 00:00:00"
SEGMENTS = 4
STARTING_MEMBERS = 2_000        # sample that only places the first centres
ROUNDS = 60
_UNIT = 1 << 20                 # scaled features are whole numbers of 1/_UNIT, so sums are exact in any order
_AXES = ("x", "y", "z")

FORECAST_TIME = "2026-03-22 00:00:00"
FORECAST_DAYS = 10


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def buying_members(raw: DataFrame, until: str = REPORT_TIME) -> DataFrame:
    """recency_days, n_orders and spend_cents of every member with an order."""
    orders = valid_events(raw).filter("event_type = 'purchase' AND member_id IS NOT NULL AND order_ref IS NOT NULL")
    since = F.timestamp_diff("DAY", F.max("event_time"), _time(until))
    return orders.groupBy("member_id").agg(
        since.cast("int").alias("recency_days"), F.count_distinct("order_ref").alias("n_orders"),
        F.coalesce(F.sum(cents(F.col("amount"))), F.lit(0)).cast("bigint").alias("spend_cents"))


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,0)"))


def _scaled(members: DataFrame) -> DataFrame:
    """Adds the features as whole numbers with mean 0 and deviation `_UNIT`;
    a feature that is the same for all members is 0."""
    features = {"x": F.col("recency_days").cast("double"), "y": F.log(F.col("n_orders")),
                "z": F.log1p(F.greatest("spend_cents", F.lit(0)))}
    whole = members.select("*", *[F.round(v * _UNIT).cast("bigint").alias(a) for a, v in features.items()])
    sums = whole.agg(F.count(F.lit(1)).alias("n"), *[_exact_sum(F.col(a)).alias(a) for a in _AXES],
                     *[_exact_sum(F.col(a) * F.col(a)).alias(a + a) for a in _AXES]).first()
    for a in _AXES:
        n, total, squares = sums.n, int(sums[a] or 0), int(sums[a + a] or 0)
        spread = n * squares - total * total
        scaled = (F.col(a) - total / n) * (_UNIT * n / spread ** 0.5) if spread > 0 else F.lit(0)
        whole = whole.withColumn(a, F.round(scaled).cast("bigint"))
    return whole


def _first_centres(points: np.ndarray, k: int) -> np.ndarray:
    """The best of several clusterings of a small sample."""
    draw, best, least = np.random.default_rng(0), None, np.inf
    for _ in range(20):
        centres = points[draw.choice(len(points), k, replace=len(points) < k)]
        for _ in range(30):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])
        cost = ((points[:, None] - centres) ** 2).sum(2).min(1).sum()
        if cost < least:
            best, least = centres, cost
    return best


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 1."""
    away = F.array(*[sum((F.col(a) - float(v)) * (F.col(a) - float(v)) for a, v in zip(_AXES, c)) for c in centres])
    return F.array_position(away, F.array_min(away)).cast("int")


def member_segments(raw: DataFrame, segments: int = SEGMENTS, until: str = REPORT_TIME) -> DataFrame:
    """Buying members in groups of similar recency, order count and spend;
    segment 1 has the highest mean spend.

    K-means over all members: each round is one aggregation to a row per segment.
    A sample of `STARTING_MEMBERS` members, chosen by a hash of their ids, only
    places the first centres.  Sums are exact, so the order and partitioning of
    rows do not matter.
    """
    shared_dir(raw.sparkSession)
    members = _scaled(buying_members(raw, until).checkpoint()).checkpoint()
    sample = members.orderBy(F.xxhash64("member_id"), "member_id").limit(STARTING_MEMBERS).select(*_AXES).collect()
    if not sample:
        return members.select("member_id", "recency_days", "n_orders", "spend_cents", F.lit(1).alias("segment"))
    centres = _first_centres(np.array(sample, dtype=float), segments)
    for _ in range(ROUNDS):
        grouped = members.groupBy(_nearest(centres).alias("segment")).agg(
            F.count(F.lit(1)).alias("n"), *[_exact_sum(F.col(a)).alias(a) for a in _AXES],
            _exact_sum(F.col("spend_cents")).alias("spend")).collect()
        moved = centres.copy()
        for g in grouped:
            moved[g.segment - 1] = [int(g[a]) / g.n for a in _AXES]
        if np.abs(moved - centres).max() < _UNIT / 10_000:
            break
        centres = moved
    richest = sorted(grouped, key=lambda g: (-g.spend / g.n, g.segment))
    number = F.create_map(*[F.lit(v) for k, g in enumerate(richest, 1) for v in (g.segment, k)])
    return members.select("member_id", "recency_days", "n_orders", "spend_cents",
                          number[_nearest(centres)].alias("segment"))


def member_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return member_segments(Tables(spark, root).web_events)


def activity_before(events: DataFrame, moment: Column, days: int) -> DataFrame:
    """What each member active before ``moment`` did in the ``days`` before it."""
    recent = F.col("event_time") >= moment - F.expr(f"INTERVAL {int(days)} DAYS")
    count = lambda kind: F.log1p(F.count_if(recent & (F.col("event_type") == kind)))
    return (events.filter((F.col("event_time") < moment) & (F.col("received_time") < moment)).groupBy("member_id").agg(
        F.log1p(F.count_if(recent)).alias("events"), count("view").alias("views"), count("search").alias("searches"),
        count("add_to_cart").alias("carts"), count("purchase").alias("purchases"),
        F.least(F.lit(days), F.timestamp_diff("DAY", F.max("event_time"), moment)).cast("double").alias("idle_days")))


def _buyers(events: DataFrame, since: Column, days: int) -> DataFrame:
    within = (F.col("event_time") >= since) & (F.col("event_time") < since + F.expr(f"INTERVAL {int(days)} DAYS"))
    return events.filter(within & (F.col("event_type") == "purchase")).select("member_id").distinct().withColumn("bought", F.lit(True))


def member_purchase_forecast(raw: DataFrame, moment: str = FORECAST_TIME, days: int = FORECAST_DAYS) -> DataFrame:
    """How likely each member known before ``moment`` is to buy in the ``days``
    after it, and whether it did.

    A logistic regression learns from the ``days`` before ``moment`` what the
    activity before those says about buying in them.  Only events that happened
    and arrived before ``moment`` reach the model and the scores.  Without both
    buyers and others to learn from, everybody's score is the share who bought.
    """
    shared_dir(raw.sparkSession)
    now = _time(moment)
    start = now - F.expr(f"INTERVAL {int(days)} DAYS")
    columns = ["event_id", "event_time", "received_time", "member_id", "event_type"]
    past = (valid_events(raw.filter(F.col("received_time") < now)).filter((F.col("event_time") < now) & F.col("member_id").isNotNull())
            .select(*columns).checkpoint())
    label = F.coalesce("bought", F.lit(False)).cast("double")
    learnt = activity_before(past, start, days).join(_buyers(past, start, days), "member_id", "left").withColumn("label", label)
    known = activity_before(past, now, days)
    features = [c for c in known.columns if c != "member_id"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    learnt = assembler.transform(learnt).select("features", "label").checkpoint()
    share = learnt.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(learnt)
        scored = model.transform(assembler.transform(known)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = known.withColumn("score", F.lit(float(share)))
    after = _buyers(valid_events(raw).filter("member_id IS NOT NULL"), now, days)
    return scored.join(after, "member_id", "left").select(
        "member_id", F.round("score", 6).alias("score"), F.coalesce("bought", F.lit(False)).alias("bought"))


def member_purchase_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return member_purchase_forecast(Tables(spark, root).web_events)

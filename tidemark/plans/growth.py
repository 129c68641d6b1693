"""Weekly visitor growth from small stored summaries.

A week's visitors are kept as a theta sketch of bounded size.  Sketches can be
united, intersected and subtracted, so weeks are compared without their events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.web_events import valid_events
from tidemark.session import new_run_dir
from tidemark.sources.tables import Tables
from tidemark.sources.versioned import read_latest, write_version

# 2^16 hashes (half a megabyte) a week: 0.4% standard error of a week's visitors,
# and below 2% for comparisons with a history of twenty times as many.
SKETCH_BITS = 16


def week_summaries(raw: DataFrame) -> DataFrame:
    """week_start (a Monday) and the sketch of that week's distinct visitors."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    return (valid_events(raw).groupBy(week.alias("week_start"))
            .agg(F.theta_sketch_agg("anon_id", SKETCH_BITS).alias("visitors")))


def merged_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of both, united where they share a week.  Events that are in
    both count once, so a repeated delivery changes nothing."""
    return (stored.unionByName(new).groupBy("week_start")
            .agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors")))


def visitor_growth(summaries: DataFrame) -> DataFrame:
    """Per week, estimates of its visitors, of those never seen before, kept from
    the week just before or back after a pause, and of those lost since then.

    The window without a partition holds one row per week, not per visitor.
    """
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    last = summaries.select(F.date_add("week_start", 7).alias("week_start"), F.col("visitors").alias("last"))
    weeks = (summaries.withColumn("seen", F.theta_union_agg("visitors", SKETCH_BITS).over(earlier))
             .join(last, "week_start", "left"))
    size = F.theta_sketch_estimate
    some = F.col("last").isNotNull()
    not_last = F.when(some, F.theta_difference("visitors", "last")).otherwise(F.col("visitors"))
    count = lambda value: value.cast("double")
    return weeks.select(
        "week_start", count(size("visitors")).alias("est_visitors"),
        count(size(F.theta_difference("visitors", "seen"))).alias("est_new"),
        count(F.when(some, size(F.theta_intersection("visitors", "last"))).otherwise(0)).alias("est_kept"),
        count(size(F.theta_intersection(not_last, F.col("seen")))).alias("est_back"),
        count(F.when(some, size(F.theta_difference("last", "visitors"))).otherwise(0)).alias("est_lost"))


def add_to_summaries(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Adds the weeks of ``raw`` to the summaries stored at ``path``, if any, and
    returns what is stored then."""
    summaries = week_summaries(raw)
    try:
        summaries = merged_summaries(read_latest(spark, path), summaries)
    except FileNotFoundError:       # the first delivery
        pass
    write_version(summaries, path)
    return read_latest(spark, path)


def visitor_growth_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(new_run_dir(spark, "visitor_growth_weekly"), "weeks")
    return visitor_growth(add_to_summaries(spark, Tables(spark, root).web_events, path))

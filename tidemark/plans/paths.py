"""Sequences of steps that visitors go through, of any length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import carry_forward, previous_row, running_total, with_time_bucket
from tidemark.plans.web_events import valid_events
from tidemark.sources.tables import Tables

BUYING_PATH = ("search", "view", "add_to_cart", "purchase")
LONGEST_DAYS = 7
_VISITOR = ["anon_id"]


def completed_paths(events: DataFrame, path: Sequence[str], longest_days: int) -> DataFrame:
    """Every event that starts the whole ``path``, with the time, id and ids of
    its steps; each step is the next later event of its type.

    Works backwards: the last step completes itself, and each earlier step takes
    over what the next event of the following type completes.
    """
    day = -F.unix_date(F.to_date("event_time"))
    latest_first = [F.col("event_time").desc(), F.col("event_id").desc()]
    kind, itself = F.col("event_type"), F.array("event_id")
    end = F.struct(F.col("event_time").alias("time"), F.col("event_id").alias("id"))
    rows = (events.filter(kind.isin(*path) & F.col("anon_id").isNotNull())
            .select("anon_id", "event_time", "event_id", "event_type", day.alias("_bucket"))
            .withColumn("_done", F.when(kind == path[-1], F.struct(end.alias("end"), itself.alias("ids")))))
    for k in range(len(path) - 2, -1, -1):
        needed = kind.isin(*path[:k + 1]) | F.col("_done").isNotNull()
        rows = carry_forward(rows.filter(needed), _VISITOR, latest_first, F.col("_done"), "_next", inclusive=False)
        longer = F.struct(F.col("_next.end").alias("end"), F.concat(itself, "_next.ids").alias("ids"))
        rows = rows.withColumn("_done", F.when((kind == path[k]) & F.col("_next").isNotNull(), longer)).drop("_next")
    in_time = F.col("_done.end.time") <= F.col("event_time") + F.expr(f"INTERVAL {int(longest_days)} DAYS")
    return (rows.filter(F.col("_done").isNotNull() & in_time)
            .select("anon_id", F.col("event_time").alias("start_time"), F.col("event_id").alias("start_id"),
                    F.col("_done.end.time").alias("end_time"), F.col("_done.end.id").alias("end_id"),
                    F.col("_done.ids").alias("event_ids")))


def _without_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of paths sorted by visitor and start, those that start after the last one kept."""
    visitor, busy = None, None
    for batch in batches:
        keep = []
        columns = ("anon_id", "start_time", "start_id", "end_time", "end_id")
        for who, start, start_id, end, end_id in zip(*(batch.column(c).to_pylist() for c in columns)):
            keep.append(who != visitor or (start, start_id) > busy)
            if keep[-1]:
                visitor, busy = who, (end, end_id)
        yield batch.filter(pa.array(keep, pa.bool_()))


def event_path_matches(raw: DataFrame, path: Sequence[str] = BUYING_PATH,
                       longest_days: int = LONGEST_DAYS) -> DataFrame:
    """Each time a visitor went through the event types of ``path`` in order,
    whatever lay between, within ``longest_days`` from first to last step.

    Matches are taken from the earliest start on and do not overlap; ties in
    time go by event id.  Paths that end before the next one starts cannot
    affect it, so a visitor's history is cut there and a very busy visitor is
    spread over many tasks, each of which remembers only its last match.
    """
    if not path:
        raise ValueError("a path needs at least one event type")
    order = ["start_time", "start_id"]
    starts = with_time_bucket(completed_paths(valid_events(raw), path, longest_days), "start_time", "day")
    starts = previous_row(starts, _VISITOR, order, ["end_time", "end_id"])
    here, before = F.struct("start_time", "start_id"), F.struct("prev_end_time", "prev_end_id")
    apart = F.when(F.col("prev_end_time").isNull() | (before < here), here)
    stretches = carry_forward(starts, _VISITOR, order, apart, "stretch").drop("prev_end_time", "prev_end_id")
    matches = (stretches.repartition("anon_id", "stretch").sortWithinPartitions("anon_id", *order)
               .mapInArrow(_without_overlaps, stretches.schema))
    numbered = running_total(matches, _VISITOR, order, F.lit(1), "match_no")
    return numbered.select("anon_id", F.col("match_no").cast("int").alias("match_no"), "start_time", "end_time", "event_ids")


def event_path_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits from a search to a purchase."""
    return event_path_matches(Tables(spark, root).web_events)

"""Reports per visitor from the live event stream, with state kept by Spark.

What can still change about a visitor lives in the streaming query's keyed
state.  Each call for a key's state takes milliseconds, so a key stands for a
small group of visitors.  A micro-batch touches only the groups that it has
events of, and timers hand on what is final and forget it, so the work does not
grow with the stream's age.  State and progress are in the query's checkpoint and final rows
go to a file sink that takes each of them once: a stop, a restart or a lost
executor changes nothing.

The clock is ``received_time``.  An event is valid up to seven days after it
happened, so rows that no event of the last week can reach are final.  Events
may come up to `DISORDER` later than others that were received after them.  The
first copy of an event decides; if that was not valid, copies of the week after
it are recognised.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tidemark.functions.text import lower_trim
from tidemark.functions.timefns import micros_between
from tidemark.plans.sessions import SESSION_GAP_MINUTES, SESSIONS_SQL
from tidemark.plans.web_events import MAX_EARLY_DAYS, VALID_EVENTS_SQL, reject_reason
from tidemark.session import new_run_dir
from tidemark.sources.tables import schema_of
from tidemark.streaming.common import read_stream

DISORDER = "1 day"
CART_DAYS = 7
GROUPS = 16_384     # of visitors; fixed once a stream has started
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAY = 86_400_000_000
_HOUR = _DAY // 24
_GAP = SESSION_GAP_MINUTES * 60_000_000
_VALID_FOR = MAX_EARLY_DAYS * _DAY
_EPOCH = "1970-01-01 00:00:00"


class VisitorKeeper(StatefulProcessor):
    """Keeps the unfinished result rows of a group of visitors up to date.

    Subclasses say what a row looks like (its second field is the time of its
    last event), how long after that time it can change, and how new events
    change a visitor's rows.  Times are microseconds.
    """

    fields: ClassVar[str]
    changes_for: ClassVar[int]
    waits_for: ClassVar[int] = 0        # how long an event may matter to later ones

    def __init__(self) -> None:
        self.schema = StructType.fromDDL(
            f"visitors ARRAY<STRUCT<anon_id: STRING, results: ARRAY<STRUCT<{self.fields}>>, "
            "waiting: ARRAY<STRUCT<at: BIGINT, event_id: BIGINT>>, "
            "seen: ARRAY<STRUCT<event_id: BIGINT, until: BIGINT>>>>, timer BIGINT")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("visitors", self.schema)

    def close(self) -> None:
        """Nothing is held beyond the state."""

    def changed(self, results: list[tuple], waiting: list[tuple], events: list[Row]) -> tuple[list[tuple], list[tuple]]:
        """Both lists of a visitor after some new valid events."""
        raise NotImplementedError

    def _load(self) -> tuple[dict[str, list[list[tuple]]], int]:
        """Results, waiting and seen events of each visitor, and the timer."""
        visitors, timer = self.state.get() or ([], 0)
        return {anon_id: [[*map(tuple, part)] for part in parts] for anon_id, *parts in visitors}, timer

    def _store(self, visitors: dict[str, list[list[tuple]]], timer: int, now: int) -> None:
        """Saves what can still matter and sees to it that a timer is set."""
        kept, ends = [], []
        for anon_id, (results, waiting, seen) in visitors.items():
            waiting = [w for w in waiting if w[0] + self.waits_for >= now]
            seen = [s for s in seen if s[1] >= now]
            ends += ([r[1] + self.changes_for for r in results] or [w[0] + self.waits_for for w in waiting]
                     or [until for _, until in seen])
            if results or waiting or seen:
                kept.append((anon_id, results, waiting, seen))
        if not kept:
            self.state.clear()
            return
        # On the full hour, so that a group's visitors are finished together.
        due = (max(min(ends), now) // _HOUR + 1) * _HOUR // 1000
        if not timer or due < timer:
            if timer:
                self.handle.deleteTimer(timer)
            timer = due
            self.handle.registerTimer(timer)
        self.state.update((kept, timer))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        visitors, timer = self._load()
        arrived = defaultdict(list)
        for row in sorted(rows, key=lambda r: r.received_at):
            arrived[row.anon_id].append(row)
        for anon_id, events in arrived.items():
            results, waiting, known = visitors.get(anon_id, ([], [], []))
            seen, new = dict(known), []
            for row in events:
                if row.event_id in seen:
                    continue
                # Later copies of a valid event are not valid themselves after that.
                seen[row.event_id] = max(row.at or 0, row.received_at) + _VALID_FOR
                if row.valid:
                    new.append(row)
            if new:
                results, waiting = self.changed(results, waiting, new)
            visitors[anon_id] = [results, waiting, [*seen.items()]]
        self._store(visitors, timer, timerValues.getCurrentWatermarkInMs() * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        visitors, _ = self._load()
        final = []
        for anon_id, parts in visitors.items():
            final += [(anon_id, *r) for r in parts[0] if r[1] + self.changes_for < now]
            parts[0] = [r for r in parts[0] if r[1] + self.changes_for >= now]
        self._store(visitors, 0, now)
        names = ["anon_id", *(f.split(":")[0].strip() for f in self.fields.split(", "))]
        for result in final:
            yield Row(**dict(zip(names, result, strict=True)))


class SessionKeeper(VisitorKeeper):
    """Sessions: events without a longer pause than the session gap between them."""

    fields = "session_start: BIGINT, session_end: BIGINT, n_events: BIGINT, pages: ARRAY<BIGINT>, member_id: BIGINT"
    changes_for = _GAP + _VALID_FOR

    def changed(self, results, waiting, events):
        parts = [(e.at, e.at, 1, [] if e.page is None else [e.page], e.member_id) for e in events]
        merged: list[list] = []
        for start, end, n, pages, member in sorted(results + parts, key=lambda p: p[:2]):
            if merged and start - merged[-1][1] <= _GAP:
                last = merged[-1]
                last[1], last[2] = max(last[1], end), last[2] + n
                last[3].update(pages)
                last[4] = min((m for m in (last[4], member) if m is not None), default=None)
            else:
                merged.append([start, end, n, {*pages}, member])
        return [(start, end, n, [*pages], member) for start, end, n, pages, member in merged], waiting


class CartKeeper(VisitorKeeper):
    """Purchases with the carts of the days before them."""

    fields = "event_id: BIGINT, event_time: BIGINT, n_carts: BIGINT, cart_event_id: BIGINT, cart_time: BIGINT"
    changes_for = _VALID_FOR
    waits_for = CART_DAYS * _DAY + _VALID_FOR

    def changed(self, results, waiting, events):
        carts = sorted(waiting + [(e.at, e.event_id) for e in events if e.event_type == "add_to_cart"])
        bought = [r[:2] for r in results] + [(e.event_id, e.at) for e in events if e.event_type == "purchase"]
        times, found = [at for at, _ in carts], []
        for event_id, at in bought:
            first, last = bisect_left(times, at - CART_DAYS * _DAY), bisect_right(times, at)
            cart_time, cart = carts[last - 1] if last > first else (None, None)
            found.append((event_id, at, last - first, cart, cart_time))
        return found, carts


class VisitorStream:
    """One streaming query over the raw events that keeps a report per visitor.

    ``event_types`` limits the events that matter; None: all known types.
    """

    def __init__(self, spark: SparkSession, source: str, out_dir: str, keeper: VisitorKeeper,
                 event_types: tuple[str, ...] | None = None, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.keeper = spark, source, keeper
        self.event_types, self.max_files = event_types, max_files_per_trigger
        self.final, self.checkpoint = os.path.join(out_dir, "final"), os.path.join(out_dir, "_checkpoint")
        self.schema = StructType.fromDDL("anon_id STRING, " + keeper.fields.replace(":", ""))

    def _start(self, trigger: dict):
        raw = read_stream(self.spark, self.source, schema_of("web_events"), self.max_files)
        kind = lower_trim(F.col("event_type"))
        if self.event_types:
            raw = raw.filter(kind.isin(*self.event_types))
        epoch = F.lit(_EPOCH).cast("timestamp_ntz")
        at, received_at = (micros_between(epoch, F.col(c)) for c in ("event_time", "received_time"))
        valid = reject_reason(F.col("event_time"), F.col("received_time"), F.col("event_type")).isNull()
        events = raw.select(
            F.pmod(F.xxhash64("anon_id"), F.lit(GROUPS)).alias("visitor_group"),
            "anon_id", "event_id", at.alias("at"), received_at.alias("received_at"), kind.alias("event_type"),
            valid.alias("valid"),
            F.when(F.col("page").isNotNull(), F.xxhash64("page")).alias("page"), "member_id",
            F.timestamp_micros(received_at).alias("clock")).withWatermark("clock", DISORDER)
        kept = events.groupBy("visitor_group").transformWithState(self.keeper, self.schema, "Append", "EventTime")
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)       # a query keeps the store that it starts with
        try:
            return (kept.writeStream.format("parquet").outputMode("append").option("path", self.final)
                    .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def run(self) -> None:
        """Process all files available now (resuming from the checkpoint)."""
        self._start({"availableNow": True}).awaitTermination()

    def start(self, interval: str = "1 minute"):
        """Keep processing new files; returns the running query."""
        return self._start({"processingTime": interval})

    def final_rows(self) -> DataFrame:
        """The table of rows that no valid event can change any more."""
        return self.spark.read.schema(self.schema).parquet(self.final)

    def rows(self) -> DataFrame:
        """All current rows: the final ones and those in the query's state."""
        state = self.spark.read.format("statestore").option("stateVarName", "visitors").load(self.checkpoint)
        unfinished = (state.select(F.explode("value.visitors").alias("v"))
                      .select("v.anon_id", F.explode("v.results").alias("r")))
        return self.final_rows().unionByName(unfinished.select("anon_id", "r.*"))


def _time(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit(_EPOCH).cast("timestamp_ntz")).alias(micros)


def sessions_of(rows: DataFrame) -> DataFrame:
    """Rows of a `SessionKeeper` as the session table has them."""
    return rows.select("anon_id", _time("session_start"), _time("session_end"), "n_events",
                       F.size("pages").cast("bigint").alias("n_pages"), "member_id")


def carts_of(rows: DataFrame) -> DataFrame:
    """Rows of a `CartKeeper` with times."""
    return rows.select("event_id", "anon_id", _time("event_time"), "n_carts", "cart_event_id", _time("cart_time"))


def stream_purchase_carts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the number of carts of the week before and the latest."""
    job = VisitorStream(spark, f"{root}/web_events.parquet", new_run_dir(spark, "stream_purchase_carts"),
                        CartKeeper(), ("add_to_cart", "purchase"))
    job.run()
    return carts_of(job.rows())


STREAM_PURCHASE_CARTS_SQL = "WITH " + VALID_EVENTS_SQL + f"""
SELECT p.event_id, p.anon_id, p.event_time, count(c.event_id) AS n_carts,
       arg_max(c.event_id, (c.event_time, c.event_id)) AS cart_event_id, max(c.event_time) AS cart_time
FROM valid p LEFT JOIN valid c ON c.event_type = 'add_to_cart' AND c.anon_id = p.anon_id
  AND c.event_time BETWEEN p.event_time - INTERVAL {CART_DAYS} DAY AND p.event_time
WHERE p.event_type = 'purchase' GROUP BY ALL"""


def stream_visitor_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Visitor sessions from the event stream, those still open included."""
    job = VisitorStream(spark, f"{root}/web_events.parquet", new_run_dir(spark, "stream_visitor_sessions"), SessionKeeper())
    job.run()
    return sessions_of(job.rows())


STREAM_VISITOR_SESSIONS_SQL = "WITH " + VALID_EVENTS_SQL + SESSIONS_SQL + """
SELECT anon_id, session_start, session_end, n_events, n_pages, member_id FROM sessions"""

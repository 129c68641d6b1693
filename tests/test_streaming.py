"""Streaming jobs: results after a stop and restart equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import members as m
from tidemark.plans import web_events as w
from tidemark.sources.access_log import PARSED_REQUESTS_SQL
from tidemark.sources.tables import schema_of
from tidemark.streaming.access_log import AccessStatusStream
from tidemark.streaming.events import EventDedupStream
from tidemark.streaming.members import MemberChangeStream
from tidemark.streaming.web_events import (HOURLY_EVENT_COUNTS_STREAM_SQL_TAIL,
                                           MEMBER_TOTALS_SQL_TAIL, WebEventStream)
from tests.compare import assert_same, duckdb_rows, normalise


def duckdb_count(sql: str, root: str) -> int:
    return duckdb_rows(sql, root)[1][0][0]

N_FILES = 4


def split_in_order(table_path: str, out_dir: str, sort_by: str | None = None,
                   n_files: int = N_FILES) -> list[str]:
    """Cut a landed table into files, keeping the row order (or sorting by
    ``sort_by``), with rising modification times (the order a file stream
    reads them in)."""
    os.makedirs(out_dir, exist_ok=True)
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by(sort_by)
    step = -(-t.num_rows // n_files)
    files = []
    for i in range(n_files):
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(f)
    return files


def staged(files: list[str], src: str, upto: int) -> None:
    os.makedirs(src, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(src, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)


@pytest.fixture(scope="module")
def web_stream(spark, sf001, tmp_path_factory):
    """All three web-event outputs, streamed with one restart half-way."""
    base = tmp_path_factory.mktemp("web")
    files = split_in_order(f"{sf001}/web_events.parquet", str(base / "all"))
    src = str(base / "src")
    job = WebEventStream(spark, src, str(base / "out"),
                         ("clean", "hourly", "member_totals"),
                         max_files_per_trigger=1)
    staged(files, src, 2)
    job.run()
    staged(files, src, N_FILES)
    job = WebEventStream(spark, src, str(base / "out"),
                         ("clean", "hourly", "member_totals"),
                         max_files_per_trigger=1)
    job.run()
    return job


def test_stream_ingest_equals_batch(web_stream, sf001):
    assert_same(web_stream.clean_table(), w.INGEST_WEB_EVENTS_SQL, sf001)


def test_stream_hourly_counts(web_stream, sf001):
    assert_same(web_stream.hourly_counts(include_open=True),
                "WITH " + w.VALID_EVENTS_SQL + HOURLY_EVENT_COUNTS_STREAM_SQL_TAIL, sf001)


def test_stream_member_totals(web_stream, sf001):
    assert_same(web_stream.member_totals(),
                "WITH " + w.VALID_EVENTS_SQL + MEMBER_TOTALS_SQL_TAIL, sf001)


def test_stream_access_status_minutes(spark, sf001, tmp_path):
    files = split_in_order(f"{sf001}/access_log.parquet", str(tmp_path))
    src = str(tmp_path / "src")
    staged(files, src, 3)
    AccessStatusStream(spark, src, str(tmp_path / "out"), 1).run()
    staged(files, src, N_FILES)
    job = AccessStatusStream(spark, src, str(tmp_path / "out"), 1)
    job.run()
    n_lines = pq.read_table(f"{sf001}/access_log.parquet").num_rows
    n_parsed = duckdb_count("WITH " + PARSED_REQUESTS_SQL + " SELECT count(*) FROM parsed", sf001)
    assert job.quarantine().count() == n_lines - n_parsed
    assert_same(job.counts(), "WITH " + PARSED_REQUESTS_SQL + """
        SELECT date_trunc('minute', request_time) AS minute_start,
               CASE WHEN status // 100 IN (2, 3, 4, 5) THEN CAST(status // 100 AS VARCHAR) || 'xx'
                    ELSE 'other' END AS status_class,
               count(*) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes,
               max(response_seconds) AS max_response_seconds
        FROM parsed GROUP BY 1, 2""", sf001)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stream_dedup_events(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    files = split_in_order(f"{root}/events.parquet", str(tmp_path))
    src = str(tmp_path / "src")
    staged(files, src, 1)
    EventDedupStream(spark, src, str(tmp_path / "out"), 1).run()
    staged(files, src, N_FILES)
    job = EventDedupStream(spark, src, str(tmp_path / "out"), 1)
    job.run()
    rows = pq.read_table(f"{root}/events.parquet").to_pylist()
    seen, totals = set(), {}
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        t = totals.setdefault(r["user_id"], {"n": 0, "types": {}, "v": None, "ts": None})
        t["n"] += 1
        k = r["event_type"] if r["event_type"] is not None else "null"
        t["types"][k] = t["types"].get(k, 0) + 1
        if r["value"] is not None:
            t["v"] = (t["v"] or 0.0) + r["value"]
        if r["ts"] is not None and (t["ts"] is None or r["ts"] > t["ts"]):
            t["ts"] = r["ts"]
    want = normalise([(u, t["n"], t["types"], t["v"], t["ts"]) for u, t in totals.items()])
    got = normalise([tuple(r) for r in job.totals().collect()])
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stream_member_upserts_equal_batch(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    files = split_in_order(f"{root}/member_updates.parquet", str(tmp_path))
    src = str(tmp_path / "src")
    staged(files, src, 2)
    MemberChangeStream(spark, f"{root}/members.parquet", src, str(tmp_path / "out"), 1).run()
    staged(files, src, N_FILES)
    job = MemberChangeStream(spark, f"{root}/members.parquet", src, str(tmp_path / "out"), 1)
    job.run()
    assert_same(job.member_table(), m.APPLY_MEMBER_CHANGES_SQL, root)


def test_always_on_query_processes_new_files(spark, sf001, tmp_path):
    files = split_in_order(f"{sf001}/access_log.parquet", str(tmp_path))
    src = str(tmp_path / "src")
    staged(files, src, N_FILES)
    job = AccessStatusStream(spark, src, str(tmp_path / "out"))
    queries = job.start("1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    from tidemark.streaming.access_log import STREAM_ACCESS_STATUS_MINUTES_SQL
    assert_same(job.counts(), STREAM_ACCESS_STATUS_MINUTES_SQL, sf001)


def test_out_of_order_copies_within_one_batch(spark, odd, tmp_path):
    # The odd table is not in arrival order; within one micro-batch the
    # earliest-received copy still wins.
    files = split_in_order(f"{odd}/web_events.parquet", str(tmp_path / "all"), n_files=1)
    src = str(tmp_path / "src")
    staged(files, src, 1)
    job = WebEventStream(spark, src, str(tmp_path / "out"), ("clean",))
    job.run()
    assert_same(job.clean_table(), w.INGEST_WEB_EVENTS_SQL, odd)


def test_stream_ingest_any_file_order(spark, odd, tmp_path):
    # The odd table is shuffled: earlier-received copies land in later files.
    files = split_in_order(f"{odd}/web_events.parquet", str(tmp_path / "all"))
    src = str(tmp_path / "src")
    staged(files, src, 2)
    WebEventStream(spark, src, str(tmp_path / "out"), ("clean",), 1).run()
    staged(files, src, N_FILES)
    job = WebEventStream(spark, src, str(tmp_path / "out"), ("clean",), 1)
    job.run()
    assert_same(job.clean_table(), w.INGEST_WEB_EVENTS_SQL, odd)
    quarantine = job.quarantine_table().select("event_id")
    assert quarantine.count() == spark.read.parquet(f"{odd}/web_events.parquet") \
        .select("event_id").distinct().count() - job.clean_table().count()
    assert quarantine.distinct().count() == quarantine.count()


def test_stream_outputs_on_odd_rows(spark, odd, tmp_path):
    # Files arrive in receive order, as the event feed lands.
    files = split_in_order(f"{odd}/web_events.parquet", str(tmp_path / "all"),
                           sort_by="received_time")
    src = str(tmp_path / "src")
    outputs = ("clean", "hourly", "member_totals")
    staged(files, src, 3)
    WebEventStream(spark, src, str(tmp_path / "out"), outputs, 1).run()
    staged(files, src, N_FILES)
    job = WebEventStream(spark, src, str(tmp_path / "out"), outputs, 1)
    job.run()
    from tidemark.streaming.web_events import (STREAM_HOURLY_EVENT_COUNTS_SQL,
                                               STREAM_MEMBER_TOTALS_SQL)
    assert_same(job.clean_table(), w.INGEST_WEB_EVENTS_SQL, odd)
    assert_same(job.hourly_counts(include_open=True), STREAM_HOURLY_EVENT_COUNTS_SQL, odd)
    assert_same(job.member_totals(), STREAM_MEMBER_TOTALS_SQL, odd)


def test_closed_hours_are_emitted_once_and_stay(spark, tmp_path):
    """A month in two runs: each run emits all hours that closed, none is lost."""
    def rows(days, first_id):    # made-up events, one an hour
        return [(first_id + 24 * d + h, dt.datetime(2026, 3, d, h, 5), dt.datetime(2026, 3, d, h, 6), f"c-{h}", "view")
                for d in days for h in range(24)]
    schema = schema_of("web_events")
    def land(name, days, first_id):
        made = spark.createDataFrame(rows(days, first_id), "event_id BIGINT, event_time TIMESTAMP_NTZ, "
                                     "received_time TIMESTAMP_NTZ, anon_id STRING, event_type STRING")
        made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schema)).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    land("a", range(1, 16), 0)
    out = str(tmp_path / "out")
    WebEventStream(spark, str(tmp_path / "src"), out, ("hourly",)).run()
    job = WebEventStream(spark, str(tmp_path / "src"), out, ("hourly",))
    assert job.hourly_counts().count() == 15 * 24 - 3
    assert job.hourly_counts(include_open=True).count() == 15 * 24
    land("b", range(16, 31), 10_000)
    job.run()
    hours = [r.window_start for r in job.hourly_counts().collect()]
    assert len(hours) == len(set(hours)) == 30 * 24 - 3


def test_event_redelivered_weeks_later_counts_once(spark, tmp_path):
    def land(received):     # one made-up event
        spark.createDataFrame([(7, dt.datetime(2026, 3, 1, 8), received, "c-1", "view")], "event_id BIGINT, "
                              "event_time TIMESTAMP_NTZ, received_time TIMESTAMP_NTZ, anon_id STRING, event_type STRING"
                              ).select(*(F.col(f.name) if f.name in ("event_id", "event_time", "received_time", "anon_id", "event_type")
                                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("web_events"))
                                       ).write.mode("append").parquet(str(tmp_path / "src"))
        job = WebEventStream(spark, str(tmp_path / "src"), str(tmp_path / "out"), ("clean",))
        job.run()
        return job.clean_table().count() + job.quarantine_table().count()
    assert land(dt.datetime(2026, 3, 1, 9)) == 1
    assert land(dt.datetime(2026, 3, 21, 9)) == 1


def test_first_file_wins_within_one_batch(spark, tmp_path):
    """A small older file and a large newer one arrive in the same micro-batch."""
    schema = schema_of("events")
    src = tmp_path / "src"
    for user, n in ((1, 1), (2, 50_000)):
        made = spark.range(n).select(F.col("id").alias("event_id"), F.lit(user).cast("bigint").alias("user_id"),
                                     F.lit("view").alias("event_type"))
        made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schema)).coalesce(1).write.mode("append").parquet(str(src))
        time.sleep(1.1)
    job = EventDedupStream(spark, str(src), str(tmp_path / "out"))
    job.run()
    assert {r.user_id: r.n_events for r in job.totals().collect()} == {1: 1, 2: 49_999}

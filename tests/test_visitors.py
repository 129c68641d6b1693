"""Sessions and carts per visitor from the live stream, in keyed state."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.compare import assert_same
from tests.test_streaming import N_FILES, split_in_order, staged
from tidemark.sources.tables import schema_of
from tidemark.streaming import visitors as v

CASES = [("sf0001", v.SessionKeeper, None, v.sessions_of, v.STREAM_VISITOR_SESSIONS_SQL),
         ("odd", v.CartKeeper, ("add_to_cart", "purchase"), v.carts_of, v.STREAM_PURCHASE_CARTS_SQL)]


@pytest.mark.parametrize("scale,keeper,types,table,sql", CASES, ids=["sessions", "carts"])
def test_stopped_and_restarted_stream_equals_batch(spark, request, tmp_path, scale, keeper, types, table, sql):
    root = request.getfixturevalue(scale)
    files = split_in_order(f"{root}/web_events.parquet", str(tmp_path / "all"), sort_by="received_time")
    src = str(tmp_path / "src")
    for upto in (2, N_FILES):
        staged(files, src, upto)
        job = v.VisitorStream(spark, src, str(tmp_path / "out"), keeper(), types, 1)
        job.run()
    assert_same(table(job.rows()), sql, root)
    # What no event can change any more has left the state for the final table.
    final = job.final_rows()
    assert 0 < final.count() < job.rows().count() and final.distinct().count() == final.count()


START = dt.datetime(2026, 3, 10, 10, 0)


def land(spark, src, name: str, events: list[tuple], visitors: int = 1) -> None:
    """Writes made-up events (id, minute, minute received, type) as the next file."""
    minutes = dt.timedelta(minutes=1)
    rows = [{"event_id": i, "event_time": START + at * minutes, "received_time": START + received * minutes,
             "anon_id": f"c-{1 + i % visitors:012}", "event_type": kind, "page": f"/{i}"} for i, at, received, kind in events]
    src.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, spark.createDataFrame([], schema_of("web_events")).toArrow().schema), src / name)
    os.utime(src / name, (1_800_000_000 + len(list(src.iterdir())),) * 2)


def test_late_event_merges_sessions_and_copies_count_once(spark, tmp_path):
    src = tmp_path / "src"

    def sessions():
        job = v.VisitorStream(spark, str(src), str(tmp_path / "out"), v.SessionKeeper(), None, 1)
        job.run()
        return sorted(((r.session_start - START).seconds // 60, (r.session_end - START).seconds // 60, r.n_events, r.n_pages)
                      for r in v.sessions_of(job.rows()).collect())

    land(spark, src, "a", [(1, 0, 5, "view"), (2, 60, 61, "view")])
    assert sessions() == [(0, 0, 1, 1), (60, 60, 1, 1)]
    land(spark, src, "b", [(1, 0, 1, "view"), (3, 30, 90, " Click ")])     # a copy received earlier; 30 minutes from both
    land(spark, src, "c", [(4, 61, 91, "view"), (3, 30, 95, "click")])
    assert sessions() == [(0, 61, 4, 4)]


def test_cart_after_its_purchase_and_time_limits(spark, tmp_path):
    src, week = tmp_path / "src", 7 * 24 * 60
    land(spark, src, "a", [(1, week, week, "purchase"), (2, week, week + 1, "add_to_cart")])
    land(spark, src, "b", [(3, 0, week + 2, "add_to_cart"), (4, -1, week - 2, "add_to_cart"), (5, week + 1, week + 2, "add_to_cart")])
    for _ in range(2):      # running again without new files changes nothing
        job = v.VisitorStream(spark, str(src), str(tmp_path / "out"), v.CartKeeper(), ("add_to_cart", "purchase"), 1)
        job.run()
        row, = v.carts_of(job.rows()).collect()
        # Event 3 came more than a week late, so it is not valid; event 4 lies beyond the week.
        assert (row.event_id, row.n_carts, row.cart_event_id, row.cart_time) == (1, 1, 2, START + dt.timedelta(minutes=week))


@pytest.mark.parametrize("keeper", [v.SessionKeeper, v.CartKeeper])
def test_visitors_share_state_and_finish_apart(spark, tmp_path, monkeypatch, keeper):
    monkeypatch.setattr(v, "GROUPS", 3, raising=False)
    src, day = tmp_path / "src", 24 * 60
    land(spark, src, "a", [(i, i, i, "purchase") for i in range(20)], visitors=20)
    land(spark, src, "b", [(i, 10 * day + i, 10 * day + i, "purchase") for i in range(20, 30)], visitors=20)
    job = v.VisitorStream(spark, str(src), str(tmp_path / "out"), keeper(), None, 1)
    job.run()
    state = spark.read.format("statestore").option("stateVarName", "visitors").load(job.checkpoint)
    assert 0 < state.count() <= 3
    assert job.final_rows().count() == 20 and job.rows().select("anon_id").distinct().count() == 20 and job.rows().count() == 30


def test_session_with_very_many_pages_takes_linear_time():
    events = [Row(at=k, page=k, member_id=None if k % 2 else k + 5) for k in range(100_000)]
    began = time.process_time()
    (session,), _ = v.SessionKeeper().changed([(-5, -1, 2, [7, -7], None)], [], events)
    assert session[:3] == (-5, 99_999, 100_002) and sorted(session[3]) == [-7, *range(100_000)] and session[4] == 5
    assert time.process_time() - began < 20

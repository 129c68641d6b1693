"""Sessions and ordered per-member reports against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.sequence import assign_sessions, with_time_bucket


def test_sessions_across_buckets_and_ties(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 50)
    m = dt.timedelta(minutes=1)
    rows = [("a", t0), ("a", t0 + 30 * m), ("a", t0 + 30 * m),   # exactly 30 min continues
            ("a", t0 + 61 * m), ("a", t0 + 200 * m),               # 31 min gap splits
            ("b", t0), ("b", t0 + 29 * m)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP_NTZ")
    out = assign_sessions(with_time_bucket(df, "t", "hour"), ["k"], "t", 30)
    got = sorted((r.k, r.t, r.session_start) for r in out.collect())
    want = sorted([("a", t0, t0), ("a", t0 + 30 * m, t0), ("a", t0 + 30 * m, t0),
                   ("a", t0 + 61 * m, t0 + 61 * m), ("a", t0 + 200 * m, t0 + 200 * m),
                   ("b", t0, t0), ("b", t0 + 29 * m, t0)])
    assert got == want

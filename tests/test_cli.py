"""The command-line runner writes a job's result as a table version."""

from __future__ import annotations

from tidemark.__main__ import find_job, main
from tidemark.sources.versioned import read_latest


def test_cli_writes_job_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/region_year"
    main(["orders_by_region_year", sf0001, out])
    rows = read_latest(spark, out).collect()
    assert len(rows) == 35 and sum(r.n_orders for r in rows) == 493


def test_find_job_covers_streaming_jobs():
    assert find_job("stream_member_totals").__name__ == "stream_member_totals_job"

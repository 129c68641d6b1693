"""Access-log parsing and reports against DuckDB."""

from __future__ import annotations

import math

import pytest

from tidemark.plans import access_log as a
from tidemark.sources.access_log import parse_lines, unparsed_lines
from tests.compare import assert_same, duckdb_rows

CASES = [
    (a.parse_access_log_job, a.PARSE_ACCESS_LOG_SQL),
    (a.top_request_paths_job, a.TOP_REQUEST_PATHS_SQL),
    (a.top_client_ips_job, a.TOP_CLIENT_IPS_SQL),
    (a.browser_share_job, a.BROWSER_SHARE_SQL),
    (a.heavy_client_ips_job, a.HEAVY_CLIENT_IPS_SQL),
    (a.sliding_error_rate_job, a.SLIDING_ERROR_RATE_SQL),
    (a.bot_traffic_daily_job, a.BOT_TRAFFIC_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), sql, root)


def test_line_layout(spark):
    # Made-up log lines: one good, the rest broken in different ways.
    good = ('10.0.0.1 - - [01/Mar/2026:00:10:11 +0000] "GET /p/1?x=2 HTTP/1.1" 200 - '
            '"-" "curl/8.0" rt=0.072')
    rows = [(1, "s", good),
            (2, "s", good[:40]),
            (3, "s", ""),
            (4, "s", good.replace('"GET', '"get')),
            (5, "s", good + "\n"),
            (6, "s", good.replace("rt=0.072", "rt=7")),
            (7, "s", good.replace(" 200 ", " 200 extra ")),
            (8, "s", None),
            (9, "s", good.replace("curl/8.0", "a\u0001b"))]
    df = spark.createDataFrame(rows, "line_no BIGINT, server STRING, line STRING")
    parsed = parse_lines(df).collect()
    parsed = {r.line_no: r for r in parsed}
    assert sorted(parsed) == [1, 9] and parsed[9].user_agent == "a\u0001b"
    r = parsed[1]
    assert (r.path, r.bytes, r.referrer, r.user_agent, r.status) == ("/p/1?x=2", None, None,
                                                                   "curl/8.0", 200)
    assert sorted(x.line_no for x in unparsed_lines(df).collect()) == [2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_percentiles_within_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {(r.request_date, r.family): r for r in a.response_time_percentiles_job(spark, root)
           .collect()}
    _, rows = duckdb_rows("WITH " + a.PARSED_REQUESTS_SQL + r"""
        SELECT CAST(request_time AS DATE), regexp_extract(path, '^[^/]*/([^/?]*)', 1),
               list_sort(list(response_seconds)) FROM parsed GROUP BY 1, 2""", root)
    assert len(rows) == len(got)
    for d, fam, vals in rows:
        r = got[(d, fam)]
        n = len(vals)
        assert r.n_requests == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in vals[lo - 1:hi], (d, fam, q, v)


def test_parse_runs_after_the_spread(spark):
    # A single-partition input is spread before parsing, and no filter on
    # parsed values may be pushed back below that shuffle.
    line = ('10.0.0.1 - - [01/Mar/2026:00:10:11 +0000] "GET / HTTP/1.1" 200 5 "-" "x" rt=0.1')
    df = spark.createDataFrame([(i, "s", line) for i in range(100)],
                               "line_no BIGINT, server STRING, line STRING").coalesce(1)
    plan = parse_lines(df)._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("RoundRobinPartitioning", 1)[1]
    assert "Filter" not in below_exchange
    # Filters read the matched fields instead of matching lines again.
    assert not [x for x in plan.splitlines() if "Filter" in x and "regexp" in x.lower()]
    assert plan.count("regexp_replace(") == 1
    assert parse_lines(df).count() == 100

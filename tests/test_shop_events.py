"""Web-event cleaning and reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from tidemark.plans import shop_events as s
from tidemark.plans import web_events as w
from tests.compare import assert_same, duckdb_rows

CASES = [
    (w.web_event_rejects_job, w.WEB_EVENT_REJECTS_SQL),
    (s.category_revenue_daily_job, s.CATEGORY_REVENUE_DAILY_SQL),
    (s.refund_rate_by_category_job, s.REFUND_RATE_BY_CATEGORY_SQL),
    (s.revenue_by_country_daily_job, s.REVENUE_BY_COUNTRY_DAILY_SQL),
    (s.events_unknown_members_job, s.EVENTS_UNKNOWN_MEMBERS_SQL),
    (s.products_never_viewed_job, s.PRODUCTS_NEVER_VIEWED_SQL),
    (s.top_products_per_category_job, s.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (s.web_event_props_job, s.WEB_EVENT_PROPS_SQL),
    (s.ab_test_conversion_job, s.AB_TEST_CONVERSION_SQL),
    (s.tag_counts_job, s.TAG_COUNTS_SQL),
    (s.search_term_counts_job, s.SEARCH_TERM_COUNTS_SQL),
    (s.daily_active_members_job, s.DAILY_ACTIVE_MEMBERS_SQL),
    (s.hourly_event_counts_job, s.HOURLY_EVENT_COUNTS_SQL),
    (s.funnel_daily_job, s.FUNNEL_DAILY_SQL),
    (s.weekly_retention_cohorts_job, s.WEEKLY_RETENTION_COHORTS_SQL),
    (s.event_quality_report_job, s.EVENT_QUALITY_REPORT_SQL),
    (s.product_conversion_rates_job, s.PRODUCT_CONVERSION_RATES_SQL),
    (s.refund_lag_by_category_job, s.REFUND_LAG_BY_CATEGORY_SQL),
    (s.zero_result_searches_job, s.ZERO_RESULT_SEARCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ingest_writes_clean_table_and_is_repeatable(spark, request, scale, scratch_dir):
    root = request.getfixturevalue(scale)
    raw = f"{root}/web_events.parquet"
    first = w.ingest_web_events(spark, raw, scratch_dir)
    clean = w.read_clean(spark, first["clean"])
    assert_same(clean, w.INGEST_WEB_EVENTS_SQL, root)
    from tidemark.sources.versioned import read_latest
    rejects = read_latest(spark, first["quarantine"])
    # Every distinct event lands in exactly one of the two outputs.
    ids = clean.select("event_id").unionByName(rejects.select("event_id"))
    n_distinct = spark.read.parquet(raw).select("event_id").distinct().count()
    assert ids.count() == n_distinct == ids.distinct().count()
    before = sorted(map(tuple, clean.collect()))
    w.ingest_web_events(spark, raw, scratch_dir)
    assert sorted(map(tuple, w.read_clean(spark, first["clean"]).collect())) == before
    # The clean table is partitioned by event date.
    assert any("event_date=" in f for f in clean.inputFiles())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_visitors_within_bound(spark, request, scale):
    odd = request.getfixturevalue(scale)
    est = s.approx_daily_visitors_job(spark, odd)
    _, exact = duckdb_rows("WITH " + w.VALID_EVENTS_SQL + """
        SELECT event_date, device, count(DISTINCT anon_id) FROM valid GROUP BY 1, 2""", odd)
    want = {(d, dev): n for d, dev, n in exact}
    got = {(r.event_date, r.device): r.est_visitors for r in est.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_props_types_are_strict(spark):
    # Made-up property strings covering each JSON type case.
    rows = [(1, "view", '{"pos": 3, "list": "home", "qty": "12"}'),
            (2, "view", '{"pos": "3", "qty": 2.0, "results": 1e2}'),
            (3, "view", '{"q": "cut off'),
            (4, "view", '[1, 2]'),
            (5, "view", None),
            (6, "view", '{"ab": {"exp": "e", "arm": 1}, "code": -4}')]
    df = spark.createDataFrame(rows, "event_id BIGINT, event_type STRING, props STRING")
    out = {r.event_id: r for r in s.flatten_props(df).collect()}
    assert out[1].pos == 3 and out[1].list == "home" and out[1].qty == 12
    assert out[2].pos is None and out[2].qty is None and out[2].results is None
    assert not out[3].props_ok and out[3].q is None
    assert not out[4].props_ok and not out[5].props_ok
    assert out[6].ab_exp == "e" and out[6].ab_arm is None and out[6].code == -4

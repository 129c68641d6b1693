"""Member segments and purchase forecasts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalise
from tidemark.plans import audience
from tidemark.plans.web_events import VALID_EVENTS_SQL
from tidemark.sources.tables import Tables

MEMBERS_SQL = "WITH " + VALID_EVENTS_SQL + """
SELECT member_id, CAST(floor(date_diff('microsecond', max(event_time), TIMESTAMP '2026-04-01') / 86400000000) AS INTEGER),
       count(DISTINCT order_ref), CAST(coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) AS BIGINT)
FROM valid WHERE event_type = 'purchase' AND member_id IS NOT NULL AND order_ref IS NOT NULL GROUP BY 1"""


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_segments_are_tight_and_ordered_by_spend(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = audience.member_segments_job(spark, root).collect()
    assert normalise([tuple(r)[:4] for r in found]) == normalise(duckdb_rows(MEMBERS_SQL, root)[1])
    segment = np.array([r.segment for r in found])
    spend = np.array([r.spend_cents for r in found], dtype=float)
    points = np.array([(r.recency_days, np.log(r.n_orders), np.log1p(max(0, r.spend_cents))) for r in found])
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    if len(found) >= 100:
        assert set(segment) == {1, 2, 3, 4}
        means = np.array([points[segment == s].mean(0) for s in range(1, 5)])
        away = ((points[:, None] - means) ** 2).sum(2)
        own = away[np.arange(len(found)), segment - 1]
        assert (own <= away.min(1) + 1e-9).mean() >= 0.99
        assert own.sum() <= 0.5 * (points ** 2).sum()
    means = [spend[segment == s].mean() for s in sorted(set(segment))]
    assert means == sorted(means, reverse=True)


def test_segments_ignore_the_order_of_rows(spark, sf0001):
    raw = Tables(spark, sf0001).web_events
    rows = lambda df: sorted(map(tuple, audience.member_segments(df).collect()))
    assert rows(raw) == rows(raw.repartition(7).orderBy(F.hash("event_id")))
    assert rows(raw.limit(0)) == []


def test_forecast_ranks_buyers_higher_and_is_calibrated(spark, sf001):
    found = audience.member_purchase_forecast_job(spark, sf001).collect()
    known, buyers = duckdb_rows("WITH " + VALID_EVENTS_SQL + """
        SELECT member_id, bool_or(event_type = 'purchase' AND event_time >= '2026-03-22' AND event_time < '2026-04-01')
        FROM valid WHERE member_id IS NOT NULL GROUP BY 1
        HAVING bool_or(event_time < '2026-03-22' AND received_time < '2026-03-22')""", sf001)
    assert sorted((r.member_id, r.bought) for r in found) == sorted(buyers)
    score, bought = np.array([r.score for r in found]), np.array([r.bought for r in found])
    yes, no = score[bought], score[~bought]
    higher = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
    assert higher >= 0.6 and bought.mean() / 2 <= score.mean() <= 2 * bought.mean()


def test_later_events_change_no_score(spark, sf0001):
    raw = Tables(spark, sf0001).web_events
    scores = lambda df: sorted((r.member_id, r.score) for r in audience.member_purchase_forecast(df).collect())
    earlier = raw.filter("received_time < '2026-03-22'")
    assert scores(raw) == scores(earlier)
    assert scores(raw.limit(0)) == []

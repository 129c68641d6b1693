"""Paths of steps, weekly growth and the removal of deleted members."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.compare import assert_same, duckdb_rows, normalise
from tidemark.plans import growth, paths, privacy
from tidemark.plans.web_events import VALID_EVENTS_SQL
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import read_latest


def _plain_matches(events, path, days):
    """Matches by following each visitor's events one by one."""
    visitors = defaultdict(list)
    for who, at, event_id, kind in events:
        visitors[who].append((at, event_id, kind))
    found = []
    for who, own in visitors.items():
        own.sort()
        n, first = 0, 0
        while first < len(own):
            steps, k = [], first
            while k < len(own) and len(steps) < len(path):
                if own[k][2] == path[len(steps)]:
                    steps.append(k)
                elif not steps:
                    break
                k += 1
            if len(steps) == len(path) and own[steps[-1]][0] - own[first][0] <= dt.timedelta(days=days):
                n += 1
                found.append((who, n, own[first][0], own[steps[-1]][0], [own[s][1] for s in steps]))
                first = steps[-1]
            first += 1
    return found


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_paths_equal_plain_python(spark, request, scale):
    root = request.getfixturevalue(scale)
    _, events = duckdb_rows("WITH " + VALID_EVENTS_SQL + " SELECT anon_id, event_time, event_id, event_type FROM valid", root)
    expected = _plain_matches(events, paths.BUYING_PATH, paths.LONGEST_DAYS)
    found = [tuple(r) for r in paths.event_path_matches_job(spark, root).collect()]
    assert normalise(found) == normalise(expected)


@pytest.mark.parametrize("path", [("view",), ("view", "view"), ("view", "click", "view"), ("click", "view", "view", "purchase")])
def test_overlapping_paths_of_any_length(spark, path):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 2)
    rows = [(k, start + dt.timedelta(hours=draw.randrange(200)), draw.choice("ab"), draw.choice(["view", "click", "purchase"]))
            for k in range(300)]
    events = [(k, at, at, None, who, "web", kind, "/", None, None, None, None, None, None, None) for k, at, who, kind in rows]
    raw = spark.createDataFrame(events, schema_of("web_events"))
    expected = _plain_matches([(who, at, k, kind) for k, at, who, kind in rows], path, 1)
    assert expected
    assert normalise([tuple(r) for r in paths.event_path_matches(raw, path, 1).collect()]) == normalise(expected)
    assert paths.event_path_matches(raw.limit(0), path).count() == 0


def _weekly(root):
    _, rows = duckdb_rows("WITH " + VALID_EVENTS_SQL + """
        SELECT DISTINCT CAST(date_trunc('week', event_time) AS DATE), anon_id FROM valid""", root)
    weeks, seen, out = defaultdict(set), set(), {}
    for week, who in rows:
        weeks[week].add(who)
    for week in sorted(weeks):
        now, last = weeks[week], weeks.get(week - dt.timedelta(7), set())
        out[week] = (len(now), len(now - seen), len(now & last), len(now & seen - last), len(last - now)), len(last)
        seen |= now
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_growth_is_close_to_exact_counts(spark, request, scale):
    root = request.getfixturevalue(scale)
    expected = _weekly(root)
    found = {r[0]: tuple(r[1:]) for r in growth.visitor_growth_weekly_job(spark, root).collect()}
    assert found.keys() == expected.keys()
    for week, (exact, last) in expected.items():
        for estimate, count, base in zip(found[week], exact, [exact[0]] * 4 + [last]):
            assert abs(estimate - count) <= 0.05 * base


def test_repeated_deliveries_leave_growth_unchanged(spark, sf0001, scratch_dir):
    raw = Tables(spark, sf0001).web_events
    halves = [raw.filter("event_id % 2 = 0"), raw.filter("event_id % 2 = 1"), raw.filter("event_id % 3 = 0")]
    for part in halves:
        stored = growth.add_to_summaries(spark, part, f"{scratch_dir}/weeks")
    rows = lambda summaries: normalise([tuple(r) for r in growth.visitor_growth(summaries).collect()])
    assert rows(stored) == rows(growth.week_summaries(raw))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_erased_history_matches_duckdb(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_same(privacy.erase_deleted_members_job(spark, root), privacy.ERASE_DELETED_MEMBERS_SQL, root) > 0


def test_a_second_erasure_changes_nothing(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    rows = lambda: normalise([tuple(r) for r in read_latest(spark, f"{scratch_dir}/events").collect()])
    privacy.erase_deleted_members(t.web_events, t.members, t.member_updates, scratch_dir)
    first = rows()
    counts = {r.member_id: r.n_erased for r in read_latest(spark, f"{scratch_dir}/counts").collect()}
    assert sum(counts.values()) == sum(r[-1] for r in first) > 0
    assert counts.keys() == {r[0] for r in privacy.deleted_members(t.members, t.member_updates).collect()}
    privacy.erase_deleted_members(read_latest(spark, f"{scratch_dir}/events"), t.members, t.member_updates, scratch_dir)
    assert rows() == first

"""Member change replay: DuckDB statements and a plain Python replay."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tidemark.plans import members as m
from tests.compare import assert_same, normalise

CASES = [
    (m.apply_member_changes_job, m.APPLY_MEMBER_CHANGES_SQL),
    (m.member_history_versions_job, m.MEMBER_HISTORY_VERSIONS_SQL),
    (m.duplicate_member_emails_job, m.DUPLICATE_MEMBER_EMAILS_SQL),
    (m.purchase_member_tier_job, m.PURCHASE_MEMBER_TIER_SQL),
    (m.member_tier_changes_monthly_job, m.MEMBER_TIER_CHANGES_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), sql, root)


def replay(members: list[dict], changes: list[dict]):
    """Straightforward per-member replay of the feed, one change at a time."""
    snap = dt.datetime(2026, 3, 1)
    current, history = {}, []
    for r in members:
        current[r["member_id"]] = dict(r, version=1, updated_time=None, _from=snap)
    seen, uniq = set(), []
    for c in changes:
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            uniq.append(c)
    uniq.sort(key=lambda c: (c["seq"], c["change_time"], c["change_id"]))
    by_member: dict[int, list] = {}
    for c in uniq:
        by_member.setdefault(c["member_id"], []).append(c)

    def close(mid, at):
        s = current[mid]
        history.append((mid, s["version"], s["email"], s["country"], s["tier"], s["_from"], at))

    for mid, cs in by_member.items():
        for c in cs:
            present = mid in current
            if c["op"] == "insert" and not present:
                current[mid] = dict(member_id=mid, display_name=None, email=c["email"],
                                    country=c["country"], tier=c["tier"], birth_year=None,
                                    marketing_opt_in=None, signup_time=c["change_time"],
                                    version=c["seq"], updated_time=c["change_time"],
                                    _from=c["change_time"])
            elif c["op"] == "update" and present:
                close(mid, c["change_time"])
                s = current[mid]
                for f in ("email", "country", "tier"):
                    if c[f] is not None:
                        s[f] = c[f]
                s.update(version=c["seq"], updated_time=c["change_time"], _from=c["change_time"])
            elif c["op"] == "delete" and present:
                close(mid, c["change_time"])
                del current[mid]
    for mid in current:
        s = current[mid]
        history.append((mid, s["version"], s["email"], s["country"], s["tier"], s["_from"], None))
    return current, history


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_plain_replay(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duckdb.connect()
    mem = con.execute(f"SELECT * FROM '{root}/members.parquet'").df().to_dict("records")
    ch = con.execute(f"SELECT * FROM '{root}/member_updates.parquet'").df().to_dict("records")

    def clean(v):
        if v is None:
            return None
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime()
        if v != v:  # pandas uses NaN/NaT for missing values
            return None
        return v.item() if hasattr(v, "item") else v

    mem = [{k: clean(v) for k, v in r.items()} for r in mem]
    ch = [{k: clean(v) for k, v in r.items()} for r in ch]
    current, history = replay(mem, ch)
    want = normalise([tuple(s[c] for c in m.MEMBER_COLUMNS) for s in current.values()])
    got = normalise([tuple(r) for r in m.apply_member_changes_job(spark, root).collect()])
    assert got == want
    got_h = normalise([tuple(r)[:7] for r in m.member_history_versions_job(spark, root).collect()])
    assert got_h == normalise(history)

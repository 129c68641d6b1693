"""Similar products, search ranking and checkout errors."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tidemark.operators.nearby import labels_nearby
from tidemark.plans import checkout as c
from tidemark.plans import recommendations as r
from tidemark.plans.web_events import VALID_EVENTS_SQL
from tidemark.sources.tables import schema_of

CASES = [(r.product_also_viewed_job, r.PRODUCT_ALSO_VIEWED_SQL), (c.checkout_error_impact_job, c.CHECKOUT_ERROR_IMPACT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert assert_same(job(spark, root), sql, root) > 2


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_search_scores_equal_plain_python(spark, request, scale):
    root = request.getfixturevalue(scale)
    _, pages = duckdb_rows("WITH " + VALID_EVENTS_SQL + " SELECT page FROM valid WHERE event_type = 'search'", root)
    _, titles = duckdb_rows("SELECT product_id, title FROM products", root)
    titles = {p: Counter(_words(t or "")) for p, t in titles}
    mean = sum(t.total() for t in titles.values()) / len(titles)
    holding = defaultdict(list)
    for p, found in titles.items():
        for w in found:
            holding[w].append(p)
    asked = Counter()
    for (page,) in pages:
        found = re.search(r"[?&]q=([^&]*)", page or "")
        asked[" ".join(sorted(set(_words(unquote_plus(found[1])))) if found else [])] += 1
    want = {}
    for query in filter(None, asked):
        scores = defaultdict(float)
        for w in query.split():
            df = len(holding[w])
            for p in holding[w]:
                tf = titles[p][w]
                scores[p] += (math.log(1 + (len(titles) - df + 0.5) / (df + 0.5))
                              * 2.2 * tf / (tf + 0.3 + 0.9 * titles[p].total() / mean))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:r.SHOWN]
        want |= {(query, rank): (p, score, asked[query]) for rank, (p, score) in enumerate(best, 1)}
    got = {(x.query, x.rank): (x.product_id, x.score, x.n_searches) for x in r.product_search_ranking_job(spark, root).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, (product, score, n) in want.items():
        assert got[key][0] == product and got[key][2] == n and math.isclose(got[key][1], score), key


START = dt.datetime(2026, 3, 1)
SCHEMA = "event_id BIGINT, event_time TIMESTAMP_NTZ, anon_id STRING, event_type STRING, page STRING, props STRING"


def test_queries_with_many_matches_are_scored_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(r, "MATCHES_PER_TASK", 100, raising=False)
    # Made-up searches for 30 colours of one thing, which all 40 titles name.
    searches = [(k, START, START, "c", "search", f"/search?q=lamp+colour{k}") for k in range(30)]
    raw = spark.createDataFrame(searches, "event_id BIGINT, event_time TIMESTAMP_NTZ, received_time TIMESTAMP_NTZ, "
                                          "anon_id STRING, event_type STRING, page STRING")
    raw = raw.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("web_events") if f.name not in raw.columns))
    products = spark.createDataFrame([(k, f"Lamp {k}") for k in range(40)], "product_id BIGINT, title STRING")
    found = r.product_search_ranking(raw, products).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((x.query, x.rank, x.product_id) for x in found) == sorted(
        (f"colour{k} lamp", rank, rank - 1) for k in range(30) for rank in range(1, 11))
    assert len({x.task for x in found}) > 5


def test_time_limits_are_inclusive(spark):
    # Made-up visits with an error 10 and a purchase 30 minutes away, exactly and just beyond.
    tick, rows = dt.timedelta(microseconds=1), []
    for k, beyond in enumerate([tick * 0, tick]):
        visit = START + dt.timedelta(minutes=37, seconds=k)
        rows += [(3 * k, visit, f"c{k}", " View", "/checkout?step=1", None),
                 (3 * k + 1, visit - dt.timedelta(minutes=10) - beyond, f"c{k}", "error", "/cart", '{"code": 7}'),
                 (3 * k + 2, visit + dt.timedelta(minutes=30) + beyond, f"c{k}", "purchase", "/checkout/done", None)]
    found = c.checkout_error_impact(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert {x.error_code: tuple(x)[1:] for x in found} == {"7": (1, 1, 1, 1.0), "any": (1, 1, 1, 1.0), "none": (0, 1, 0, 0.0)}
    empty = c.checkout_error_impact(spark.createDataFrame([], SCHEMA)).collect()
    assert {x.error_code: tuple(x)[1:] for x in empty} == {"any": (0, 0, 0, None), "none": (0, 0, 0, None)}


@pytest.mark.parametrize("later", [True, False])
def test_nearby_labels_equal_comparing_all(spark, later):
    rng = random.Random(2)
    def some(n):
        return [(i, rng.choice(["hot", "hot", "x", "y", None]),
                 None if i % 50 == 9 else START - dt.timedelta(seconds=rng.randint(-9000, 9000)), rng.choice("abc")) for i in range(n)]
    rows, events = some(300), some(120)
    schema = "id INT, who STRING, t TIMESTAMP_NTZ, label STRING"
    found = labels_nearby(spark.createDataFrame(rows, schema), spark.createDataFrame(events, schema), ["who"], "t", 7,
                          F.col("label"), "near", later).collect()
    assert len(found) == len(rows)
    for x in found:
        near = {label for _, who, t, label in events if who and who == x.who and t and x.t
                and dt.timedelta(0) <= (t - x.t if later else x.t - t) <= dt.timedelta(minutes=7)}
        assert set(x.near) == near and len(x.near) == len(near)

"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor_id string"


def every_pair(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    usable = {}
    for i, vector, label, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        new = (label, [math.floor(x * H.SCALE) for x in vector])
        usable[i] = min(usable.get(i, new), new)
    out = []
    for a in filter(is_anchor, usable):
        scored = sorted((-sum(x * y for x, y in zip(usable[a][1], v, strict=False)), i, label)
                        for i, (label, v) in usable.items() if i != a)
        same = [(-s, i) for s, i, label in scored if label == usable[a][0]][:positives]
        other = [(-s, i) for s, i, label in scored if label != usable[a][0]]
        for ps, p in same:
            fits = [(s, i) for s, i in other if low * ps <= 100 * s <= high * ps][:negatives]
            out += [(a, p, rank, i, ps, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def made_up(n, size, labels, spread, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(labels)]
    return [(i, [c + rng.gauss(0, spread) for c in centres[i % labels if i % 3 else 0]], i % labels if i % 3 else 0, "x")
            for i in range(n)]


@pytest.mark.parametrize("size,spread", [(1, 1.0), (7, 0.5), (64, 2.0)])
def test_equals_scoring_every_pair(spark, size, spread):
    rows = made_up(600, size, 4, spread, seed=size)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, lambda i: i % 50 == 0)


def test_odd_rows_and_ties(spark):
    rows = made_up(60, 3, 2, 0.3, seed=1)
    rows += rows[:20]                                                   # repeated rows
    rows += [(100 + i, [0.5, 0.5, 0.5], i % 2, None) for i in range(30)]    # ties
    rows += [(None, [1.0] * 3, 1, ""), (200, None, 1, ""), (201, [1.0, None, 1.0], 1, ""), (202, [1.0] * 3, None, ""),
             (203, [float("nan"), 1.0, 1.0], 0, ""), (204, [1.0, float("-inf"), 1.0], 0, ""), (205, [2.0], 0, ""), (206, [], 0, "")]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, lambda i: i % 5 == 0)


def test_large_components_stay_exact(spark):
    rows = [(i, [x * 300_000 for x in v], label, a) for i, v, label, a in made_up(80, 4, 2, 0.4, seed=3)]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 8 == 0)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, lambda i: i % 8 == 0)


def test_several_groups_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 5)
    rows = made_up(200, 5, 3, 0.5, seed=4)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 2 == 0).count() == 0

"""Operators against plain single-partition computations on random rows
with a hot key, NULL values and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import positions_in_groups
from tidemark.operators.sequence import (carry_forwards, previous_row, running_totals,
                                         with_time_bucket)
from tidemark.operators.topk import top_k, top_k_per_group


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 40)}"
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        out.append((i, key, t, v))
    return spark.createDataFrame(out, "id BIGINT, k STRING, t TIMESTAMP_NTZ, v BIGINT")


def _as_dict(df, cols):
    return {r.id: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_totals_match_window(rows):
    order = [F.col("t"), F.col("id")]
    got = running_totals(with_time_bucket(rows, "t", "hour"), ["k"], order,
                         {"s": F.col("v"), "n": F.lit(1)})
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert _as_dict(got, ["s", "n"]) == _as_dict(want, ["s", "n"])


def test_previous_row_and_carry_match_window(rows):
    order = [F.col("t"), F.col("id")]
    b = with_time_bucket(rows, "t", "hour")
    got = previous_row(b, ["k"], order, ["id", "v"])
    got = carry_forwards(got, ["k"], order, {"last_v": F.col("v")}, inclusive=True)
    w = Window.partitionBy("k").orderBy(*order)
    want = rows.select("id", F.lag("id").over(w).alias("prev_id"),
                       F.lag("v").over(w).alias("prev_v"),
                       F.last("v", ignorenulls=True).over(
                           w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_v"))
    cols = ["prev_id", "prev_v", "last_v"]
    assert _as_dict(got, cols) == _as_dict(want, cols)


def test_positions_in_groups_match_row_number(rows):
    df = rows.withColumn("g", F.when(F.col("k") == "k1", F.lit(None)).otherwise(F.col("k")))
    got = positions_in_groups(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")],
                              out="pos", size_col="size")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = df.select("id", F.row_number().over(w).alias("pos"),
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing))
                     .alias("size"))
    assert _as_dict(got, ["pos", "size"]) == _as_dict(want, ["pos", "size"])


def test_global_positions(rows):
    got = positions_in_groups(rows, [], [F.col("t"), F.col("id")], out="pos")
    ids = [r.id for r in rows.orderBy("t", "id").collect()]
    assert _as_dict(got, ["pos"]) == {i: (n + 1,) for n, i in enumerate(ids)}


def test_exact_quantiles(rows):
    got = {r.k: (r.p10, r.p50, r.p99) for r in
           exact_quantiles(rows, ["k"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    by_key: dict[str, list] = {}
    for r in rows.collect():
        if r.v is not None:
            by_key.setdefault(r.k, []).append(float(r.v))
    for k, vals in by_key.items():
        vals.sort()
        exp = []
        for q in (0.1, 0.5, 0.99):
            h = q * (len(vals) - 1)
            lo = int(h)
            nxt = vals[lo + 1] if lo + 1 < len(vals) else vals[lo]
            exp.append(vals[lo] + (h - lo) * (nxt - vals[lo]))
        assert got[k] == pytest.approx(tuple(exp), rel=1e-12), k


def test_top_k_and_per_group(rows):
    top = [r.id for r in top_k(rows, [F.col("t").desc(), F.col("id")], 5)
           .orderBy("rank").collect()]
    want = [r.id for r in rows.orderBy(F.col("t").desc(), F.col("id")).limit(5).collect()]
    assert top == want
    per = top_k_per_group(rows, ["k"], [F.col("id").desc()], 2).collect()
    assert {(r.k, r.id) for r in per} == {
        (r.k, r.id) for r in rows.withColumn("r", F.row_number().over(
            Window.partitionBy("k").orderBy(F.col("id").desc()))).filter("r <= 2").collect()}


def test_hot_key_is_spread_over_partitions(spark):
    # One key with all rows over two days: a plain per-key window would put
    # every row in one partition; the bucketed step spreads them by hour.
    base = dt.datetime(2026, 3, 1)
    rows = [(i, "hot", base + dt.timedelta(minutes=7 * i), 1) for i in range(400)]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, t TIMESTAMP_NTZ, v BIGINT")
    # Tiny test data would otherwise be coalesced or broadcast whole.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = running_totals(with_time_bucket(df, "t", "hour"), ["k"],
                             [F.col("t"), F.col("id")], {"n": F.lit(1)})
        parts = len(out.groupBy(F.spark_partition_id().alias("p")).agg(F.sum("n")).collect())
        plain = df.withColumn("n", F.count(F.lit(1)).over(
            Window.partitionBy("k").orderBy("t", "id")))
        plain_parts = len(plain.groupBy(F.spark_partition_id().alias("p")).agg(F.sum("n"))
                          .collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plain_parts == 1
    assert parts > 4
    assert sorted(r.n for r in out.collect()) == list(range(1, 401))

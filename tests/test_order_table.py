"""The order table and the refunds set aside."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidemark.plans import order_table as o
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import read_latest


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_same(o.build_order_table_job(spark, root), o.BUILD_ORDER_TABLE_SQL, root) > 0


def test_currencies_and_unmatched_refunds(spark, sf0001, scratch_dir):
    start = dt.datetime(2026, 3, 2)
    rows = [(1, "purchase", "A", 10.0, None), (2, "purchase", "A", 5.0, "EUR"), (3, "refund", "A", -2.0, "eur "),
            (4, "refund", "A", -9.0, "USD"), (5, "refund", "B", -1.5, "EUR"), (3, "refund", "A", -2.0, "eur ")]
    events = [(k, start + dt.timedelta(hours=k), start + dt.timedelta(hours=k), None, f"c{k}", "web", kind, "/", None, -1,
               amount, currency, ref, None, None) for k, kind, ref, amount, currency in rows]
    raw = spark.createDataFrame(events, schema_of("web_events"))
    paths = o.build_order_table(raw, Tables(spark, sf0001).products, scratch_dir)
    order, = read_latest(spark, paths["orders"]).collect()
    assert (order.anon_id, order.category, order.currency) == ("c1", "unknown", "EUR")
    assert (order.gross_cents, order.refund_cents, order.n_refunds, order.n_foreign_refunds) == (500, 200, 2, 1)
    refund, = read_latest(spark, paths["unmatched"]).collect()
    assert (refund.order_ref, refund.refund_cents, refund.n_refunds) == ("B", 150, 1)

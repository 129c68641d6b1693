"""Order star-schema reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from tidemark.plans import orders as o
from tests.compare import assert_same

CASES = [
    (o.orders_by_region_year_job, o.ORDERS_BY_REGION_YEAR_SQL),
    (o.order_value_rollup_region_nation_job, o.ORDER_VALUE_ROLLUP_REGION_NATION_SQL),
    (o.order_value_cube_segment_priority_job, o.ORDER_VALUE_CUBE_SEGMENT_PRIORITY_SQL),
    (o.order_status_pivot_by_year_job, o.ORDER_STATUS_PIVOT_BY_YEAR_SQL),
    (o.discounted_lineitems_1997_job, o.DISCOUNTED_LINEITEMS_1997_SQL),
    (o.lineitem_summary_by_flag_job, o.LINEITEM_SUMMARY_BY_FLAG_SQL),
    (o.brand_revenue_by_supplier_nation_job, o.BRAND_REVENUE_BY_SUPPLIER_NATION_SQL),
    (o.weighted_price_by_type_job, o.WEIGHTED_PRICE_BY_TYPE_SQL),
    (o.order_lineitem_reconciliation_job, o.ORDER_LINEITEM_RECONCILIATION_SQL),
    (o.orders_without_lineitems_job, o.ORDERS_WITHOUT_LINEITEMS_SQL),
    (o.customers_without_orders_job, o.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (o.top_customers_by_spend_job, o.TOP_CUSTOMERS_BY_SPEND_SQL),
    (o.top3_orders_per_customer_job, o.TOP3_ORDERS_PER_CUSTOMER_SQL),
    (o.customer_spend_deciles_job, o.CUSTOMER_SPEND_DECILES_SQL),
    (o.running_customer_spend_job, o.RUNNING_CUSTOMER_SPEND_SQL),
    (o.monthly_order_value_job, o.MONTHLY_ORDER_VALUE_SQL),
    (o.revenue_7day_moving_job, o.REVENUE_7DAY_MOVING_SQL),
    (o.customer_year_overlap_job, o.CUSTOMER_YEAR_OVERLAP_SQL),
    (o.order_value_median_by_priority_job, o.ORDER_VALUE_MEDIAN_BY_PRIORITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), sql, root)


def test_region_year_known_totals(spark, sf001):
    rows = o.orders_by_region_year_job(spark, sf001).collect()
    assert len(rows) == 35
    assert sum(r.n_orders for r in rows) == 4933
    assert sum(r.total_cents for r in rows) == 123_317_055_174

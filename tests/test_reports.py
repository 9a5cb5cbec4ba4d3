"""Report and data-quality queries against their SQL statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadtime.plans import reports as r
from tests.compare import assert_same_rows, sql_rows

CASES = {
    "orders_without_payment": (r.orders_without_payment, r.ORDERS_WITHOUT_PAYMENT_SQL),
    "orphan_references": (r.orphan_references, r.ORPHAN_REFERENCES_SQL),
    "duplicate_rows_report": (r.duplicate_rows_report, r.DUPLICATE_ROWS_REPORT_SQL),
    "negative_duration_orders": (r.negative_duration_orders, r.NEGATIVE_DURATION_ORDERS_SQL),
    "table_preview": (r.table_preview, r.TABLE_PREVIEW_SQL),
    "monthly_order_volume": (r.monthly_order_volume, r.MONTHLY_ORDER_VOLUME_SQL),
    "orders_by_state": (r.orders_by_state, r.ORDERS_BY_STATE_SQL),
    "orders_by_state_enriched": (r.orders_by_state_enriched, r.ORDERS_BY_STATE_ENRICHED_SQL),
    "orders_with_state_count": (r.orders_with_state_count, r.ORDERS_WITH_STATE_COUNT_SQL),
    "headline_figures": (r.headline_figures, r.HEADLINE_FIGURES_SQL),
    "late_delivery_rate_by_state": (
        r.late_delivery_rate_by_state,
        r.LATE_DELIVERY_RATE_BY_STATE_SQL,
    ),
    "monthly_actual_vs_estimated": (
        r.monthly_actual_vs_estimated,
        r.MONTHLY_ACTUAL_VS_ESTIMATED_SQL,
    ),
    "state_holiday_delivery": (r.state_holiday_delivery, r.STATE_HOLIDAY_DELIVERY_SQL),
    "seller_delivery_performance": (
        r.seller_delivery_performance,
        r.SELLER_DELIVERY_PERFORMANCE_SQL,
    ),
    "holiday_hits_by_scope": (r.holiday_hits_by_scope, r.HOLIDAY_HITS_BY_SCOPE_SQL),
    "category_delivery_hours": (r.category_delivery_hours, r.CATEGORY_DELIVERY_HOURS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("name", ["orders_by_state", "orders_by_state_enriched", "table_preview"])
def test_row_order(spark, sf_dir, duck, name):
    query, sql = CASES[name]
    got = [tuple(row)[:2] for row in query(spark, sf_dir).collect()]
    want = [tuple(row)[:2] for row in duck.execute(sql).fetchall()]
    assert [g[0] for g in got] == [w[0] for w in want]


def test_approx_distinct_buyers_within_error(spark, sf_dir, duck):
    got = {row[0]: row for row in r.approx_distinct_buyers_by_state(spark, sf_dir).collect()}
    exact = sql_rows(
        duck,
        r.with_ctes(r.CLEAN_PURCHASES_SQL)
        + """SELECT b.customer_state, count(*), count(DISTINCT b.customer_unique_id)
        FROM clean_purchases p JOIN buyers b ON p.customer_id = b.customer_id
        GROUP BY b.customer_state""",
    )
    assert len(got) == len(exact)
    for state, orders, buyers in exact:
        row = got[state]
        assert row["order_count"] == orders
        assert abs(row["approx_unique_buyers"] - buyers) <= 0.05 * buyers


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    labelled = r.reports._labels_by_state(
        r.DeliveryData(spark, sf_dir).purchases, r.DeliveryData(spark, sf_dir).buyers
    ).filter(F.col("label_actual_delivery_duration").isNotNull())
    values: dict = {}
    for row in labelled.select("customer_state", "label_actual_delivery_duration").collect():
        values.setdefault(row[0], []).append(row[1])
    result = r.approx_delivery_quantiles_by_state(spark, sf_dir).collect()
    assert len(result) == len(values)
    for row in result:
        xs = sorted(values[row["customer_state"]])
        n = len(xs)
        assert row["delivered_count"] == n
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (p, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9

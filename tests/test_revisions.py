"""The refresh job against its SQL, its quarantine and its reruns."""

from __future__ import annotations

import tempfile

from leadtime.plans.revisions import ORDER_REVISION_REFRESH_SQL, order_revision_refresh, refresh_revised_orders
from tests.compare import assert_same_rows, rows_of


def test_revised_orders_match_sql(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_same_rows(order_revision_refresh(spark, sf_dir), duck, ORDER_REVISION_REFRESH_SQL)
    assert_same_rows(order_revision_refresh(spark, odd_dir), duck_odd, ORDER_REVISION_REFRESH_SQL)


def test_reruns_replace_all_tables(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="revisions-")
    tables = ("orders", "quarantine", "monthly_actual_vs_estimated")
    read = lambda: [rows_of(spark.read.parquet(f"{out}/{t}")) for t in tables]
    refresh_revised_orders(spark, odd_dir, out)
    first = read()
    refresh_revised_orders(spark, odd_dir, out)
    assert read() == first

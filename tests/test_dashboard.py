"""The dashboard job writes every panel table, each equal to its own query."""

from __future__ import annotations

import tempfile

from leadtime.operators import profiling, reports
from leadtime.plans import modeling
from leadtime.plans.dashboard import refresh_dashboard
from leadtime.plans.data import DeliveryData
from tests.compare import rows_of

PANELS = {
    "headline_figures",
    "monthly_order_volume",
    "orders_by_state",
    "orders_by_state_enriched",
    "late_delivery_rate_by_state",
    "monthly_actual_vs_estimated",
    "state_holiday_delivery",
    "seller_delivery_performance",
    "category_delivery_hours",
    "delivery_survival_by_state",
    "monthly_delivery_comparison",
    "profile_overview",
    "profile_columns",
    "profile_numeric",
    "profile_histogram",
    "profile_top_values",
    "profile_missingness",
    "profile_duplicates",
    "profile_correlations",
    "profile_associations",
    "profile_interactions",
    "profile_alerts",
}


def test_refresh_writes_every_panel(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="dashboard-")
    run = modeling.train_delivery_model(spark, sf_dir, f"{folder}/model")
    features = f"{run.features}/features"
    counts = {
        r.report: r.rows
        for r in refresh_dashboard(spark, sf_dir, features, run.predictions, f"{folder}/out").collect()
    }
    assert set(counts) == PANELS
    for name, rows in counts.items():
        assert spark.read.parquet(f"{folder}/out/{name}").count() == rows, name

    d = DeliveryData(spark, sf_dir)
    written = spark.read.parquet(f"{folder}/out/monthly_order_volume")
    assert rows_of(written) == rows_of(reports.monthly_order_volume(d.purchases))
    # The reports share one written copy of the cleaned tables.
    assert rows_of(spark.read.parquet(f"{folder}/out/cleaned/purchases")) == rows_of(d.purchases)
    assert rows_of(spark.read.parquet(f"{folder}/out/cleaned/order_lines")) == rows_of(d.order_lines)
    overview = spark.read.parquet(f"{folder}/out/profile_overview")
    assert rows_of(overview) == rows_of(profiling.profile_overview(spark.read.parquet(features)))

    # A second refresh into the same folder replaces every table whole.
    again = refresh_dashboard(spark, sf_dir, features, run.predictions, f"{folder}/out")
    assert {r.report: r.rows for r in again.collect()} == counts

"""The dashboard job: every report table rebuilt from saved features and predictions.

Each panel of the dashboard is a table written under one output folder:
headline figures, order volumes, summaries by state, seller and category, the
monthly comparison of predicted, actual and estimated hours, and the whole
profile of the feature table. The job returns one row per written table with its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators import dataset, profiling, reports, survival
from leadtime.plans.data import DeliveryData
from leadtime.plans.modeling import _trained
from leadtime.sources.sinks import write_and_reload, write_table


def refresh_dashboard(
    spark: SparkSession,
    source_dir: str,
    features_path: str,
    predictions_path: str,
    output_dir: str,
) -> DataFrame:
    """Rebuild and write every dashboard table; return their row counts."""
    d = DeliveryData(spark, source_dir)
    # Most reports start from these tables, so they are cleaned once.
    d.purchases = write_and_reload(spark, d.purchases, f"{output_dir}/cleaned/purchases")
    d.order_lines = write_and_reload(spark, d.order_lines, f"{output_dir}/cleaned/order_lines")
    features = spark.read.parquet(features_path)
    predictions = spark.read.parquet(predictions_path)
    by_state = reports.orders_by_state(d.purchases, d.buyers)
    # The alerts are drawn from other profile tables, which are written first.
    profiles = {
        "profile_columns": profiling.profile_columns(features),
        "profile_numeric": profiling.profile_numeric(features),
        "profile_correlations": profiling.profile_correlations(features),
    }
    profiles = {name: write_and_reload(spark, table, f"{output_dir}/{name}") for name, table in profiles.items()}
    panels = {
        "headline_figures": reports.headline_figures(d.raw("purchases"), d.purchases, d.payments),
        "monthly_order_volume": reports.monthly_order_volume(d.purchases),
        "orders_by_state": by_state,
        "orders_by_state_enriched": reports.orders_by_state_enriched(by_state, d.states),
        "late_delivery_rate_by_state": reports.late_delivery_rate_by_state(d.purchases, d.buyers),
        "monthly_actual_vs_estimated": reports.monthly_actual_vs_estimated(d.purchases),
        "state_holiday_delivery": reports.state_holiday_delivery(d.purchases, d.buyers, d.windows),
        "seller_delivery_performance": reports.seller_delivery_performance(d.purchases, d.order_lines),
        "category_delivery_hours": reports.category_delivery_hours(d.purchases, d.order_lines, d.products),
        "delivery_survival_by_state": survival.delivery_survival(d.purchases, d.buyers),
        "monthly_delivery_comparison": reports.monthly_delivery_comparison(
            predictions, dataset.training_table(features)
        ),
        "profile_overview": profiling.profile_overview(features),
        "profile_histogram": profiling.profile_histogram(features),
        "profile_top_values": profiling.profile_top_values(features),
        "profile_missingness": profiling.profile_missingness(features),
        "profile_duplicates": profiling.profile_duplicates(features),
        "profile_associations": profiling.profile_associations(features),
        "profile_interactions": profiling.profile_interactions(features),
        "profile_alerts": profiling.profile_alerts(*profiles.values(), features.count()),
    }
    for name, table in panels.items():
        write_table(table, f"{output_dir}/{name}")
    counts = [
        spark.read.parquet(f"{output_dir}/{name}").agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        for name in [*profiles, *panels]
    ]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the model job, then rebuild the dashboard from its outputs."""
    run = _trained(spark, source_dir)
    return refresh_dashboard(
        spark, source_dir, f"{run.features}/features", run.predictions, f"{run.model}_dashboard"
    )

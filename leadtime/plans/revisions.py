"""The refresh job: orders, labels and the monthly report from the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators.labels import delivery_labels
from leadtime.operators.reports import monthly_actual_vs_estimated
from leadtime.operators.revisions import apply_revisions, unknown_revisions
from leadtime.plans.data import DeliveryData
from leadtime.plans.features import LABELS_SELECT_SQL
from leadtime.session import run_folder
from leadtime.sources.ingest import CLEAN_PURCHASES_SQL, TIMESTAMP_SQL, with_ctes
from leadtime.sources.sinks import write_and_reload, write_table


def refresh_revised_orders(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Write the revised orders with their labels, the quarantine and the monthly report.

    Each table replaces what an earlier run left. Returns the revised orders.
    """
    d = DeliveryData(spark, source_dir)
    write_table(unknown_revisions(d.raw("purchase_revisions"), d.purchases), f"{output_dir}/quarantine")
    labelled = delivery_labels(apply_revisions(d.purchases, d.revisions), "order_status", "revision_count")
    revised = labelled.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "revision_count",
        "label_actual_delivery_duration",
        "label_estimated_delivery_duration",
    )
    orders = write_and_reload(spark, revised, f"{output_dir}/orders")
    write_table(monthly_actual_vs_estimated(orders), f"{output_dir}/monthly_actual_vs_estimated")
    return orders


def order_revision_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh job run into a fresh folder of the shared work area."""
    return refresh_revised_orders(spark, source_dir, run_folder(spark, "revisions"))


ORDER_REVISION_REFRESH_SQL = with_ctes(CLEAN_PURCHASES_SQL) + f""",
feed AS (
  SELECT order_id, revision_id,
    lower(regexp_replace(any_value(order_status), '^\\s+|\\s+$', '', 'g')) AS status,
    {TIMESTAMP_SQL.format(c='any_value(order_delivered_customer_date)')} AS delivered,
    {TIMESTAMP_SQL.format(c='any_value(order_estimated_delivery_date)')} AS estimated
  FROM purchase_revisions GROUP BY order_id, revision_id
),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_id DESC) = 1
),
revised AS (
  SELECT p.order_id, CASE WHEN n > 0 THEN status ELSE order_status END AS order_status, order_purchase_timestamp,
    CASE WHEN n > 0 THEN delivered ELSE order_delivered_customer_date END AS order_delivered_customer_date,
    CASE WHEN n > 0 THEN estimated ELSE order_estimated_delivery_date END AS order_estimated_delivery_date,
    coalesce(n, 0) AS revision_count
  FROM clean_purchases p LEFT JOIN latest l ON p.order_id = l.order_id
)
SELECT *, {LABELS_SELECT_SQL} FROM revised"""

"""Queries on how deliveries develop: waiting times, sellers' records and order volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import history, survival, volume
from leadtime.plans.data import DeliveryData
from leadtime.session import run_folder
from leadtime.sources.ingest import CLEAN_ORDER_LINES_SQL, CLEAN_PURCHASES_SQL, with_ctes
from leadtime.sources.sinks import write_and_reload


def delivery_survival_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders still undelivered after each number of days, per customer state."""
    d = DeliveryData(spark, source_dir)
    return survival.delivery_survival(d.purchases, d.buyers)


def seller_history_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's deliveries known when an order was placed."""
    d = DeliveryData(spark, source_dir)
    return history.seller_history(d.purchases, d.order_lines)


def order_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders of each customer state half a year ahead, written whole."""
    d = DeliveryData(spark, source_dir)
    return write_and_reload(spark, volume.order_volume_forecast(d.purchases, d.buyers), run_folder(spark, "volume_forecast"))


# DuckDB SQL stating what the exact queries return.

DELIVERY_SURVIVAL_BY_STATE_SQL = with_ctes(CLEAN_PURCHASES_SQL) + """, watched AS (
  SELECT b.customer_state, p.order_delivered_customer_date IS NOT NULL AS delivered,
    CAST(floor((epoch(coalesce(p.order_delivered_customer_date,
        (SELECT max(greatest(order_purchase_timestamp, order_delivered_customer_date)) FROM clean_purchases)))
      - epoch(p.order_purchase_timestamp)) / 86400) AS BIGINT) AS days
  FROM clean_purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
  WHERE p.order_delivered_customer_date IS NOT NULL OR p.order_status NOT IN ('delivered', 'canceled', 'unavailable')
),
steps AS (
  SELECT d.customer_state, d.days, count(*) AS at_risk, count(*) FILTER (w.delivered AND w.days = d.days) AS delivered_count
  FROM (SELECT DISTINCT customer_state, days FROM watched WHERE delivered) d
  JOIN watched w ON w.customer_state IS NOT DISTINCT FROM d.customer_state AND w.days >= d.days
  GROUP BY d.customer_state, d.days
)
SELECT *, product(1 - delivered_count / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS undelivered_share
FROM steps"""

SELLER_HISTORY_AT_PURCHASE_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL) + """, pairs AS (
  SELECT DISTINCT l.order_id, l.seller_id, p.order_purchase_timestamp AS bought, p.order_delivered_customer_date AS delivered,
    p.order_estimated_delivery_date AS promised
  FROM clean_lines l JOIN clean_purchases p ON l.order_id = p.order_id
)
SELECT a.order_id, a.seller_id, count(k.order_id) AS prior_deliveries,
  CASE WHEN count(k.order_id) > 0 THEN CAST(sum(epoch(k.delivered) - epoch(k.bought)) AS BIGINT) / (3600.0::DOUBLE * count(k.order_id)) END AS prior_mean_hours,
  CASE WHEN count(k.order_id) > 0 THEN
    count(*) FILTER (CAST(k.delivered AS DATE) > CAST(k.promised AS DATE)) / count(k.order_id) END AS prior_late_share
FROM pairs a LEFT JOIN pairs k ON a.seller_id = k.seller_id AND k.bought < a.bought AND k.delivered < a.bought
GROUP BY a.order_id, a.seller_id"""

"""Queries written in Spark SQL over the views of one export folder.

:meth:`DeliveryData.register_views` names the cleaned tables; the SQL here
reads them like any analyst's query would. Holiday windows are matched
through the ``holiday_days`` view with an equality on the purchase day, so
Spark plans a hash join (broadcast while the calendar is small) rather than
a nested-loop range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.plans.data import DeliveryData

# Windows applying to each order's customer place, 0 when none.
CUSTOMER_HOLIDAY_MATCH_SPARK_SQL = """
WITH regions AS (
  SELECT p.order_id, to_date(p.order_purchase_timestamp) AS purchase_day,
         b.customer_city AS city, b.customer_state AS state
  FROM purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
),
hits AS (
  SELECT r.order_id, count(*) AS n
  FROM regions r JOIN holiday_days d
    ON d.day = r.purchase_day
   AND (d.holiday_type = 'National'
        OR (d.holiday_type = 'State' AND d.holiday_state = r.state)
        OR (d.holiday_type = 'City' AND d.holiday_city_lower = r.city))
  GROUP BY r.order_id
)
SELECT r.order_id, coalesce(h.n, 0) AS feat_customer_holiday_impact
FROM regions r LEFT JOIN hits h ON r.order_id = h.order_id
"""

# Windows applying to the seller's place of each order line, summed per order.
SELLER_HOLIDAY_MATCH_SPARK_SQL = """
WITH regions AS (
  SELECT p.order_id, to_date(p.order_purchase_timestamp) AS purchase_day,
         m.seller_city AS city, m.seller_state AS state
  FROM purchases p
  LEFT JOIN order_lines l ON p.order_id = l.order_id
  LEFT JOIN merchants m ON l.seller_id = m.seller_id
),
hits AS (
  SELECT r.order_id, count(*) AS n
  FROM regions r JOIN holiday_days d
    ON d.day = r.purchase_day
   AND (d.holiday_type = 'National'
        OR (d.holiday_type = 'State' AND d.holiday_state = r.state)
        OR (d.holiday_type = 'City' AND d.holiday_city_lower = r.city))
  GROUP BY r.order_id
)
SELECT p.order_id, coalesce(h.n, 0) AS feat_seller_holiday_impact
FROM purchases p LEFT JOIN hits h ON p.order_id = h.order_id
"""


def sql_holiday_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer holiday matches per order, as Spark SQL over the published views."""
    DeliveryData(spark, source_dir).register_views()
    return spark.sql(CUSTOMER_HOLIDAY_MATCH_SPARK_SQL)


def sql_seller_holiday_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller holiday matches per order, as Spark SQL over the published views."""
    DeliveryData(spark, source_dir).register_views()
    return spark.sql(SELLER_HOLIDAY_MATCH_SPARK_SQL)

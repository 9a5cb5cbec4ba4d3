"""SQL over named views: a holiday match written in Spark SQL agrees with the operator."""

from __future__ import annotations

from leadtime.plans.data import DeliveryData
from leadtime.plans.features import CUSTOMER_HOLIDAY_IMPACT_SQL, SELLER_HOLIDAY_IMPACT_SQL, customer_holiday_impact
from leadtime.plans.sql import sql_holiday_match, sql_seller_holiday_match
from tests.compare import assert_same_rows, rows_of

# Customer holiday matches per order, by scope, as SQL over the views.
CUSTOMER_IMPACT_SQL = """
WITH regions AS (
  SELECT p.order_id, to_date(p.order_purchase_timestamp) AS purchase_day,
         b.customer_city AS city, b.customer_state AS state
  FROM purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
),
hits AS (
  SELECT r.order_id FROM regions r JOIN holiday_windows w
    ON w.holiday_type = 'National'
   AND r.purchase_day BETWEEN w.holiday_week_start AND w.holiday_week_end
  UNION ALL
  SELECT r.order_id FROM regions r JOIN holiday_windows w
    ON w.holiday_type = 'State' AND w.holiday_state = r.state
   AND r.purchase_day BETWEEN w.holiday_week_start AND w.holiday_week_end
  UNION ALL
  SELECT r.order_id FROM regions r JOIN holiday_windows w
    ON w.holiday_type = 'City' AND w.holiday_city_lower = r.city
   AND r.purchase_day BETWEEN w.holiday_week_start AND w.holiday_week_end
)
SELECT r.order_id, count(h.order_id) AS feat_customer_holiday_impact
FROM regions r LEFT JOIN hits h ON r.order_id = h.order_id
GROUP BY r.order_id
"""


def test_views_are_named(spark, sf_dir):
    names = DeliveryData(spark, sf_dir).register_views()
    assert set(names) <= {t.name for t in spark.catalog.listTables()}
    assert spark.sql("SELECT count(*) FROM purchases").first()[0] > 0


def test_sql_holiday_match_equals_operator(spark, sf_dir):
    DeliveryData(spark, sf_dir).register_views()
    assert rows_of(spark.sql(CUSTOMER_IMPACT_SQL)) == rows_of(customer_holiday_impact(spark, sf_dir))


def test_sql_holiday_match_on_odd_rows(spark, odd_dir):
    DeliveryData(spark, odd_dir).register_views()
    assert rows_of(spark.sql(CUSTOMER_IMPACT_SQL)) == rows_of(customer_holiday_impact(spark, odd_dir))


def test_sql_holiday_match_query(spark, sf_dir, duck):
    assert_same_rows(sql_holiday_match(spark, sf_dir), duck, CUSTOMER_HOLIDAY_IMPACT_SQL)


def test_sql_holiday_match_query_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(sql_holiday_match(spark, odd_dir), duck_odd, CUSTOMER_HOLIDAY_IMPACT_SQL)


def test_sql_seller_holiday_match(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_same_rows(sql_seller_holiday_match(spark, sf_dir), duck, SELLER_HOLIDAY_IMPACT_SQL)
    assert_same_rows(sql_seller_holiday_match(spark, odd_dir), duck_odd, SELLER_HOLIDAY_IMPACT_SQL)

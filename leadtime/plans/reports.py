"""Report and data-quality queries, each from an export folder, with SQL twins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import labels, quality, reports
from leadtime.plans import features
from leadtime.plans.data import DeliveryData
from leadtime.plans.features import (
    ALL_HOLIDAY_HITS_SQL,
    CUSTOMER_HITS_CTE,
    CUSTOMER_REGIONS_CTE,
    LABELS_SELECT_SQL,
    SECONDS_SELECT_SQL,
    WINDOWS_SQL,
    mean_hours_sql,
)
from leadtime.sources.ingest import (
    CLEAN_HOLIDAYS_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PURCHASES_SQL,
    CLEAN_STATES_SQL,
    with_ctes,
)
from leadtime.sources.schemas import ALL_TABLES


def orders_without_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned purchases without any payment."""
    d = DeliveryData(spark, source_dir)
    return quality.orders_without_payment(d.purchases, d.payments)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each order-table reference pointing at a missing record."""
    d = DeliveryData(spark, source_dir)
    return quality.orphan_references(
        d.purchases, d.order_lines, d.payments, d.buyers, d.products, d.merchants
    )


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    d = DeliveryData(spark, source_dir)
    return quality.duplicate_rows_report({name: d.raw(name) for name in ALL_TABLES})


def negative_duration_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered, by their stamps, before they were purchased."""
    return labels.negative_duration_orders(
        labels.delivery_labels(DeliveryData(spark, source_dir).purchases)
    )


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty cleaned purchases with the smallest ids."""
    return quality.table_preview(DeliveryData(spark, source_dir).purchases)


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month, empty months as zero."""
    return reports.monthly_order_volume(DeliveryData(spark, source_dir).purchases)


def orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer state, largest first."""
    d = DeliveryData(spark, source_dir)
    return reports.orders_by_state(d.purchases, d.buyers)


def orders_by_state_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per state with the state's reference attributes."""
    d = DeliveryData(spark, source_dir)
    return reports.orders_by_state_enriched(reports.orders_by_state(d.purchases, d.buyers), d.states)


def orders_with_state_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its state's order count."""
    d = DeliveryData(spark, source_dir)
    return reports.orders_with_state_count(d.purchases, d.buyers)


def headline_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows, distinct orders and total paid."""
    d = DeliveryData(spark, source_dir)
    return reports.headline_figures(d.raw("purchases"), d.purchases, d.payments)


def late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late deliveries per customer state."""
    d = DeliveryData(spark, source_dir)
    return reports.late_delivery_rate_by_state(d.purchases, d.buyers)


def monthly_actual_vs_estimated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean actual and estimated delivery hours."""
    return reports.monthly_actual_vs_estimated(DeliveryData(spark, source_dir).purchases)


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and approximate distinct buyers per state."""
    d = DeliveryData(spark, source_dir)
    return reports.approx_distinct_buyers_by_state(d.purchases, d.buyers)


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-hour percentiles per state."""
    d = DeliveryData(spark, source_dir)
    return reports.approx_delivery_quantiles_by_state(d.purchases, d.buyers)


def state_holiday_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery hours by customer state and holiday count."""
    d = DeliveryData(spark, source_dir)
    return reports.state_holiday_delivery(d.purchases, d.buyers, d.windows)


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivery hours and late share per seller."""
    d = DeliveryData(spark, source_dir)
    return reports.seller_delivery_performance(d.purchases, d.order_lines)


def category_delivery_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivery hours and late share per product category."""
    d = DeliveryData(spark, source_dir)
    return reports.category_delivery_hours(d.purchases, d.order_lines, d.products)


def holiday_hits_by_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and seller holiday matches per purchase month and scope."""
    return reports.holiday_hits_by_scope(features.all_holiday_hits(spark, source_dir))


# DuckDB SQL stating what each exact report returns, over the raw tables
# registered as views under their own names.

ORDERS_WITHOUT_PAYMENT_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_PAYMENTS_SQL) + """
SELECT order_id, order_status, order_purchase_timestamp FROM clean_purchases
WHERE order_id NOT IN (SELECT order_id FROM clean_payments)"""


def _reference_sql(name: str, table: str, ref: str, keys: str, key: str) -> str:
    return f"""
SELECT '{name}' AS reference, CAST(count(*) AS BIGINT) AS checked_rows,
  CAST(count(*) FILTER (WHERE r.{ref} IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE r.{ref} IS NOT NULL
    AND r.{ref} NOT IN (SELECT {key} FROM {keys} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM {table} r"""


ORPHAN_REFERENCES_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_PAYMENTS_SQL) + (
    "\nUNION ALL".join(
        [
            _reference_sql("order_lines.order_id", "clean_lines", "order_id", "clean_purchases", "order_id"),
            _reference_sql("payments.order_id", "clean_payments", "order_id", "clean_purchases", "order_id"),
            _reference_sql("purchases.customer_id", "clean_purchases", "customer_id", "buyers", "customer_id"),
            _reference_sql("order_lines.product_id", "clean_lines", "product_id", "products", "product_id"),
            _reference_sql("order_lines.seller_id", "clean_lines", "seller_id", "merchants", "seller_id"),
        ]
    )
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
    AS BIGINT) AS repeated_rows"""
    for t in ALL_TABLES
)

NEGATIVE_DURATION_ORDERS_SQL = with_ctes(CLEAN_PURCHASES_SQL) + f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
  label_actual_delivery_duration
FROM (SELECT *, {LABELS_SELECT_SQL} FROM clean_purchases)
WHERE label_actual_delivery_duration < 0"""

TABLE_PREVIEW_SQL = with_ctes(CLEAN_PURCHASES_SQL) + """
SELECT * FROM clean_purchases ORDER BY order_id LIMIT 20"""

MONTHS_CTE = """
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)),
      date_trunc('month', max(order_purchase_timestamp)), INTERVAL 1 MONTH)) AS m
    FROM clean_purchases)
)"""

MONTHLY_ORDER_VOLUME_SQL = with_ctes(CLEAN_PURCHASES_SQL, MONTHS_CTE) + """
SELECT m.month_end, CAST(count(p.order_id) AS BIGINT) AS order_count
FROM months m LEFT JOIN clean_purchases p
  ON CAST(last_day(p.order_purchase_timestamp) AS DATE) = m.month_end
GROUP BY m.month_end"""

ORDERS_BY_STATE_SQL = with_ctes(CLEAN_PURCHASES_SQL) + """
SELECT b.customer_state, CAST(count(*) AS BIGINT) AS order_count
FROM clean_purchases p JOIN buyers b ON p.customer_id = b.customer_id
GROUP BY b.customer_state
ORDER BY order_count DESC, b.customer_state ASC NULLS LAST"""

ORDERS_BY_STATE_ENRICHED_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_STATES_SQL) + """
SELECT s.customer_state, s.order_count, st.state_name, st.capital, st.largest_city, st.area_km2,
  st.population, st.density, st.gdp_millions, st.hdi
FROM (SELECT b.customer_state, CAST(count(*) AS BIGINT) AS order_count
      FROM clean_purchases p JOIN buyers b ON p.customer_id = b.customer_id
      GROUP BY b.customer_state) s
JOIN clean_states st ON s.customer_state = st.code
ORDER BY s.order_count DESC, s.customer_state ASC"""

ORDERS_WITH_STATE_COUNT_SQL = with_ctes(CLEAN_PURCHASES_SQL) + """
SELECT p.order_id, b.customer_state,
  CAST(count(*) OVER (PARTITION BY b.customer_state) AS BIGINT) AS state_order_count
FROM clean_purchases p JOIN buyers b ON p.customer_id = b.customer_id"""

HEADLINE_FIGURES_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_PAYMENTS_SQL) + """
SELECT CAST((SELECT count(order_id) FROM purchases) AS BIGINT) AS order_rows,
  CAST((SELECT count(*) FROM clean_purchases) AS BIGINT) AS distinct_orders,
  CAST(round_even((SELECT sum(payment_value) FROM clean_payments), 2) AS DECIMAL(38,2))
    AS total_payment_value"""

LABELLED_CTE = f"""
labelled AS (
  SELECT p.*, b.customer_state, {LABELS_SELECT_SQL}, {SECONDS_SELECT_SQL}
  FROM clean_purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
)"""

LATE_DELIVERY_RATE_BY_STATE_SQL = with_ctes(CLEAN_PURCHASES_SQL, LABELLED_CTE) + f"""
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_count,
  CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
    > CAST(order_estimated_delivery_date AS DATE)) AS BIGINT) AS late_count,
  count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
    > CAST(order_estimated_delivery_date AS DATE)) / count(*) AS late_share,
  {mean_hours_sql("actual_seconds")} AS mean_actual_hours,
  {mean_hours_sql("estimated_seconds")} AS mean_estimated_hours
FROM labelled WHERE order_delivered_customer_date IS NOT NULL
GROUP BY customer_state"""

MONTHLY_ACTUAL_VS_ESTIMATED_SQL = with_ctes(CLEAN_PURCHASES_SQL, LABELLED_CTE, MONTHS_CTE) + f"""
SELECT m.month_end, CAST(count(l.order_id) AS BIGINT) AS order_count,
  CAST(count(l.label_actual_delivery_duration) AS BIGINT) AS delivered_count,
  {mean_hours_sql("l.actual_seconds")} AS mean_actual_hours,
  {mean_hours_sql("l.estimated_seconds")} AS mean_estimated_hours
FROM months m LEFT JOIN labelled l
  ON CAST(last_day(l.order_purchase_timestamp) AS DATE) = m.month_end
GROUP BY m.month_end"""

STATE_HOLIDAY_DELIVERY_SQL = with_ctes(
    CLEAN_PURCHASES_SQL, CLEAN_HOLIDAYS_SQL, WINDOWS_SQL, CUSTOMER_REGIONS_CTE, CUSTOMER_HITS_CTE
) + f"""
SELECT r.state AS customer_state, CAST(coalesce(h.n, 0) AS BIGINT) AS customer_holiday_impact,
  CAST(count(*) AS BIGINT) AS order_count,
  CAST(count(l.label_actual_delivery_duration) AS BIGINT) AS delivered_count,
  {mean_hours_sql("l.actual_seconds")} AS mean_actual_hours
FROM customer_regions r
LEFT JOIN (SELECT order_id, count(*) AS n FROM customer_hits GROUP BY order_id) h
  ON r.order_id = h.order_id
JOIN (SELECT order_id, {LABELS_SELECT_SQL}, {SECONDS_SELECT_SQL} FROM clean_purchases) l
  ON r.order_id = l.order_id
GROUP BY r.state, coalesce(h.n, 0)"""


_DURATIONS_SQL = """(SELECT order_id,
        CAST(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp) AS BIGINT)
          AS actual,
        CAST(epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp) AS BIGINT)
          AS estimated
      FROM clean_purchases)"""


def _delivery_summary_sql(key: str, pairs: str) -> str:
    return f"""
SELECT p.{key}, CAST(sum(p.n_lines) AS BIGINT) AS line_count,
  CAST(count(*) AS BIGINT) AS order_count,
  CAST(count(l.actual) AS BIGINT) AS delivered_orders,
  {mean_hours_sql("l.actual")} AS mean_actual_hours,
  {mean_hours_sql("l.estimated")} AS mean_estimated_hours,
  count(*) FILTER (WHERE l.actual > l.estimated)
    / count(*) FILTER (WHERE l.actual IS NOT NULL AND l.estimated IS NOT NULL) AS late_share
FROM ({pairs}) p
JOIN {_DURATIONS_SQL} l ON p.order_id = l.order_id
GROUP BY p.{key}"""


SELLER_DELIVERY_PERFORMANCE_SQL = with_ctes(
    CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL
) + _delivery_summary_sql(
    "seller_id",
    "SELECT seller_id, order_id, count(*) AS n_lines FROM clean_lines GROUP BY seller_id, order_id",
)

CATEGORY_DELIVERY_HOURS_SQL = with_ctes(
    CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL
) + _delivery_summary_sql(
    "product_category_name",
    """SELECT pr.product_category_name, l.order_id, count(*) AS n_lines
      FROM clean_lines l LEFT JOIN products pr ON l.product_id = pr.product_id
      GROUP BY pr.product_category_name, l.order_id""",
)

HOLIDAY_HITS_BY_SCOPE_SQL = f"""
SELECT CAST(last_day(purchase_day) AS DATE) AS month_end, role, holiday_type,
  CAST(count(*) AS BIGINT) AS hit_count, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_hit
FROM ({ALL_HOLIDAY_HITS_SQL}) hits
GROUP BY 1, 2, 3"""

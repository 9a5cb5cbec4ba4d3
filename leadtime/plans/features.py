"""Feature queries and the feature job, each from an export folder.

Every function takes a Spark session and the folder holding the raw
exports, and returns a lazy DataFrame (the jobs also write their tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import dataset, distances, holidays, labels, orders
from leadtime.operators.holidays import WindowCounts
from leadtime.plans.data import DeliveryData
from leadtime.session import run_folder
from leadtime.sources import ingest
from leadtime.sources.ingest import (
    CLEAN_HOLIDAYS_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PURCHASES_SQL,
    with_ctes,
)
from leadtime.sources.sinks import export_csv, write_and_reload, write_table


def payment_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment input per payment, unsummed."""
    return orders.payment_value(DeliveryData(spark, source_dir).payments)


def order_payment_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact total paid and payment count per order."""
    return orders.order_payment_total(DeliveryData(spark, source_dir).payments)


def items_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct item numbers per order."""
    return orders.items_per_order(DeliveryData(spark, source_dir).order_lines)


def categories_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product categories per order, missing counted once."""
    d = DeliveryData(spark, source_dir)
    return orders.categories_per_order(d.order_lines, d.products)


def sellers_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sellers per order."""
    return orders.sellers_per_order(DeliveryData(spark, source_dir).order_lines)


def seller_cities_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct seller city names per order."""
    d = DeliveryData(spark, source_dir)
    return orders.seller_cities_per_order(d.order_lines, d.merchants)


def customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer id, city and state per order."""
    d = DeliveryData(spark, source_dir)
    return orders.customer_location(d.purchases, d.buyers)


def delivery_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and estimated delivery hours per order."""
    return labels.delivery_labels(DeliveryData(spark, source_dir).purchases)


def customer_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase day and customer place per order."""
    d = DeliveryData(spark, source_dir)
    return holidays.customer_regions(d.purchases, d.buyers)


def seller_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase day and seller place per line of each order."""
    d = DeliveryData(spark, source_dir)
    return holidays.seller_regions(d.purchases, d.order_lines, d.merchants)


def holiday_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day window of every calendar holiday."""
    return DeliveryData(spark, source_dir).windows


def customer_holiday_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (order, applicable window) pair for the customer's place."""
    d = DeliveryData(spark, source_dir)
    return holidays.holiday_hits(holidays.customer_regions(d.purchases, d.buyers), d.windows)


def seller_holiday_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (order line, applicable window) pair for the seller's place."""
    d = DeliveryData(spark, source_dir)
    regions = holidays.seller_regions(d.purchases, d.order_lines, d.merchants)
    return holidays.holiday_hits(regions, d.windows)


def customer_holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicable windows per order for the customer's place."""
    d = DeliveryData(spark, source_dir)
    regions = holidays.customer_regions(d.purchases, d.buyers)
    return holidays.customer_holiday_impact(regions, WindowCounts.from_windows(d.windows))


def seller_holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-level window matches per order for the sellers' places."""
    d = DeliveryData(spark, source_dir)
    regions = holidays.seller_regions(d.purchases, d.order_lines, d.merchants)
    return holidays.seller_holiday_impact(regions, WindowCounts.from_windows(d.windows))


def all_holiday_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and seller hits in one table with a role column."""
    return holidays.all_holiday_hits(
        customer_holiday_hits(spark, source_dir), seller_holiday_hits(spark, source_dir)
    )


def distinct_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct state and city pairs of the location records."""
    return holidays.distinct_locations(DeliveryData(spark, source_dir).geolocation)


def unmatched_holiday_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """State and city holidays whose place no customer or seller has."""
    d = DeliveryData(spark, source_dir)
    return holidays.unmatched_holiday_places(d.holidays, d.buyers, d.merchants)


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-grain feature table, lazily (not written)."""
    d = DeliveryData(spark, source_dir)
    return dataset.feature_table(
        d.purchases, d.order_lines, d.payments, d.buyers, d.merchants, d.products, d.windows
    )


def build_feature_table(
    spark: SparkSession, source_dir: str, output_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """The feature job: raw exports in ``source_dir`` to a written table.

    Writes the quarantined purchase and calendar rows and the order-grain
    feature table (before any null filtering) under ``output_dir``, each
    replacing what an earlier or interrupted run left, and returns the
    written feature table.
    """
    d = DeliveryData(spark, source_dir, fmt)
    write_table(ingest.quarantine_purchases(d.raw("purchases")), f"{output_dir}/quarantine/purchases")
    write_table(ingest.quarantine_holidays(d.raw("holidays")), f"{output_dir}/quarantine/holidays")
    features = dataset.feature_table(
        d.purchases, d.order_lines, d.payments, d.buyers, d.merchants, d.products, d.windows
    )
    return write_and_reload(spark, features, f"{output_dir}/features")


def delivery_feature_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature job run into a fresh folder of the shared work area."""
    return build_feature_table(spark, source_dir, run_folder(spark, "features"))


def feature_table_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table written as headered CSV, as read back from the files."""
    out = run_folder(spark, "feature_export")
    return export_csv(spark, build_feature_table(spark, source_dir, out), f"{out}/csv")


def customer_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, how far its lines travel from seller to customer."""
    d = DeliveryData(spark, source_dir)
    locations = write_and_reload(
        spark, distances.prefix_locations(d.geolocation), run_folder(spark, "prefix_locations")
    )
    return distances.customer_seller_distance(
        d.purchases, d.order_lines, d.buyers, d.merchants, locations
    )


def feature_table_payment_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows per payment with the fan-out weight."""
    d = DeliveryData(spark, source_dir)
    return dataset.feature_table_payment_grain(
        d.purchases, d.order_lines, d.payments, d.buyers, d.merchants, d.products, d.windows
    )


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete feature rows the model trains on."""
    return dataset.training_table(feature_table(spark, source_dir))


def train_validation_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded hash side of each training order."""
    return dataset.train_validation_split(training_table(spark, source_dir))


# DuckDB SQL stating what each feature query returns, over the raw tables
# registered as views under their own names. Tests compare the Spark queries
# with these.

WINDOWS_SQL = """
windows AS (
  SELECT holiday_type, holiday_state, holiday_city_lower, holiday_date,
    CAST(holiday_date - INTERVAL 3 DAY AS DATE) AS holiday_week_start,
    CAST(holiday_date + INTERVAL 3 DAY AS DATE) AS holiday_week_end
  FROM clean_holidays
)"""

APPLIES_SQL = """(w.holiday_type = 'National'
    OR (w.holiday_type = 'State' AND w.holiday_state = r.state)
    OR (w.holiday_type = 'City' AND w.holiday_city_lower = r.city))
  AND r.purchase_day BETWEEN w.holiday_week_start AND w.holiday_week_end"""

CUSTOMER_REGIONS_CTE = """
customer_regions AS (
  SELECT p.order_id, CAST(p.order_purchase_timestamp AS DATE) AS purchase_day, p.customer_id,
    b.customer_city AS city, b.customer_state AS state
  FROM clean_purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
)"""

SELLER_REGIONS_CTE = """
seller_regions AS (
  SELECT p.order_id, l.order_item_id, l.seller_id,
    CAST(p.order_purchase_timestamp AS DATE) AS purchase_day,
    m.seller_city AS city, m.seller_state AS state
  FROM clean_purchases p
  LEFT JOIN clean_lines l ON p.order_id = l.order_id
  LEFT JOIN merchants m ON l.seller_id = m.seller_id
)"""

CUSTOMER_HITS_CTE = f"""
customer_hits AS (
  SELECT r.order_id, r.purchase_day, r.customer_id, r.city, r.state, w.holiday_type,
    w.holiday_week_start, w.holiday_week_end, CAST(1 AS INTEGER) AS is_holiday
  FROM customer_regions r JOIN windows w ON {APPLIES_SQL}
)"""

SELLER_HITS_CTE = f"""
seller_hits AS (
  SELECT r.order_id, r.order_item_id, r.seller_id, r.purchase_day, r.city, r.state,
    w.holiday_type, w.holiday_week_start, w.holiday_week_end, CAST(1 AS INTEGER) AS is_holiday
  FROM seller_regions r JOIN windows w ON {APPLIES_SQL}
)"""

_HOLIDAY_CTES = (CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_HOLIDAYS_SQL, WINDOWS_SQL)

PAYMENT_VALUE_SQL = with_ctes(CLEAN_PAYMENTS_SQL) + """
SELECT order_id, payment_sequential, CAST(payment_value AS DOUBLE) AS feat_total_payment_value
FROM clean_payments"""

ORDER_PAYMENT_TOTAL_SQL = with_ctes(CLEAN_PAYMENTS_SQL) + """
SELECT order_id, CAST(sum(payment_value) AS DOUBLE) AS feat_total_payment_value,
  CAST(count(*) AS BIGINT) AS payment_count
FROM clean_payments GROUP BY order_id"""

ITEMS_PER_ORDER_SQL = with_ctes(CLEAN_ORDER_LINES_SQL) + """
SELECT order_id, CAST(count(DISTINCT order_item_id) AS BIGINT) AS feat_num_items_per_order
FROM clean_lines GROUP BY order_id"""

CATEGORIES_PER_ORDER_SQL = with_ctes(CLEAN_ORDER_LINES_SQL) + """
SELECT l.order_id, CAST(count(DISTINCT p.product_category_name)
    + CASE WHEN count(*) > count(p.product_category_name) THEN 1 ELSE 0 END AS BIGINT)
  AS feat_num_cat_per_order
FROM clean_lines l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY l.order_id"""

SELLERS_PER_ORDER_SQL = with_ctes(CLEAN_ORDER_LINES_SQL) + """
SELECT order_id, CAST(count(DISTINCT seller_id) AS BIGINT) AS feat_num_sellers_per_order
FROM clean_lines GROUP BY order_id"""

SELLER_CITIES_PER_ORDER_SQL = with_ctes(CLEAN_ORDER_LINES_SQL) + """
SELECT l.order_id, CAST(count(DISTINCT m.seller_city)
    + CASE WHEN count(*) > count(m.seller_city) THEN 1 ELSE 0 END AS BIGINT)
  AS feat_num_seller_cities_per_order
FROM clean_lines l LEFT JOIN merchants m ON l.seller_id = m.seller_id
GROUP BY l.order_id"""

CUSTOMER_LOCATION_SQL = with_ctes(CLEAN_PURCHASES_SQL) + """
SELECT p.order_id, p.customer_id, b.customer_city AS feat_customer_city,
  b.customer_state AS feat_customer_state
FROM clean_purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id"""

LABELS_SELECT_SQL = """
  (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 3600.0
    AS label_actual_delivery_duration,
  (epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp)) / 3600.0
    AS label_estimated_delivery_duration"""

SECONDS_SELECT_SQL = """
  CAST(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp) AS BIGINT)
    AS actual_seconds,
  CAST(epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp) AS BIGINT)
    AS estimated_seconds"""


def mean_hours_sql(seconds: str) -> str:
    """SQL mean of a whole-second column in hours: integer sum, one division."""
    return f"CAST(sum({seconds}) AS DOUBLE) / (3600.0 * count({seconds}))"


DELIVERY_LABELS_SQL = with_ctes(CLEAN_PURCHASES_SQL) + f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
  order_estimated_delivery_date, {LABELS_SELECT_SQL}
FROM clean_purchases"""

CUSTOMER_REGIONS_SQL = with_ctes(CLEAN_PURCHASES_SQL, CUSTOMER_REGIONS_CTE) + """
SELECT * FROM customer_regions"""

SELLER_REGIONS_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL, SELLER_REGIONS_CTE) + """
SELECT * FROM seller_regions"""

HOLIDAY_WINDOWS_SQL = with_ctes(CLEAN_HOLIDAYS_SQL, WINDOWS_SQL) + """
SELECT * FROM windows"""

CUSTOMER_HOLIDAY_HITS_SQL = with_ctes(*_HOLIDAY_CTES, CUSTOMER_REGIONS_CTE, CUSTOMER_HITS_CTE) + """
SELECT * FROM customer_hits"""

SELLER_HOLIDAY_HITS_SQL = with_ctes(*_HOLIDAY_CTES, SELLER_REGIONS_CTE, SELLER_HITS_CTE) + """
SELECT * FROM seller_hits"""

CUSTOMER_HOLIDAY_IMPACT_SQL = with_ctes(*_HOLIDAY_CTES, CUSTOMER_REGIONS_CTE, CUSTOMER_HITS_CTE) + """
SELECT p.order_id, CAST(count(h.order_id) AS BIGINT) AS feat_customer_holiday_impact
FROM clean_purchases p LEFT JOIN customer_hits h ON p.order_id = h.order_id
GROUP BY p.order_id"""

SELLER_HOLIDAY_IMPACT_SQL = with_ctes(*_HOLIDAY_CTES, SELLER_REGIONS_CTE, SELLER_HITS_CTE) + """
SELECT p.order_id, CAST(count(h.order_id) AS BIGINT) AS feat_seller_holiday_impact
FROM clean_purchases p LEFT JOIN seller_hits h ON p.order_id = h.order_id
GROUP BY p.order_id"""

ALL_HOLIDAY_HITS_SQL = with_ctes(
    *_HOLIDAY_CTES, CUSTOMER_REGIONS_CTE, CUSTOMER_HITS_CTE, SELLER_REGIONS_CTE, SELLER_HITS_CTE
) + """
SELECT 'customer' AS role, order_id, CAST(NULL AS BIGINT) AS order_item_id, purchase_day, city,
  state, holiday_type, holiday_week_start, holiday_week_end
FROM customer_hits
UNION ALL
SELECT 'seller' AS role, order_id, order_item_id, purchase_day, city, state, holiday_type,
  holiday_week_start, holiday_week_end
FROM seller_hits"""

DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT geolocation_state, geolocation_city FROM geolocation"""

UNMATCHED_HOLIDAY_PLACES_SQL = with_ctes(CLEAN_HOLIDAYS_SQL) + """
, states_seen AS (
  SELECT customer_state AS place FROM buyers WHERE customer_state IS NOT NULL
  UNION SELECT seller_state FROM merchants WHERE seller_state IS NOT NULL
), cities_seen AS (
  SELECT customer_city AS place FROM buyers WHERE customer_city IS NOT NULL
  UNION SELECT seller_city FROM merchants WHERE seller_city IS NOT NULL
)
SELECT holiday_type, holiday_state, holiday_city_lower, CAST(count(*) AS BIGINT) AS holiday_count
FROM clean_holidays
WHERE (holiday_type = 'State' AND holiday_state NOT IN (SELECT place FROM states_seen))
   OR (holiday_type = 'City' AND holiday_city_lower NOT IN (SELECT place FROM cities_seen))
GROUP BY holiday_type, holiday_state, holiday_city_lower"""

FEATURES_CTE = f"""
line_features AS (
  SELECT l.order_id,
    CAST(count(DISTINCT l.order_item_id) AS BIGINT) AS feat_num_items_per_order,
    CAST(count(DISTINCT p.product_category_name)
      + CASE WHEN count(*) > count(p.product_category_name) THEN 1 ELSE 0 END AS BIGINT)
      AS feat_num_cat_per_order,
    CAST(count(DISTINCT l.seller_id) AS BIGINT) AS feat_num_sellers_per_order,
    CAST(count(DISTINCT m.seller_city)
      + CASE WHEN count(*) > count(m.seller_city) THEN 1 ELSE 0 END AS BIGINT)
      AS feat_num_seller_cities_per_order,
    CAST(count(*) AS BIGINT) AS line_count
  FROM clean_lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN merchants m ON l.seller_id = m.seller_id
  GROUP BY l.order_id
), customer_impact AS (
  SELECT p.order_id, CAST(count(h.order_id) AS BIGINT) AS n
  FROM clean_purchases p LEFT JOIN customer_hits h ON p.order_id = h.order_id
  GROUP BY p.order_id
), seller_impact AS (
  SELECT p.order_id, CAST(count(h.order_id) AS BIGINT) AS n
  FROM clean_purchases p LEFT JOIN seller_hits h ON p.order_id = h.order_id
  GROUP BY p.order_id
), order_parts AS (
  SELECT p.order_id, p.customer_id, b.customer_city AS feat_customer_city,
    b.customer_state AS feat_customer_state, ci.n AS feat_customer_holiday_impact,
    si.n AS feat_seller_holiday_impact, p.order_delivered_customer_date,
    p.order_estimated_delivery_date, p.order_purchase_timestamp, {LABELS_SELECT_SQL}
  FROM clean_purchases p
  LEFT JOIN buyers b ON p.customer_id = b.customer_id
  JOIN customer_impact ci ON p.order_id = ci.order_id
  JOIN seller_impact si ON p.order_id = si.order_id
), features AS (
  SELECT t.order_id, CAST(t.total AS DOUBLE) AS feat_total_payment_value,
    lf.feat_num_items_per_order, lf.feat_num_cat_per_order, o.customer_id,
    o.feat_customer_city, o.feat_customer_state, lf.feat_num_sellers_per_order,
    lf.feat_num_seller_cities_per_order, o.feat_customer_holiday_impact,
    o.feat_seller_holiday_impact, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, o.order_purchase_timestamp,
    o.label_actual_delivery_duration, o.label_estimated_delivery_duration
  FROM (SELECT order_id, sum(payment_value) AS total FROM clean_payments GROUP BY order_id) t
  LEFT JOIN line_features lf ON t.order_id = lf.order_id
  LEFT JOIN order_parts o ON t.order_id = o.order_id
)"""

FEATURE_TABLE_CTES = (
    *_HOLIDAY_CTES,
    CLEAN_PAYMENTS_SQL,
    CUSTOMER_REGIONS_CTE,
    CUSTOMER_HITS_CTE,
    SELLER_REGIONS_CTE,
    SELLER_HITS_CTE,
    FEATURES_CTE,
)

TRAINING_CTE = """
training AS (
  SELECT order_id, feat_total_payment_value, feat_num_items_per_order, feat_num_cat_per_order,
    feat_customer_city, feat_customer_state, feat_num_sellers_per_order,
    feat_num_seller_cities_per_order, feat_customer_holiday_impact, feat_seller_holiday_impact,
    order_purchase_timestamp, label_actual_delivery_duration, label_estimated_delivery_duration
  FROM features
  WHERE feat_total_payment_value IS NOT NULL AND feat_num_items_per_order IS NOT NULL
    AND feat_num_cat_per_order IS NOT NULL AND feat_customer_city IS NOT NULL
    AND feat_customer_state IS NOT NULL AND feat_num_sellers_per_order IS NOT NULL
    AND feat_num_seller_cities_per_order IS NOT NULL AND feat_customer_holiday_impact IS NOT NULL
    AND feat_seller_holiday_impact IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND label_actual_delivery_duration IS NOT NULL
    AND label_estimated_delivery_duration IS NOT NULL
    AND NOT isnan(feat_total_payment_value) AND NOT isnan(label_actual_delivery_duration)
    AND NOT isnan(label_estimated_delivery_duration)
)"""

SPLIT_CTE = """
split AS (
  SELECT order_id,
    (('0x' || substr(md5('42:' || order_id), 1, 8))::BIGINT % 100) < 20 AS is_validation
  FROM training
)"""

DELIVERY_FEATURE_BUILD_SQL = with_ctes(*FEATURE_TABLE_CTES) + "SELECT * FROM features"

FEATURE_TABLE_PAYMENT_GRAIN_SQL = with_ctes(*FEATURE_TABLE_CTES) + """
SELECT f.order_id, cp.payment_sequential,
  CAST(cp.payment_value AS DOUBLE) AS feat_total_payment_value,
  f.feat_num_items_per_order, f.feat_num_cat_per_order, f.customer_id, f.feat_customer_city,
  f.feat_customer_state, f.feat_num_sellers_per_order, f.feat_num_seller_cities_per_order,
  f.feat_customer_holiday_impact, f.feat_seller_holiday_impact, f.order_delivered_customer_date,
  f.order_estimated_delivery_date, f.order_purchase_timestamp, f.label_actual_delivery_duration,
  f.label_estimated_delivery_duration,
  CAST(pow(greatest(coalesce(lf.line_count, 0), 1), 4) AS BIGINT) AS row_weight
FROM clean_payments cp
JOIN features f ON cp.order_id = f.order_id
LEFT JOIN line_features lf ON cp.order_id = lf.order_id"""

TRAINING_TABLE_SQL = with_ctes(*FEATURE_TABLE_CTES, TRAINING_CTE) + "SELECT * FROM training"

TRAIN_VALIDATION_SPLIT_SQL = (
    with_ctes(*FEATURE_TABLE_CTES, TRAINING_CTE, SPLIT_CTE) + "SELECT * FROM split"
)

CUSTOMER_SELLER_DISTANCE_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL) + """, places AS (
  SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  ) GROUP BY prefix
),
trips AS (
  SELECT l.order_id, l.seller_id, 2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(s.lat - c.lat) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2)))) AS km
  FROM clean_lines l
  JOIN clean_purchases p ON l.order_id = p.order_id
  JOIN buyers b ON p.customer_id = b.customer_id
  JOIN places c ON b.customer_zip_code_prefix = c.prefix
  JOIN merchants m ON l.seller_id = m.seller_id
  JOIN places s ON m.seller_zip_code_prefix = s.prefix
)
SELECT p.order_id, count(t.km) AS located_lines, avg(t.km) AS mean_distance_km, max(t.km) AS max_distance_km
FROM clean_purchases p LEFT JOIN trips t ON p.order_id = t.order_id
GROUP BY p.order_id"""

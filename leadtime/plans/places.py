"""Queries on places: spellings of holiday cities, locations of zip prefixes, and nearer sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import distances, nearest, spelling
from leadtime.plans.data import DeliveryData
from leadtime.session import run_folder
from leadtime.sources.ingest import CLEAN_HOLIDAYS_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_PURCHASES_SQL, with_ctes
from leadtime.sources.sinks import write_and_reload


def misspelled_holiday_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """City holidays that miss customers or sellers by their spelling only."""
    d = DeliveryData(spark, source_dir)
    return spelling.misspelled_holiday_cities(d.holidays, d.buyers, d.merchants)


def zip_prefix_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """A location and place name for every zip prefix of customers and sellers."""
    d = DeliveryData(spark, source_dir)
    locations = write_and_reload(spark, distances.prefix_locations(d.geolocation), run_folder(spark, "prefix_locations"))
    return distances.zip_prefix_places(d.buyers, d.merchants, d.geolocation, locations)


def nearest_seller_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each category's goods came to a customer area, and how near one of its sellers was."""
    d = DeliveryData(spark, source_dir)
    locations = write_and_reload(spark, distances.prefix_locations(d.geolocation), run_folder(spark, "prefix_locations"))
    return nearest.nearest_seller_gap(d.purchases, d.order_lines, d.buyers, d.merchants, d.products, locations)


# DuckDB SQL stating what the queries return, by comparing all pairs.

MISSPELLED_HOLIDAY_CITIES_SQL = with_ctes(CLEAN_HOLIDAYS_SQL) + r""", stored AS (
  SELECT city AS stored_city, CAST(sum(customer) AS BIGINT) AS customer_count, CAST(sum(1 - customer) AS BIGINT) AS seller_count FROM (
    SELECT customer_city AS city, 1 AS customer FROM buyers UNION ALL SELECT seller_city, 0 FROM merchants
  ) WHERE city IS NOT NULL GROUP BY city
),
pairs AS (
  SELECT DISTINCT h.holiday_city_lower, s.*,
    damerau_levenshtein(
      regexp_replace(lower(strip_accents(h.holiday_city_lower)), '^\s+|\s+$', '', 'g'),
      regexp_replace(lower(strip_accents(s.stored_city)), '^\s+|\s+$', '', 'g')) AS edits
  FROM clean_holidays h, stored s
  WHERE h.holiday_type = 'City' AND h.holiday_city_lower <> s.stored_city
)
SELECT holiday_city_lower, stored_city, CAST(edits AS INTEGER) AS edits, customer_count, seller_count FROM pairs WHERE edits <= 1"""

ZIP_PREFIX_PLACES_SQL = """
WITH asked AS (SELECT customer_zip_code_prefix AS zip_prefix FROM buyers UNION SELECT seller_zip_code_prefix FROM merchants),
known AS (SELECT DISTINCT geolocation_zip_code_prefix AS prefix FROM geolocation),
near AS (
  SELECT a.zip_prefix, (SELECT min_by(k.prefix, abs(k.prefix - a.zip_prefix) * 2 + CAST(k.prefix > a.zip_prefix AS INT)) FROM known k) AS source_prefix
  FROM asked a WHERE a.zip_prefix IS NOT NULL
),
points AS (
  SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
  ) GROUP BY prefix
),
names AS (
  SELECT geolocation_zip_code_prefix AS prefix, geolocation_state AS state, geolocation_city AS city,
    row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_state, geolocation_city) AS place
  FROM (SELECT DISTINCT * FROM geolocation) GROUP BY geolocation_zip_code_prefix, geolocation_state, geolocation_city
)
SELECT n.zip_prefix, n.source_prefix, p.lat AS latitude, p.lng AS longitude, m.state, m.city
FROM near n LEFT JOIN points p ON n.source_prefix = p.prefix LEFT JOIN names m ON n.source_prefix = m.prefix AND m.place = 1"""

NEAREST_SELLER_GAP_SQL = with_ctes(CLEAN_PURCHASES_SQL, CLEAN_ORDER_LINES_SQL) + """, places AS (
  SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  ) GROUP BY prefix
),
sold AS (
  SELECT l.order_id, pr.product_category_name, s.prefix, s.lat, s.lng
  FROM clean_lines l
  JOIN products pr ON l.product_id = pr.product_id AND pr.product_category_name IS NOT NULL
  JOIN merchants m ON l.seller_id = m.seller_id
  JOIN places s ON m.seller_zip_code_prefix = s.prefix
),
trips AS (
  SELECT c.prefix AS customer_zip_code_prefix, s.product_category_name, any_value(c.lat) AS c_lat, any_value(c.lng) AS c_lng,
    count(*) AS line_count, avg(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - c.lat) / 2), 2)
      + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2))))) AS mean_distance_km
  FROM sold s
  JOIN clean_purchases p ON s.order_id = p.order_id
  JOIN buyers b ON p.customer_id = b.customer_id
  JOIN places c ON b.customer_zip_code_prefix = c.prefix
  GROUP BY c.prefix, s.product_category_name
)
SELECT t.customer_zip_code_prefix, t.product_category_name, t.line_count, t.mean_distance_km,
  min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - t.c_lat) / 2), 2)
    + cos(radians(t.c_lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - t.c_lng) / 2), 2))))) AS nearest_distance_km
FROM trips t
JOIN (SELECT DISTINCT product_category_name, lat, lng FROM sold) s ON s.product_category_name = t.product_category_name
GROUP BY ALL"""

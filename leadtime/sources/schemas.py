"""Declared schemas of the raw exports and of the typed tables.

Raw tables are read with these schemas, never with inference: timestamps
and calendar dates arrive as text and are parsed once during ingestion,
and separator-formatted numbers in the reference tables stay text until
they are parsed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()
TS = TimestampNTZType()

RAW = {
    "purchase_revisions": _schema(
        ("revision_id", L),
        ("order_id", S),
        ("revised_at", S),
        ("order_status", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "purchases": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_lines": _schema(
        ("order_id", S),
        ("order_item_id", L),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", DecimalType(12, 2)),
        ("freight_value", DecimalType(12, 2)),
    ),
    "payments": _schema(
        ("order_id", S),
        ("payment_sequential", L),
        ("payment_type", S),
        ("payment_installments", L),
        ("payment_value", DecimalType(18, 2)),
    ),
    "buyers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", L),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "merchants": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", L),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", L),
        ("product_description_length", L),
        ("product_photos_qty", L),
        ("product_weight_g", L),
        ("product_length_cm", L),
        ("product_height_cm", L),
        ("product_width_cm", L),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", L),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "holidays": _schema(
        ("holiday_type", S),
        ("state", S),
        ("city_lower", S),
        ("holiday_date", S),
        ("english_name", S),
        ("local_name", S),
    ),
    "states": _schema(
        ("state_name", S),
        ("code", S),
        ("capital", S),
        ("largest_city", S),
        ("area_km2", S),
        ("population", S),
        ("density", S),
        ("gdp_millions", S),
        ("hdi", S),
    ),
    "city_population": _schema(
        ("state_abbrev", S),
        ("state", S),
        ("city_lower", S),
        ("city", S),
        ("city_population", S),
    ),
}

TYPED_PURCHASES = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

TYPED_HOLIDAYS = _schema(
    ("holiday_type", S),
    ("holiday_state", S),
    ("holiday_city_lower", S),
    ("holiday_date", DateType()),
    ("english_name", S),
    ("local_name", S),
)

# Tables of the order data, in load order.
ORDER_TABLES = ("purchases", "order_lines", "payments")
DIMENSION_TABLES = ("buyers", "merchants", "products")
REFERENCE_TABLES = ("holidays", "states", "city_population")
ALL_TABLES = ORDER_TABLES + DIMENSION_TABLES + ("geolocation",) + REFERENCE_TABLES
